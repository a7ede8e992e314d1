"""Tests for URL rules, hostname segmentation and the URL classifier. All URLs are synthetic test data."""

import math
import re

import pytest

from isohyet.llm import jobs, segmentation
from isohyet.llm.segmentation import UnigramModel
from isohyet.llm.url_filter import UrlClassifier
from tests.llm.corpus import sort_rows, read_table_rows, with_conflicting_columns
from tests.support.frames import create_dataframe, collect_sorted_rows

WORDS = "best online casino ads roads side garden tools cheap pills a on line".split()
SEGMENTER = UnigramModel({word: -math.log(0.001) for word in WORDS})


@pytest.mark.parametrize(
    ("name", "words"),
    [
        ("bestonlinecasino", ["best", "online", "casino"]),
        ("roads", ["roads"]),
        ("qzxcasinoqzx", ["qzxcasinoqzx"]),
        ("qzxcasino", ["qzx", "casino"]),
        ("q" * 5_000, ["q" * 5_000]),
        ("", []),
    ],
    ids=range(6),
)
def test_segments_hostnames_into_words(name, words):
    assert SEGMENTER.segment(name) == words


@pytest.mark.parametrize(
    "name", ["onlineads", "aroadside", "xcheapxtools", "sideonaline"]
)
def test_segmentation_has_minimum_cost(name):
    def enumerate_segmentations(text):
        return (
            [
                [text[:end], *tail]
                for end in range(1, len(text) + 1)
                for tail in enumerate_segmentations(text[end:])
            ]
            if text
            else [[]]
        )

    def compute_cost(words):
        unknown_word_cost = -math.log(segmentation.MIN_WORD_PROBABILITY)
        return sum(
            SEGMENTER.costs.get(word, unknown_word_cost + len(word) * math.log(10))
            for word in words
        )

    assert compute_cost(SEGMENTER.segment(name)) == pytest.approx(
        min(map(compute_cost, enumerate_segmentations(name)))
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://Www.EXAMPLE.org/en/17?q=/es/#x",
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/x", "a.com:80", "/de/x", None, "allow"),
        ("http://com/de/\nx://y", "com", "/de/\nx://y", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        (
            "x?to=http://a.net/" + "b" * 20_000,
            "a.net",
            "/" + "b" * 20_000,
            None,
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    urls_df = with_conflicting_columns(
        create_dataframe(spark, "url string", [case[:1] for case in cases])
    )
    classified_df = UrlClassifier.fit(urls_df, SEGMENTER).judge(urls_df, jobs.URL_RULES)
    assert collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert collect_sorted_rows(classified_df.select("row", "label").distinct()) == [
        ("row", "label")
    ]


def test_classifier_generalizes_to_unseen_concatenations(spark):
    examples = [
        ("http://cheap-pills.test/buy", True),
        ("http://best-casino.test/buy", True),
    ]
    examples += [
        ("http://garden-tools.test/help", False),
        ("http://roads-online.test/map", False),
    ]
    labelled_df = create_dataframe(spark, "url string, bad boolean", examples)
    unseen_df = create_dataframe(
        spark,
        "url string",
        [("http://cheapcasino.test/",), ("http://onlinegarden.test/",), ("a://b/buy",)],
    )
    classified_df = UrlClassifier.fit(labelled_df, SEGMENTER, labelled_df.bad).judge(
        unseen_df
    )
    assert collect_sorted_rows(classified_df, "host_words", "verdict") == [
        (["b"], "block"),
        (["cheap", "casino", "test"], "block"),
        (["online", "garden", "test"], "allow"),
    ]


def test_url_job_applies_rules_and_falls_back_to_hostname(spark, data_dir):
    expected = []
    for page_id, url in sorted(read_table_rows(data_dir, "pages", "page_id", "url")):
        host, slash, path_tail = re.split("[?#]", url.partition("://")[2])[0].partition(
            "/"
        )
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule.host}")
            and (slash + path_tail).startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        fallback_verdict = (
            "block" if re.search("casino|bets|pills|ads|spam|adult", host) else "allow"
        )
        expected.append(
            (
                page_id,
                host,
                slash + path_tail,
                rule,
                matching_rules.get(rule, fallback_verdict),
            )
        )
    assert (
        collect_sorted_rows(
            jobs.judge_urls(spark, data_dir),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )
