"""Tests for suffix sorting, segmentation and repeated passage removal."""

import hashlib
import os
import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm import jobs, repeats
from isohyet.llm.segments import split_into_segments
from isohyet.llm.suffix_array import SuffixArray
from isohyet.llm.word_codes import encode_words, locate_words
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.frames import collect_sorted_rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 97, 98, 255]), max_size=80
).map(bytes)


@settings(max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 20), st.randoms(use_true_random=False))
def test_two_stage_suffix_sort_matches_naive_sort(text, depth, rng):
    positions = [i for i in range(len(text)) if rng.random() < 0.7]
    suffix_array = SuffixArray(text, np.array(positions, int), depth)
    prefixes = [(text + bytes(depth))[i : i + depth] for i in suffix_array.order]
    assert sorted(suffix_array.order) == positions
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert suffix_array.common_prefixes().tolist() == expected_lcp


@settings(max_examples=200)
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_size = anchor_bytes + extra_bytes
    anchor_by_window = {}
    for text, segments in zip(
        texts,
        split_into_segments(texts, window_size, anchor_bytes).to_pylist(),
        strict=True,
    ):
        start_ranges = [
            range(segment["start"], segment["start"] + segment["windows"])
            for segment in segments
        ]
        assert [i for starts in start_ranges for i in starts] == list(
            range(len(text) - window_size + 1)
        )
        for segment, starts in zip(segments, start_ranges):
            windows = [text[i : i + window_size] for i in starts]
            assert {
                anchor_by_window.setdefault(window, segment["anchor"])
                for window in windows
            } == {segment["anchor"]}
            assert segment["periodic"] or len(set(windows)) == len(windows)


def test_segments_average_over_100_windows():
    text = generate_text(1, 30_000).encode()
    assert len(split_into_segments([text], 400, 128).flatten()) < len(text) / 100


def assert_matches_brute_force(spark, rows, min_length):
    result_df = repeats.with_repeats_removed(documents(spark, rows), min_length).cache()
    expected = brute_force.remove_repeated_substrings(
        [text for _, text in rows], min_length
    )
    actual = collect_sorted_rows(result_df, "doc_id", "text", "spans", "kept_bytes")
    assert actual == sort_rows((*row, *outputs) for row, outputs in zip(rows, expected))
    return result_df


def test_job_repeat_removal_matches_brute_force(spark, data_dir):
    rows = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            rows,
            brute_force.remove_repeated_substrings([text for _, text in rows], 400),
        )
    ]
    result_df = jobs.remove_repeated_passages(spark, data_dir)
    repeated_word_counts = [
        sum(len(text.encode()[start:end].split()) for start, end in spans)
        for (_, text), (spans, _) in zip(
            rows, brute_force.remove_repeated_word_spans([text for _, text in rows], 50)
        )
    ]
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + [
        "string",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == [
        (*row, word_count)
        for row, word_count in zip(expected, repeated_word_counts, strict=True)
    ]


def test_repeated_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, f"a {passage} b"),
        (None, f"c {passage} d"),
        (2, passage[:150]),
        (3, None),
        (4, generate_text(4, 200)),
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_rows(
        jobs.remove_repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_words",
    )
    assert actual == [(None, 0, 60), (1, 0, 60), (2, 0, 0), (3, 0, 0), (4, 0, 0)]


def test_substring_removal_handles_edge_cases_and_length_threshold(spark):
    letters = "".join(random.Random(2).choices("abcdefgh", k=2_000))
    at_threshold = letters[:400]
    below_threshold = letters[400:799]
    split_passage = letters[800:1_200]
    inner_passage = letters[1_200:1_700]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                f"1{at_threshold}2",
                f"3{at_threshold}",
                f"4{below_threshold}5",
                f"6{below_threshold}7",
                split_passage[:200],
                split_passage[200:],
                split_passage,
            ],
            10,
        ),
        *enumerate(
            [
                "x" * 400,
                "y" * 401,
                "uv" * 5_000,
                f"é{inner_passage}é!",
                f"©{inner_passage}è?",
            ],
            20,
        ),
        (25, generate_text(5, 60_000)[:90_000]),
    ]
    result_df = assert_matches_brute_force(spark, rows, 400)
    remaining_text_by_id = dict(result_df.select("doc_id", "kept_text").collect())
    expected = {
        1: None,
        2: "",
        10: "12",
        16: split_passage,
        20: "x" * 400,
        21: "",
        23: "!",
        24: "?",
    }
    assert {doc_id: remaining_text_by_id[doc_id] for doc_id in expected} == expected
    assert_conflicting_columns_preserved(result_df)


def test_substring_removal_retries_frequent_passages_with_longer_anchors(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 800)
    monkeypatch.setattr(
        repeats, "_repeated_spans", search_spy := Mock(wraps=repeats._repeated_spans)
    )
    shared_passages = [generate_text(100, 30), generate_text(101, 4), "=" * 70]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 12)} {shared_passages[doc_id % 3]} {generate_text(-doc_id, 9)}",
        )
        for doc_id in range(200, 320)
    ]
    assert_matches_brute_force(spark, rows, 50)
    assert [call.kwargs["anchor_bytes"] for call in search_spy.call_args_list] == [
        16,
        48,
        50,
    ]


def test_word_codes_ignore_whitespace_and_map_back_to_word_boundaries():
    empty, blank, plain, wrapped = encode_words(
        [b"", b" \n", b"a bc def", b"\ta\r\nbc  def "]
    )
    assert empty == blank == b"" and plain == wrapped and len(plain) == 12
    assert encode_words([b""]) == [b""]
    assert locate_words(b"\ta\r\nbc  def ", [0, 1], [12, 11]) == ([1, 4], [11, 6])


def assert_words_match_brute_force(spark, rows, min_length):
    result_df = repeats.with_repeated_words_removed(
        documents(spark, rows), min_length
    ).cache()
    expected = brute_force.remove_repeated_word_spans(
        [text for _, text in rows], min_length
    )
    actual = collect_sorted_rows(result_df, "doc_id", "text", "spans", "kept_bytes")
    assert actual == sort_rows((*row, *outputs) for row, outputs in zip(rows, expected))
    return result_df


def test_word_removal_handles_edge_cases_and_length_threshold(spark):
    at_threshold = generate_text(40, 50)
    below_threshold = generate_text(41, 49)
    wrapped = at_threshold.replace(" ", "\r\n")
    texts = [
        f"é {at_threshold} è",
        f"{wrapped}\nend",
        f"1 {below_threshold} 2",
        f"3 {below_threshold} 4",
        "x " * 50,
        "y " * 51,
        "u v " * 5_000,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 10),
        (25, generate_text(5, 60_000)[:90_000]),
    ]
    result_df = assert_words_match_brute_force(spark, rows, 50)
    remaining_text_by_id = dict(result_df.select("doc_id", "kept_text").collect())
    expected = {
        1: None,
        2: "",
        10: "é  è",
        11: "\nend",
        12: texts[2],
        14: texts[4],
        15: " ",
    }
    assert {doc_id: remaining_text_by_id[doc_id] for doc_id in expected} == expected
    assert_conflicting_columns_preserved(result_df)


def test_word_removal_retries_frequent_passages_with_longer_anchors(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 800)
    monkeypatch.setattr(
        repeats, "_repeated_spans", search_spy := Mock(wraps=repeats._repeated_spans)
    )
    shared_passages = [generate_text(100, 30), generate_text(101, 5), "= " * 20]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 12)} {shared_passages[doc_id % 3]} {generate_text(9 * doc_id, 9)}",
        )
        for doc_id in range(200, 320)
    ]
    assert_words_match_brute_force(spark, rows, 12)
    assert [call.kwargs["anchor_bytes"] for call in search_spy.call_args_list] == [
        12,
        46,
        48,
    ]


@pytest.mark.parametrize(
    "remove", [repeats.with_repeats_removed, repeats.with_repeated_words_removed]
)
def test_rejects_non_positive_length(spark, remove):
    with pytest.raises(ValueError, match="positive"):
        remove(documents(spark, []), 0)
