"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import zlib

import pytest

from isohyet.llm import jobs
from isohyet.llm.folding import normalize_words
from isohyet.llm.tables import read_table
from isohyet.llm.toxicity import ToxicityLexicon
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.frames import create_dataframe, collect_sorted_rows


def classify_texts(spark, lexicon, texts):
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", lexicon.judge("text").alias("found")
    )
    return [result for _, result in collect_sorted_rows(scored_df)]


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("1D10T!! $tup!d l0s3r", "idiot stupid loser"),
        ("іdіοt ｍｏｒｏｎ \U0001d42ccum", "idiot moron scum"),
        ("id​i\xadot s̶c̶um", "idiot scum"),
        ("scum$$$ worthle$$ “fool”\U0001f621jerk", "scum worthless fool jerk"),
        ("455 costs $5, Été!", "455 costs 5 été"),
    ],
)
def test_normalizes_obfuscated_words(text, folded):
    assert b" ".join(normalize_words(text.encode())).decode() == folded


def test_terms_match_whole_words_and_skip_exceptions(spark):
    cases = {
        "You 1d10ts!": ["idiot*"],
        "what a c1own, shut\n up": ["shut up", "clown"],
        "Scumbria has a foolproof jerkin": [],
        "Empty the trash cans; an idiot-proof job": [],
        "trash can, trash person": ["trash"],
    }
    assert [
        result.terms for result in classify_texts(spark, ToxicityLexicon(), cases)
    ] == list(cases.values())


def test_score_increases_with_matches_and_decreases_with_length(spark):
    texts = [
        None,
        "",
        generate_text(1, 50),
        f"{generate_text(1, 60_000)} idiot",
        f"{generate_text(1, 200)} idiot",
    ]
    texts.append(f"{generate_text(1, 199)} idiot moron")
    null_text, empty_text, clean_text, long_text, one_match, two_matches = (
        result.score for result in classify_texts(spark, ToxicityLexicon(), texts)
    )
    assert (
        0
        < null_text
        == empty_text
        == clean_text
        < long_text
        < 0.5
        < one_match
        < two_matches
        < 1
    )
    assert classify_texts(spark, ToxicityLexicon({}, 0.0, ()), ["idiot"]) == [(0.5, [])]


def test_refit_learns_foreign_language_stems_from_labels(spark):
    insults = {
        n: f"zorgl{'aeiu'[n % 4]} zorgl{'nrst'[n % 3]}" for n in range(0, 150, 5)
    }
    rows = [
        (n, f"{generate_text(n, 80)} {insults.get(n, 'zorp')}") for n in range(150)
    ] + [(1, None), (None, "zorgla")]
    labels_df = create_dataframe(
        spark,
        "doc_id bigint, toxic int",
        [(n, int(n in insults)) for n in range(150)] + [(None, None)],
    )
    lexicon = ToxicityLexicon({}).refit(documents(spark, rows), labels_df)
    unseen_toxic, benign = classify_texts(
        spark,
        lexicon,
        [f"{generate_text(500, 80)} Z0rglox zorglym", f"{generate_text(500, 80)} zorp"],
    )
    assert benign.score < 0.1 and unseen_toxic.score > 0.5


def test_refit_with_single_class_labels_is_a_no_op(spark):
    labels_df = create_dataframe(
        spark, "doc_id bigint, toxic int", [(1, 0), (6, 0), (7, None)]
    )
    assert (
        ToxicityLexicon().refit(documents(spark, make_edge_case_rows()), labels_df)
        == ToxicityLexicon()
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    labels_by_id = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = jobs.score_toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.95
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_dir, tmp_path
):
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        jobs.score_toxicity(spark, str(tmp_path))
    ) == collect_sorted_rows(jobs.score_toxicity(spark, data_dir))
