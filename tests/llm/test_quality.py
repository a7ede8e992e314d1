"""Tests for the quality rules and the hierarchical quality classifier."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from isohyet.llm import jobs
from isohyet.llm.multinomials import log_ratios
from isohyet.llm.quality_classifier import DocumentClassifier, with_quality_scores
from isohyet.llm.quality_rules import QualityRules
from isohyet.llm.rows import sample_labels
from isohyet.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.frames import create_dataframe, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_retention_rates(scored_df, labels_df):
    """Return the fraction of documents retained for each quality label, low quality first."""
    rates_df = (
        scored_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    return [rate for _, rate in collect_sorted_rows(rates_df)]


def test_job_base_metrics_match_brute_force(spark, data_dir):
    rows = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    scored_df = jobs.apply_quality_rules(spark, data_dir)
    assert collect_sorted_rows(scored_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    ]
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    repeated_passage = generate_text(1, 12)
    boundary_texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        *(
            f"{repeated_passage} {generate_text(3, num_words)} {repeated_passage}"
            for num_words in (56, 55)
        ),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*boundary_texts, "a " * 9, "a " * 8, "x\n \n \nx\r\nx\n\x1c\n\x1c\n<#>"],
            10,
        ),
    ]
    docs_df = documents(spark, rows)
    scored_df = QualityRules.fit(docs_df, docs_df.limit(0)).judge(docs_df)
    assert collect_sorted_rows(scored_df, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(
        scored_df.filter("doc_id BETWEEN 10 AND 13 AND kept"), "doc_id"
    ) == [(11,), (12,)]
    assert_conflicting_columns_preserved(scored_df)


def test_log_ratio_separates_held_out_documents_by_quality(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = QualityRules.fit(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    ).judge(docs_df)
    low_quality_retention, high_quality_retention = compute_retention_rates(
        scored_df.filter("NOT base_failed"), labels_df.filter("doc_id % 2 = 1")
    )
    assert low_quality_retention < 0.05 and high_quality_retention > 0.98


def test_log_ratio_is_zero_for_unseen_buckets_and_empty_samples():
    assert log_ratios(np.array([3, 1, 0]), np.array([10, 30, 0]), 1) == pytest.approx(
        [math.log(2), -math.log(2), 0]
    )
    assert not log_ratios(np.zeros(3), np.ones(3), 1).any()


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = DocumentClassifier.fit(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = with_quality_scores(
        docs_df, model.log_odds("text"), model.base_rate, docs_df.source, docs_df.lang
    )
    low_quality_retention, high_quality_retention = compute_retention_rates(
        scored_df, labels_df.filter("doc_id % 2 = 1")
    )
    assert low_quality_retention < 0.1 and high_quality_retention > 0.98
    assert (
        jobs.classify_quality(spark, data_dir).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )


def test_ambiguous_documents_use_site_prior_weighted_by_site_size(spark, either_size):
    rng = random.Random(1)
    sites = {
        ("farm", "/a"): (60, 0.05),
        ("library", "/a"): (60, 0.97),
        ("library", "/b"): (60, 0.97),
    }
    sites |= {
        ("library", "/forum"): (60, 0.1),
        ("tiny", "/a"): (1, 0),
        (None, None): (60, 0.9),
    }
    sites |= {
        (f"other{n}", path): (30, n % 2 * 0.8 + 0.1)
        for n in range(10)
        for path in ("/a", "/b")
    }
    rows = [
        (*site, 9.0 if rng.random() < positive_rate else -9.0)
        for site, (size, positive_rate) in sites.items()
        for _ in range(size)
    ]
    ambiguous_doc_sites = [*list(sites)[:6], ("library", "/new"), ("new", "/a")]
    docs_df = create_dataframe(
        spark,
        "host string, path string, odds double",
        [*rows, *((*site, 0.0) for site in ambiguous_doc_sites)],
    )

    scored_df = with_quality_scores(
        docs_df, docs_df.odds, 0.5, docs_df.host, docs_df.path
    ).cache()
    scores = {
        (row.host, row.path): row.score
        for row in scored_df.filter("odds = 0").collect()
    }
    global_positive_rate = sum(odds > 0 for *_, odds in rows) / len(rows)
    assert scores["new", "/a"] == pytest.approx(global_positive_rate, abs=0.01)
    assert scores["farm", "/a"] < 0.15 < scores["tiny", "/a"] < global_positive_rate
    assert (
        scores["library", "/forum"]
        < 0.5
        < scores["library", "/new"]
        < scores["library", "/a"]
    )
    assert scores[None, None] > 0.7
    assert scored_df.filter("odds != 0 AND kept = (odds > 0)").count() == len(rows)


def test_retains_all_edge_case_rows_without_valid_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    model = DocumentClassifier.fit(
        docs_df,
        create_dataframe(spark, "doc_id bigint, quality int", [(4, None), (None, 0)]),
    )
    scored_df = with_quality_scores(
        docs_df,
        model.log_odds("text"),
        model.base_rate,
        docs_df.doc_id,
        lit(None).cast("string"),
    )
    assert collect_sorted_rows(scored_df, "score", "kept") == [(0.5, True)] * len(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(scored_df)


def test_sample_labels_respects_limit_and_drops_null_or_conflicting_labels(spark):
    labels_df = create_dataframe(
        spark,
        "doc_id bigint, quality int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)],
    )
    assert collect_sorted_rows(sample_labels(labels_df, "quality", 10)) == [
        (1, True),
        (4, False),
    ]
    assert sample_labels(labels_df, "quality", 1).count() == 1
