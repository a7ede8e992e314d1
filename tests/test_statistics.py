"""Tests for profiles, distributions, correlations and sketches against hand-computed values and NumPy."""

import numpy as np
import pandas as pd
import pytest

from isohyet.operators import profiling
from isohyet.operators.box_plots import compute_box_plots, find_outliers
from isohyet.operators.correlation import correlation_matrix
from isohyet.operators.distributions import STATISTICS, Distributions
from isohyet.operators.histograms import compute_histograms
from isohyet.operators.sketches import estimate_distinct_counts, estimate_quartiles
from isohyet.plans.common_sql import READINGS
from isohyet.plans.distributions import box_plot_stats
from isohyet.plans.distributions_sql import BOX_PLOTS
from isohyet.plans.features_sql import SCALING_STATISTICS
from isohyet.plans.profiling import (
    approx_distinct_counts,
    approx_quartiles,
    profile_observations,
)
from isohyet.schema import MEASUREMENTS, READING_COLUMNS
from isohyet.sources.outputs import Table
from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.frames import create_dataframe, session_settings, collect_sorted_rows


def create_double_column_df(spark, *values):
    return create_dataframe(spark, "v double", [(value,) for value in values])


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_quartiles_are_interpolated(spark):
    summary = (
        Distributions(create_double_column_df(spark, 1, 2, 3, 4, None), ["v"])
        .summary()
        .first()
    )
    assert (summary.value_count, summary.null_count) == (4, 1)
    assert [summary[name] for name in STATISTICS] == pytest.approx(
        [2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4]
    )


def test_summary_and_histogram_match_numpy_for_unique_values(spark, either_size):
    values = np.random.default_rng(1).lognormal(size=1_501) + 1e6
    distributions = Distributions(create_double_column_df(spark, *values), ["v"])
    summary = distributions.summary().first()
    expected = [
        values.mean(),
        values.std(ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    ]
    assert [summary[name] for name in STATISTICS] == pytest.approx(expected, rel=1e-11)

    expected_counts, expected_edges = np.histogram(values, "auto")
    _, lower_edges, bin_counts = zip(
        *collect_sorted_rows(
            compute_histograms(distributions), "bin_no", "bin_low", "value_count"
        ),
        strict=True,
    )
    assert list(bin_counts) == list(expected_counts)
    assert lower_edges == pytest.approx(expected_edges[:-1], rel=1e-12)


def test_last_bin_includes_maximum(spark):
    bins_df = compute_histograms(
        Distributions(create_double_column_df(spark, 0, 1, 2, 3, 4), ["v"]), bin_count=2
    )
    assert collect_sorted_rows(bins_df) == [("v", 0, 0, 2, 2), ("v", 1, 2, 4, 3)]


def test_constant_column_has_single_bin(spark):
    assert collect_sorted_rows(
        compute_histograms(Distributions(create_double_column_df(spark, 7, 7), ["v"]))
    ) == [("v", 0, 6.5, 7.5, 2)]


def test_whiskers_exclude_outliers(spark):
    df = create_double_column_df(spark, 1, 2, 3, 4, 100)
    distributions = Distributions(df, ["v"])
    assert collect_sorted_rows(compute_box_plots(distributions)) == [
        ("v", 5, 2, 3, 4, 1, 4, 0, 1)
    ]
    assert collect_sorted_rows(find_outliers(df, distributions, keep=[])) == [
        ("v", 100, "high")
    ]


def test_scaled_box_plot_standardizes_median_and_preserves_outlier_counts(
    spark, small_dir
):
    standardized_sql = f"""
        SELECT column_name, (median_value - mean_value) / scale_value AS median_value, outliers_low, outliers_high
        FROM ({BOX_PLOTS}) JOIN ({SCALING_STATISTICS}) USING (column_name)
    """
    scaled_df = box_plot_stats(spark, small_dir, scaled=True)
    actual_df = scaled_df.select(
        "column_name", "median_value", "outliers_low", "outliers_high"
    )
    assert_matches_sql(actual_df, small_dir, standardized_sql)


def test_duplicate_count_treats_nulls_as_equal(spark):
    df = create_dataframe(spark, "a int, b string", [(1, None)] * 3 + [(2, "x")])
    assert collect_sorted_rows(profiling.count_duplicates(df, ["a", "b"])) == [
        (4, 2, 2)
    ]


@pytest.mark.parametrize("columns", [["text"], ["number"], ["number", "text"]])
def test_profile_counts_null_as_distinct_value(spark, columns):
    df = create_dataframe(
        spark, "text string, number int", [("a", 1), ("a", 1), ("", 2), (None, None)]
    )
    profile_df = profiling.profile_columns(df, columns)
    assert collect_sorted_rows(
        profile_df, "column_name", "null_percent", "distinct_count"
    ) == [(name, 25, 3) for name in columns]


def test_profile_job_writes_all_reports(spark, small_dir, tmp_path):
    profile_observations(spark, small_dir, str(tmp_path))
    row_counts = {
        report_dir.name: Table(spark, str(report_dir)).latest().count()
        for report_dir in tmp_path.iterdir()
    }
    assert row_counts.keys() == {
        "column_profile",
        "first_rows",
        "repeated_readings",
        "station_names",
        "target_classes",
    }
    assert (
        row_counts["column_profile"],
        row_counts["first_rows"],
        row_counts["repeated_readings"],
    ) == (23, 5, 1)


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1, 2, 0.1), (2, 4, 0.1), (3, 6, 0.1), (4, None, 9)]
    matrix_df = correlation_matrix(
        create_dataframe(spark, "x int, y int, z double", rows), ["x", "y", "z"]
    )
    actual = {(a, b): (count, r) for a, b, count, r in matrix_df.collect()}
    assert actual["x", "y"] == actual["y", "x"] == (3, pytest.approx(1))
    assert actual["y", "z"] == (3, None)
    assert actual["z", "z"] == (4, 1)


def test_correlation_is_numerically_stable_across_arrow_batches(spark):
    rng = np.random.default_rng(2)
    input_pdf = pd.DataFrame(
        rng.normal(size=(2_000, 4)).cumsum(axis=1) + 1e7, columns=list("abcd")
    )
    input_pdf = input_pdf.mask(rng.random(input_pdf.shape) < 0.3).sort_values("a")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        matrix_pdf = correlation_matrix(
            spark.createDataFrame(input_pdf), list("abcd")
        ).toPandas()
    actual = matrix_pdf.pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    np.testing.assert_allclose(actual, (input_pdf - 1e7).corr(), atol=1e-9, rtol=0)


def assert_ranks_are_close(estimates_df, source_pdf):
    for name, quartile, count, estimate in estimates_df.collect():
        values = source_pdf[name].dropna()
        assert count == len(values)
        if count:
            assert estimate in set(values)
            assert (values < estimate).sum() <= (quartile / 4 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * count - 1
        else:
            assert estimate is None


def test_approx_quartiles_are_within_rank_error_bound(spark, any_dir):
    estimates_df = approx_quartiles(spark, any_dir)
    assert collect_sorted_rows(estimates_df, "column_name", "quartile") == [
        (c, q) for c in sorted(MEASUREMENTS) for q in (1, 2, 3)
    ]
    assert_ranks_are_close(estimates_df, run_sql(any_dir, READINGS).to_pandas())


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    df = spark.range(0, 600_000, numPartitions=20).selectExpr("sqrt(id) AS v")
    assert_ranks_are_close(
        estimate_quartiles(df, ["v"]), pd.DataFrame({"v": np.sqrt(np.arange(600_000))})
    )
    assert estimate_distinct_counts(df, {"v": ["v"]}).first().estimate == pytest.approx(
        600_000, rel=0.05
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    readings_pdf = run_sql(any_dir, READINGS).to_pandas()
    composite_keys = {
        "station_day": ["station", "obs_date"],
        "reading": list(READING_COLUMNS),
    }
    estimates = approx_distinct_counts(spark, any_dir).collect()
    assert [row.subject for row in estimates] == [*READING_COLUMNS, *composite_keys]
    for subject, row_count, estimate in estimates:
        exact_count = len(
            readings_pdf[composite_keys.get(subject, [subject])].drop_duplicates()
        )
        assert (row_count, estimate) == (
            len(readings_pdf),
            pytest.approx(exact_count, rel=0.05, abs=2),
        )


def test_composite_distinct_count_distinguishes_null_positions(spark):
    df = create_dataframe(spark, "a int, b int", [(1, None), (None, 1), (None, None)])
    assert estimate_distinct_counts(df, {"pair": ["a", "b"]}).first().estimate == 3
