"""Unit tests for the train/test split, scaling, encoding and imputation operators."""

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from isohyet.operators import gap_filling, splitting
from isohyet.operators.encoding import OneHotEncoding, with_category_codes
from isohyet.operators.gap_filling import DailySeries
from isohyet.operators.modes import ModeImputer, ValueCounts
from isohyet.operators.scaling import ScalingModel
from isohyet.plans import features, features_sql
from isohyet.sources.outputs import Table
from tests.support.comparison import run_sql
from tests.support.frames import create_dataframe, collect_sorted_rows

DAILY_SERIES = DailySeries(["region"], "day", "id", ["v"])


def create_series_df(spark, entries):
    """Create a DataFrame from ``(region, day offset, value)`` tuples, assigning IDs in input order."""
    dates_by_offset = {
        offset: date(2024, 1, 1) + timedelta(offset) for offset in range(10)
    }
    rows = [
        (index, region, dates_by_offset.get(day), value)
        for index, (region, day, value) in enumerate(entries)
    ]
    return create_dataframe(
        spark, "id bigint, region string, day date, v double", rows[::-1]
    )


def values(df):
    return [value for _, value in collect_sorted_rows(df, "id", "v")]


def held_out(split_df):
    return {row.id for row in splitting.filter_test_split(split_df).collect()}


def test_hash_split_is_stable_as_table_grows(spark):
    ids_before, ids_after = (
        held_out(splitting.split_by_hash(spark.range(size), "id"))
        for size in (1_000, 5_000)
    )
    assert ids_before == {row_id for row_id in ids_after if row_id < 1_000}
    assert len(ids_after) == pytest.approx(1_000, rel=0.1)


@pytest.mark.parametrize(
    ("size", "share", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (70_001, 0.2, 14_001)],
)
def test_exact_split_has_expected_size_regardless_of_partitioning(
    spark, size, share, expected
):
    test_ids = held_out(splitting.split_exactly(spark.range(size), "id", share))
    assert len(test_ids) == expected
    assert test_ids == held_out(
        splitting.split_exactly(spark.range(size).repartition(3), "id", share)
    )


def test_exact_split_depends_on_seed(spark):
    first_ids, second_ids = (
        held_out(splitting.split_exactly(spark.range(1_000), "id", seed=seed))
        for seed in (1, 2)
    )
    assert len(first_ids & second_ids) < 80


def test_splits_reject_invalid_fraction_and_duplicate_keys(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splitting.split_by_hash(spark.range(5), "id", 20)
    with pytest.raises(ValueError, match="unique"):
        splitting.split_exactly(spark.range(10).selectExpr("1 AS id"), "id")


def test_exact_split_of_observations_is_balanced_across_groups(spark, data_dir):
    labelled_sql = "SELECT *, month(obs_date) AS month FROM observations WHERE rain_tomorrow IN ('Yes', 'No')"
    observations_pdf = run_sql(data_dir, labelled_sql).to_pandas()
    split_pdf = (
        features.split_exact_size(spark, data_dir)
        .toPandas()
        .merge(observations_pdf, on="obs_id", how="outer")
    )
    split_pdf = split_pdf.assign(
        is_test=split_pdf.side == "test",
        tenth=pd.qcut(split_pdf.obs_id, 10, labels=False),
    )
    assert (
        len(split_pdf) == len(observations_pdf)
        and (split_pdf.target == split_pdf.rain_tomorrow).all()
    )
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    for column in ("station", "month", "target", "tenth"):
        test_fractions = (
            split_pdf.groupby(column)
            .is_test.agg(["size", "mean"])
            .query("size >= 1000")["mean"]
        )
        assert len(test_fractions) and test_fractions.between(0.15, 0.25).all()


def test_scaling_preserves_nulls_and_handles_constant_and_all_null_columns(spark):
    schema = "a int, constant double, empty double"
    train_df = create_dataframe(
        spark, schema, [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)]
    )
    model = ScalingModel.fit(train_df, train_df.columns)
    scaled_df = model.transform(
        create_dataframe(spark, schema, [(None, 0.1, None), (5, 2.1, 7)])
    )
    assert collect_sorted_rows(scaled_df) == [(None, 0, None), (3, 2, None)]


def test_scaling_model_is_restored_from_saved_statistics(spark, small_dir, tmp_path):
    features.scaler_statistics(spark, small_dir, str(tmp_path))
    restored_model = ScalingModel.from_statistics(
        Table(spark, str(tmp_path / "scaling")).latest()
    )
    for row in run_sql(small_dir, features_sql.SCALING_STATISTICS).to_pylist():
        assert restored_model.moments[row["column_name"]] == pytest.approx(
            (row["mean_value"], row["scale_value"])
        )


def test_category_codes_follow_code_point_order(spark):
    names = ["", "Z", "a", "é", "Ａ", "\U0001f327"]
    df = create_dataframe(
        spark, "id int, name string", list(enumerate([*names, None, "a"]))
    )
    encoded_df = with_category_codes(df, "name", "code", "id")
    assert [code for _, code in collect_sorted_rows(encoded_df, "id", "code")] == [
        0,
        1,
        2,
        3,
        4,
        5,
        -1,
        2,
    ]


def test_one_hot_drops_first_category_and_orders_null_last(spark):
    df = create_dataframe(
        spark, "zone string", [("North-East",), ("Bay",), (None,), ("far west",)]
    )
    encoded_df = OneHotEncoding.fit(df, ["zone"]).with_flag_columns(df, "zone")
    assert encoded_df.columns == [
        "zone",
        "zone_North_East",
        "zone_far_west",
        "zone_null",
    ]
    assert collect_sorted_rows(encoded_df) == [
        (None, 0, 0, 1),
        ("Bay", 0, 0, 0),
        ("North-East", 1, 0, 0),
        ("far west", 0, 1, 0),
    ]


@pytest.mark.parametrize("unseen", ["Cape", None])
def test_one_hot_rejects_unseen_category(spark, unseen):
    encoding = OneHotEncoding.fit(
        create_dataframe(spark, "zone string", [("Bay",), ("Hill",)]), ["zone"]
    )
    new_df = create_dataframe(spark, "zone string", [("Bay",), (unseen,)])
    assert collect_sorted_rows(
        encoding.with_codes(new_df, "zone").where(encoding.is_unseen()), "zone"
    ) == [(unseen,)]
    with pytest.raises(
        SparkRuntimeException, match=f'Unseen category "{unseen or "null"}" in zone'
    ):
        encoding.with_flag_columns(new_df, "zone").collect()


def test_one_hot_supports_high_cardinality(spark):
    df = spark.range(10_500).selectExpr("id", "format_string('zone %05d', id) AS zone")
    encoding = OneHotEncoding.fit(df, ["zone"])
    encoded_df = encoding.with_flag_arrays(df.where("id IN (0, 1, 10499)"), "id")
    summary_df = encoded_df.selectExpr(
        "id", "size(zone_flags)", "array_position(zone_flags, 1D)"
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 10_499, 0),
        (1, 10_499, 1),
        (10_499, 10_499, 10_499),
    ]


def test_one_hot_columns_match_feature_names(spark, small_dir):
    feature_names = (
        run_sql(small_dir, features_sql.FLAG_NAMES)["feature_name"]
        .drop_null()
        .to_pylist()
    )
    assert sorted(
        features.one_hot_drop_first(spark, small_dir, as_columns=True).columns
    ) == sorted(["obs_id", *feature_names])


def test_one_hot_name_collisions_are_logged_and_rejected_as_columns(
    spark, awkward_dir, caplog
):
    features.one_hot_feature_names(spark, awkward_dir)
    assert "['region_West_Flats', 'region_west_flats']" in caplog.text
    with pytest.raises(ValueError, match="collide"):
        features.one_hot_drop_first(spark, awkward_dir, as_columns=True)


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "W", 10),
        (1, "E", 9),
        (1, "N", None),
        (1, None, None),
        (1, None, None),
        (2, None, None),
    ]
    counts = ValueCounts.of(
        create_dataframe(spark, "day int, wind string, cloud int", rows),
        ["day"],
        ["wind", "cloud"],
    )
    assert collect_sorted_rows(
        counts.group_modes(), "day", "row_count", "wind", "cloud"
    ) == [(1, 5, "E", 9), (2, 1, None, None)]


def test_global_mode_is_computed_after_group_imputation(spark):
    rows = [(1, "W"), (1, None), (1, None), (2, "E"), (2, "E"), (3, None), (None, None)]
    df = create_dataframe(
        spark,
        "id int, day int, v string",
        [(index, *row) for index, row in enumerate(rows)],
    )
    assert values(ModeImputer.fit(df, ["day"], ["v"]).transform(df, "id")) == list(
        "WWWEEWW"
    )


def test_mean_fill_propagates_row_values_not_daily_means(spark):
    df = create_series_df(
        spark,
        [
            ("A", 0, None),
            ("A", 1, 2),
            ("A", 1, None),
            ("A", 1, 6),
            ("A", 2, None),
            ("B", 1, None),
        ],
    )
    assert values(DAILY_SERIES.mean_fill(df)) == [2, 2, 4, 6, 6, None]
    assert values(DAILY_SERIES.mean_fill(df, look_ahead=False)) == [
        None,
        2,
        4,
        6,
        6,
        None,
    ]


_ENTRY_STRATEGY = st.tuples(
    st.sampled_from(["A", "A", "B", None]),
    st.sampled_from([*range(6), None]),
    st.none() | st.none() | st.integers(0, 99).map(float),
)


@given(st.lists(_ENTRY_STRATEGY, min_size=25, max_size=60))
def test_fills_match_pandas(spark, entries):
    pdf = pd.DataFrame(entries, columns=["region", "day", "v"]).astype({"v": float})
    valid_pdf = pdf.dropna(subset=["region", "day"]).sort_values("day", kind="stable")
    daily_means = valid_pdf.groupby(["region", "day"]).v.transform("mean")
    expected_by_fill = {
        DAILY_SERIES.forward_fill: valid_pdf.groupby("region").v.ffill(),
        DAILY_SERIES.backward_fill: valid_pdf.groupby("region").v.bfill(),
        DAILY_SERIES.mean_fill: valid_pdf.v.fillna(daily_means)
        .groupby(valid_pdf.region)
        .ffill()
        .groupby(valid_pdf.region)
        .bfill(),
    }
    df = create_series_df(spark, entries).selectExpr(
        "(id - 9) * 50000 AS id", "region", "day", "v"
    )
    for fill, expected in expected_by_fill.items():
        assert values(fill(df)) == [
            None if pd.isna(v) else pytest.approx(v) for v in pdf.v.fillna(expected)
        ]


@pytest.mark.parametrize(
    "spacing", ["xxhash64(id)", "id", "if(id = 0, 4611686018427387904, id)"]
)
def test_blocks_depend_on_daily_row_count_not_id_distribution(
    spark, monkeypatch, spacing
):
    monkeypatch.setattr(gap_filling, "BLOCK_BITS", 8)
    day_sql = "date_add('2024-01-01', if(id < 3000, 0, int(id % 30) + 1))"
    df = spark.range(6_000).selectExpr(
        f"{spacing} AS id", "'A' AS region", f"{day_sql} AS day", "1D AS v"
    )
    blocked_df, block_summary_df = DAILY_SERIES.cut_into_blocks(df)
    assert block_summary_df.count() < 30 + 60
    assert (
        max(size for *_, size in blocked_df.groupBy("day", "_block").count().collect())
        <= 256
    )


def test_forward_fill_is_idempotent(spark):
    filled_df = DAILY_SERIES.forward_fill(
        create_series_df(
            spark, [("A", 0, None), ("A", 1, 2), ("A", 3, None), ("A", None, None)]
        )
    )
    assert (
        values(filled_df)
        == values(DAILY_SERIES.forward_fill(filled_df))
        == [None, 2, 2, None]
    )
