"""Tests for the lookup and ordering operators, which spread hot keys and large groups across tasks to avoid skew."""

from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from isohyet.operators import lookups, ordering
from isohyet.operators.lookups import Lookup, broadcast_limit, find_hot_keys
from tests.support.frames import (
    create_dataframe,
    get_physical_plan,
    session_settings,
    collect_sorted_rows,
)


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share one join key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(20_000).selectExpr("id AS key", "string(id) AS name")


def test_lookup_matches_regular_join(skewed_facts, dimension, either_size):
    lookup = Lookup(dimension, ["key"])
    for how in ("left", "inner"):
        assert collect_sorted_rows(
            lookup.attach(skewed_facts, "id", how)
        ) == collect_sorted_rows(skewed_facts.join(dimension, "key", how))


def test_dimension_is_broadcast_only_within_threshold(spark, skewed_facts):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        small_lookup, large_lookup = (
            Lookup(
                spark.range(100).selectExpr(
                    "id AS key", f"repeat('x', {length}) AS name"
                ),
                ["key"],
            )
            for length in (10, 20_000)
        )
        assert (small_lookup.is_broadcast, large_lookup.is_broadcast) == (True, False)
        assert "hashpartitioning" not in get_physical_plan(
            small_lookup.attach(skewed_facts, "id")
        )
        assert "ShuffledHashJoin" in get_physical_plan(
            large_lookup.attach(skewed_facts, "id")
        )


def test_uses_sort_merge_join_when_partition_may_not_fit_in_memory(
    skewed_facts, dimension, as_if_large, monkeypatch
):
    assert "SortMergeJoin" in get_physical_plan(
        Lookup(dimension, ["key"], unique_keys=False).attach(skewed_facts, "id")
    )
    monkeypatch.setattr(lookups, "HASH_TABLE_BYTES", 1_000)
    assert "SortMergeJoin" in get_physical_plan(
        Lookup(dimension, ["key"]).attach(skewed_facts, "id")
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, skewed_facts, dimension, as_if_large
):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        joined_df = Lookup(dimension, ["key"]).attach(skewed_facts, "id")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 20


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(
        spark.range(10_000).selectExpr("id % 1000 AS key"), ["key"]
    ).isEmpty()


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("123", 123), ("10485760b", 10 << 20), ("64MB", 64 << 20)],
)
def test_broadcast_limit_parses_session_config(spark, setting, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == size


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5_000).selectExpr("(id * 7919) % 5000 AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = ordering.with_row_number(df, [desc("value")], "place", start=0)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, 4_999 - value) for value in range(5_000)
    ]


def test_first_rows_avoids_shuffle(spark):
    head_df = ordering.first_rows(
        spark.range(1_000).selectExpr("999 - id AS value"), "value", 3
    )
    assert collect_sorted_rows(head_df) == [(1, 0), (2, 1), (3, 2)]
    assert "Exchange" not in get_physical_plan(head_df)


def known(values):
    return [value for value in values if value is not None]


@pytest.mark.parametrize("slice_rows", [4, 1_000])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", None]), st.none() | st.integers(-9, 9)
        ),
        min_size=12,
    )
)
@example([("a", 1), *[("a", None)] * 20, ("a", 2), ("b", None)])
def test_running_totals_and_previous_values_match_python_reference(
    spark, monkeypatch, slice_rows, entries
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", slice_rows)
    rows = [(step, group, value) for step, (group, value) in enumerate(entries)]
    df = create_dataframe(spark, "step int, name string, value bigint", rows[::-1])

    expected_totals = []
    expected_previous = []
    expected_next = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[1])), key=lambda row: row[1]
    ):
        steps, _, values = zip(*group_rows, strict=True)
        for index, step in enumerate(steps):
            preceding = known(values[:index])
            following = known(values[index + 1 :])
            group_values = known(values)
            expected_totals.append(
                (step, sum(preceding), sum(group_values) if group_values else None)
            )
            expected_previous.append((step, preceding[-1] if preceding else None))
            expected_next.append((step, following[0] if following else None))

    scan_args = (df, ["name"], ["step"], ["value"])
    assert collect_sorted_rows(
        ordering.with_running_totals(*scan_args), "step", "value_before", "value_total"
    ) == sorted(expected_totals)
    assert collect_sorted_rows(
        ordering.with_previous_values(*scan_args), "step", "value"
    ) == sorted(expected_previous)
    assert collect_sorted_rows(
        ordering.with_previous_values(*scan_args, descending=True), "step", "value"
    ) == sorted(expected_next)
