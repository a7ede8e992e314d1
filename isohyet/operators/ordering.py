"""Row numbering and ordered window operations that avoid processing a whole group in one task.

A plain window runs each group in a single task. Here a large table is range-partitioned by the sort
order; each partition is processed independently and then adjusted using aggregates of the preceding ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    signum,
    spark_partition_id,
    struct,
)

from isohyet.functions.sqltext import (
    PRECEDING_ROWS_FRAME,
    named,
    quoted,
    quoted_list,
    window_sql,
    with_sql_columns,
)
from isohyet.workspace import materialize

# Approximate maximum number of rows per range partition (slice).
SLICE_ROWS = 500_000

_BUCKETS_PER_DOUBLING = 16


def first_rows(
    df: DataFrame, id_col: str, count: int, output_col: str = "row_position"
) -> DataFrame:
    """Return the ``count`` rows with the lowest ids, numbered from 1.

    The cutoff id is computed from the id column alone, so the full scan can skip nearly all other rows.
    """
    cutoff_id = (
        df.select(id_col)
        .orderBy(id_col)
        .limit(count)
        .agg(F.max(id_col))
        .collect()[0][0]
    )
    limited_df = df.filter(F.col(id_col) <= lit(cutoff_id)).orderBy(id_col).limit(count)
    return limited_df.select(
        row_number().over(Window.orderBy(id_col)).alias(output_col), "*"
    )


def covering_ranges(
    df: DataFrame, id_col: str, count: int = 64
) -> list[tuple[int, int]]:
    """Return at most ``count`` inclusive ranges that cover all integer ids and exclude the widest gaps.

    Ids are bucketed by the logarithm of their distance from the median, which yields at most about
    2,000 buckets and isolates an outlier id in its own range.
    """
    median = df.agg(percentile_approx(id_col, 0.5)).collect()[0][0] or 0
    distance = F.col(id_col).cast("double") - median
    bucket = signum(distance) * floor(_BUCKETS_PER_DOUBLING * log2(1 + F.abs(distance)))
    bucket_bounds_df = (
        df.dropna(subset=id_col).groupBy(bucket).agg(F.min(id_col), F.max(id_col))
    )
    buckets = sorted(
        (min_id, max_id) for _, min_id, max_id in bucket_bounds_df.collect()
    )
    if not buckets:
        return []
    gaps = [
        (prev_max, next_min)
        for (_, prev_max), (next_min, _) in pairwise(buckets)
        if next_min - prev_max > 1
    ]
    widest_gaps = sorted(
        heapq.nlargest(count - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    boundaries = [buckets[0][0], *chain.from_iterable(widest_gaps), buckets[-1][1]]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number in the given sort order. The order should have no ties."""
    local_ids = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Checkpointing fixes the sampled range boundaries, so both passes below see the same partitions.
    sorted_df = materialize(df.orderBy(*order).withColumns(local_ids))
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_row_number = start
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_serial
        next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.selectExpr(
        *map(quoted, df.columns), f"_serial + {offset_expr} AS {quoted(output_col)}"
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, the sum of the group's preceding rows, and ``<amount>_total``, the group total.

    ``df`` is read more than once, so pass a materialized DataFrame.
    """

    def build_sum_exprs(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, str]:
        preceding = window_sql(partition_by, order_by, frame=PRECEDING_ROWS_FRAME)
        full = window_sql(partition_by)
        return {
            **{
                f"{name}_before": f"coalesce(sum({quoted(name)}) OVER {preceding}, 0)"
                for name in amounts
            },
            **{f"{name}_total": f"sum({quoted(name)}) OVER {full}" for name in amounts},
        }

    sliced_df = _assign_range_slices(df, group_cols, order)
    if sliced_df is None:
        return with_sql_columns(df, build_sum_exprs(group_cols, order))

    slice_sums_df = sliced_df.groupBy("_group", "_slice").agg(
        *named({name: f"sum({quoted(name)})" for name in amounts})
    )
    offsets_df = with_sql_columns(
        slice_sums_df, build_sum_exprs(["_group"], ["_slice"])
    ).drop(*amounts)
    local_exprs = build_sum_exprs(["_group", "_slice"], order)
    global_exprs = {
        col: f"{quoted(col)} + {local_exprs[col]}"
        for col in (f"{name}_before" for name in amounts)
    }
    return with_sql_columns(
        sliced_df.join(offsets_df, ["_group", "_slice"]), global_exprs
    ).drop("_group", "_slice")


def with_previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Replace each column with its last non-null value among the group's strictly preceding rows.

    ``df`` is read more than once, so pass a materialized DataFrame.
    """

    def previous_value_sql(
        name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        return f"last({quoted(name)}, true) OVER {window_sql(partition_by, order_by, descending, PRECEDING_ROWS_FRAME)}"

    sliced_df = _assign_range_slices(df, group_cols, order)
    if sliced_df is None:
        return with_sql_columns(
            df, {name: previous_value_sql(name, group_cols, order) for name in columns}
        )

    sort_key = f"struct({quoted_list(order)})"
    last_values_df = sliced_df.groupBy("_group", "_slice").agg(
        *named(
            {name: last_non_null_sql(name, sort_key, descending) for name in columns}
        )
    )
    fallbacks = {
        f"_carried_{i}": previous_value_sql(name, ["_group"], ["_slice"])
        for i, name in enumerate(columns)
    }
    joined_df = sliced_df.join(
        last_values_df.select("_group", "_slice", *named(fallbacks)),
        ["_group", "_slice"],
    )
    global_exprs = {
        name: f"coalesce({previous_value_sql(name, ['_group', '_slice'], order)}, {fallback_col})"
        for name, fallback_col in zip(columns, fallbacks, strict=True)
    }
    return with_sql_columns(joined_df, global_exprs).select(*df.columns)


def last_non_null_sql(column: str, key: str, descending: bool = False) -> str:
    """Return a SQL aggregate for a column's last non-null value, ordered by the SQL expression ``key``."""
    return f"{'min_by' if descending else 'max_by'}({quoted(column)}, if({quoted(column)} IS NULL, NULL, {key}))"


def _assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Range-partition by group and sort order and add the partition id as ``_slice``.

    Returns ``None`` if all rows fit in one partition. ``_group`` packs the group columns into a struct,
    which serves as a null-safe join key.
    """
    num_partitions = math.ceil(df.count() / SLICE_ROWS)
    if num_partitions <= 1:
        return None
    key_cols = {"_group": struct(lit(0), *group_cols), "_slice": spark_partition_id()}
    return materialize(
        df.repartitionByRange(num_partitions, *group_cols, *order).withColumns(key_cols)
    )
