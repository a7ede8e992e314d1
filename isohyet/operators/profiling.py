"""Data profiling: null counts, distinct counts, duplicate counts and class frequencies.

Each operator takes a list of columns and scans the table once (twice for duplicates), regardless of the list's length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from isohyet.functions.sqltext import (
    named,
    quoted,
    string_array_literal,
    with_sql_columns,
)
from isohyet.operators.distributions import (
    COUNT_AGGREGATES,
    STATISTICS,
    Distributions,
    value_frequencies,
)
from isohyet.operators.ordering import with_row_number
from isohyet.operators.reshaping import column_name_at
from isohyet.workspace import materialize, limit_scan_partition_size

# Approximate number of full rows that each task compares when counting duplicates.
COMPARED_ROWS_PER_TASK = 250_000

_ROW_BUCKETS = 4096


def count_non_nulls(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, row_count, present)``, where ``present`` is an array of each column's non-null count."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in columns)
    return rows.groupBy(*by).agg(
        *named({"row_count": "count(*)", "present": f"array({count_exprs})"})
    )


def add_group_attribute_counts(
    counts_df: DataFrame, attribute_cols: Sequence[str]
) -> DataFrame:
    """Extend the output of :func:`count_non_nulls` with counts for joined columns that are constant per group."""
    count_exprs = ", ".join(
        f"if({quoted(name)} IS NULL, 0, row_count)" for name in attribute_cols
    )
    return with_sql_columns(counts_df, {"present": f"present || array({count_exprs})"})


def derive_null_counts(
    counts_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`null_counts` from the output of :func:`count_non_nulls`, which may have a finer grain."""
    null_count_exprs = ", ".join(
        f"sum(row_count - present[{index}])" for index in range(len(columns))
    )
    totals_df = counts_df.groupBy(*by).agg(
        *named({"row_count": "sum(row_count)", "gaps": f"array({null_count_exprs})"})
    )
    null_percent = expr("try_divide(100D * null_count, row_count) AS null_percent")
    per_column_df = totals_df.selectExpr(
        "*", "posexplode(gaps) AS (position, null_count)"
    )
    return per_column_df.select(
        *by, column_name_at(columns), "row_count", "null_count", null_percent
    )


def null_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, row_count, null_count, null_percent)`` for each listed column."""
    return derive_null_counts(count_non_nulls(rows, columns, by), columns, by)


def count_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row of ``(row_count, distinct_rows, duplicate_rows)``. Nulls compare as equal.

    Most rows are distinct, so partial aggregation before the shuffle would only fill each task's memory
    with its whole input. Rows are instead repartitioned first, with the partition count based on the row
    count. Only skewed hash buckets are pre-aggregated, so that a hot key's rows do not all land in one task.
    The result is materialized eagerly, so that the scan's partitions can also be sized by row count.
    """
    bucket = pmod(xxhash64(*columns), lit(_ROW_BUCKETS))
    count_expr = count("*").alias("_copies")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed = bucket.isin(
        [
            key
            for key, size in bucket_sizes.items()
            if size > total / _ROW_BUCKETS + COMPARED_ROWS_PER_TASK
        ]
    )
    num_partitions = max(
        math.ceil(total / COMPARED_ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    unskewed_df = rows.filter(~skewed).repartition(num_partitions, *columns)
    counts_df = (
        unskewed_df.groupBy(*columns)
        .agg(count_expr)
        .union(rows.filter(skewed).groupBy(*columns).agg(count_expr))
    )
    totals_df = counts_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count", "count(*) AS distinct_rows"
    )
    with limit_scan_partition_size(rows.sparkSession, total):
        return materialize(
            totals_df.selectExpr("*", "row_count - distinct_rows AS duplicate_rows")
        )


def rank_values_by_first_seen(rows: DataFrame, column: str, id_col: str) -> DataFrame:
    """Return ``(column, first_id, row_count, first_seen_rank)`` for each distinct value, including null."""
    values_df = rows.groupBy(column).agg(
        F.min(id_col).alias("first_id"), count("*").alias("row_count")
    )
    return with_row_number(values_df, ["first_id"], "first_seen_rank")


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return ``(column, row_count, share, frequency_rank)`` for each non-null value, breaking ties by value."""
    counts_df = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    ranked_df = with_row_number(
        counts_df, [desc("row_count"), column], "frequency_rank"
    )
    share = col("row_count") / lit(ranked_df.agg(F.sum("row_count")).first()[0])
    return ranked_df.select(
        column, "row_count", share.alias("share"), col("frequency_rank").cast("int")
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, type, null count, exact distinct count and, if numeric, summary statistics.

    Null counts as a distinct value.
    """
    dtypes = {name: rows.schema[name].dataType for name in columns}
    numeric_cols = [name for name in columns if isinstance(dtypes[name], NumericType)]
    other_cols = [name for name in columns if name not in numeric_cols]

    frequencies_df = value_frequencies(rows, other_cols, "string")
    other_counts_df = frequencies_df.groupBy(column_name_at(other_cols)).agg(
        *named(COUNT_AGGREGATES)
    )
    stats_df = (
        Distributions(rows, numeric_cols)
        .summary()
        .unionByName(other_counts_df, allowMissingColumns=True)
    )

    position = (
        array_position(string_array_literal(columns), col("column_name")) - 1
    ).cast("int")
    type_names = string_array_literal(dtype.simpleString() for dtype in dtypes.values())
    return stats_df.withColumns(
        {"column_position": position, "data_type": get(type_names, position)}
    ).selectExpr(
        "column_name",
        "column_position",
        "data_type",
        "value_count + null_count AS row_count",
        "value_count AS non_null_count",
        "null_count",
        "try_divide(100D * null_count, value_count + null_count) AS null_percent",
        "distinct_values + if(null_count > 0, 1, 0) AS distinct_count",
        *STATISTICS,
    )
