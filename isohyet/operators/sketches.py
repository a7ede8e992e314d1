"""Approximate profiling with fixed-size sketches, in a single pass and without shuffling input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import named, quoted, quoted_list
from isohyet.operators.reshaping import unpivot_aggregates

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_KLL_SIZE = 16_000

# Sketches are merged in two stages, so that no single task has to merge the sketches of every partition.
_MERGE_GROUPS = 256


def estimate_distinct_counts(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``(subject, row_count, estimate)`` with the approximate distinct count of each named column set.

    Null counts as a value.
    """

    def null_safe_hash_sql(columns: Sequence[str]) -> str:
        # Spark's hash skips nulls, so without the null flags (1, null) and (null, 1) would collide.
        null_flags = ", ".join(f"isnull({quoted(name)})" for name in columns)
        return f"xxhash64({quoted_list(columns)}, {null_flags})"

    hash_exprs = [null_safe_hash_sql(columns) for columns in column_sets.values()]
    sketches_df = _build_sketches(
        df, hash_exprs, f"hll_sketch_agg({{}}, {_HLL_BITS})", "hll_union_agg({})"
    )
    metrics = {
        "row_count": "row_count",
        "estimate": "if(row_count = 0, 0, hll_sketch_estimate(_sketch_{0}))",
    }
    return unpivot_aggregates(
        sketches_df, list(column_sets), metrics
    ).withColumnRenamed("column_name", "subject")


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, quartile, value_count, estimate)``. Each estimate is an actual value from the column."""
    value_exprs = [f"double({quoted(name)})" for name in columns]
    build_template, merge_template = (
        f"kll_{step}_agg_double({{}}, {_KLL_SIZE})" for step in ("sketch", "merge")
    )
    count_expr = "coalesce(kll_sketch_get_n_double(_sketch_{0}), 0)"
    estimates = f"if({count_expr} = 0, NULL, kll_sketch_get_quantile_double(_sketch_{{0}}, array(0.25D, 0.5D, 0.75D)))"
    sketches_df = _build_sketches(df, value_exprs, build_template, merge_template)
    per_column_df = unpivot_aggregates(
        sketches_df, columns, {"value_count": count_expr, "estimates": estimates}
    )
    return per_column_df.selectExpr(
        "*", "explode(array(1, 2, 3)) AS quartile"
    ).selectExpr(
        "column_name",
        "quartile",
        "value_count",
        "get(estimates, quartile - 1) AS estimate",
    )


def _build_sketches(
    df: DataFrame, value_exprs: Sequence[str], build_template: str, merge_template: str
) -> DataFrame:
    """Return a single row of ``(row_count, _sketch_0, ...)``, with one sketch per SQL expression in ``value_exprs``."""
    inputs = {f"_sketch_{index}": expr for index, expr in enumerate(value_exprs)}
    # The group does not affect the merged result, so it is safe to derive it from the partition id.
    grouped = df.select(
        *named({"_group": f"spark_partition_id() % {_MERGE_GROUPS}", **inputs})
    ).groupBy("_group")
    partial_df = grouped.agg(
        *named(
            {
                "row_count": "count(*)",
                **{name: build_template.format(name) for name in inputs},
            }
        )
    )
    merge_exprs = {name: merge_template.format(name) for name in inputs}
    return partial_df.agg(
        *named({"row_count": "coalesce(sum(row_count), 0)", **merge_exprs})
    )
