"""Unpivoting from wide to long format, so that many measurement columns can share one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get

from isohyet.functions.sqltext import (
    double_literal,
    quoted,
    quoted_list,
    string_array_literal,
    with_sql_columns,
)


def unpivot_by_position(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, position, value)`` rows. The columns must have the same type.

    Grouping by a small integer is about a third faster than grouping by the names that ``unpivot`` emits.
    Use :func:`column_name_at` to restore the names after aggregation.
    """
    return df.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({quoted_list(columns)})) AS (position, value)",
    )


def create_placeholder_rows(spark: SparkSession, num_columns: int) -> DataFrame:
    """Create one row for each ``position`` from 0 to ``num_columns - 1``.

    Unioning these in before grouping by position gives every column a result, even if the table is empty.
    """
    return spark.range(num_columns, numPartitions=1).selectExpr("int(id) AS position")


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Map a position from :func:`unpivot_by_position` back to its ``column_name``."""
    return get(string_array_literal(columns), position_col).alias("column_name")


def unpivot_aggregates(
    wide_df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot per-column aggregates into ``(*keep, column_name, *metrics)``.

    Each metric is a SQL template where ``{0}`` is the column's position, such as ``_count_{0}``.
    """
    struct_template = (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
        + ")"
    )
    struct_exprs = ", ".join(
        struct_template.format(position) for position in range(len(columns))
    )
    long_df = wide_df.selectExpr(
        *map(quoted, keep), f"posexplode(array({struct_exprs})) AS (position, figures)"
    )
    return long_df.select(*keep, column_name_at(columns), "figures.*")


def with_column_constants(
    long_df: DataFrame,
    columns: Sequence[str],
    output_cols: Sequence[str],
    constants: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Add each source column's constants as ``output_cols``, looked up by ``position``; null if it has none."""
    constants_by_position = [
        constants.get(column, [None] * len(output_cols)) for column in columns
    ]
    lookup_exprs = {
        name: f"array({', '.join(double_literal(values[index]) for values in constants_by_position)})[position]"
        for index, name in enumerate(output_cols)
    }
    return with_sql_columns(long_df, lookup_exprs)
