"""Exact statistics of numeric columns, computed from a frequency table.

Sensor readings have low cardinality, so each task pre-aggregates to a few thousand counts before the
shuffle. For high-cardinality columns the results stay exact and the work stays distributed, because
no step gathers a column's values in a single task, as Spark's ``percentile`` would. Box plots and
histograms reuse the same frequency table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from isohyet.functions.sqltext import named, quoted, with_sql_columns
from isohyet.operators.ordering import with_running_totals
from isohyet.operators.reshaping import (
    column_name_at,
    create_placeholder_rows,
    unpivot_by_position,
)
from isohyet.workspace import materialize

# Aggregate expressions over a frequency table.
COUNT_AGGREGATES = {
    "null_count": "sum(if(value IS NULL, frequency, 0))",
    "value_count": "sum(if(value IS NULL, 0, frequency))",
    "distinct_values": "count(value)",
}

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def value_frequencies(
    df: DataFrame, columns: Sequence[str], value_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, position, value, frequency)``: the count of each value, including null, in each column.

    When ungrouped, each column also gets a null placeholder row with frequency 0, so that every
    column is represented even if the input is empty.
    """
    cast_df = with_sql_columns(
        df, {name: f"{value_type}({quoted(name)})" for name in columns}
    )
    unpivoted_df = unpivot_by_position(cast_df, columns, by)
    counts_df = unpivoted_df.groupBy(*by, "position", "value").agg(
        count("*").alias("frequency")
    )
    if by:
        return counts_df
    return counts_df.union(
        create_placeholder_rows(df.sparkSession, len(columns)).selectExpr(
            "position", "NULL", "0L"
        )
    )


class Distributions:
    """Distributions of numeric columns, overall or per group. The input is scanned once."""

    def __init__(self, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()):
        self.columns = list(columns)
        self.by = list(by)
        self.frequencies = materialize(value_frequencies(df, columns, "double", by))

    def summary(self) -> DataFrame:
        """Compute the :data:`COUNT_AGGREGATES` and :data:`STATISTICS` for each group and column.

        Uses the sample standard deviation. Quantile p is linearly interpolated at zero-based rank p(n - 1).
        """
        group_keys = [*self.by, "position"]
        weighted_df = with_sql_columns(
            self.frequencies,
            {"n": "if(value IS NULL, 0, frequency)", "amount": "value * frequency"},
        )
        cumulative_df = with_running_totals(
            weighted_df, group_keys, ["value"], ["n", "amount"]
        )

        agg_exprs = {
            **COUNT_AGGREGATES,
            "min_value": "min(value)",
            "max_value": "max(value)",
            "mean": "try_divide(sum(amount), sum(n))",
            "squares": "sum(n * pow(value - try_divide(amount_total, n_total), 2))",
        }
        stat_exprs = {
            "mean_value": "if(min_value = max_value, min_value, mean)",
            "std_value": "if(value_count < 2, NULL, if(min_value = max_value, 0, sqrt(squares / (value_count - 1))))",
        }
        # A value covers ranks [n_before, n_before + n), so the value at rank r is the smallest with n_before + n > r.
        for name, quantile in QUARTILES.items():
            lower, upper = f"{name}_below", f"{name}_above"
            agg_exprs[lower] = (
                f"min(if(n_before + n > floor({quantile}D * (n_total - 1)), value, NULL))"
            )
            agg_exprs[upper] = (
                f"min(if(n_before + n > ceil({quantile}D * (n_total - 1)), value, NULL))"
            )
            fraction = f"({quantile}D * (value_count - 1)) % 1"
            stat_exprs[name] = (
                f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
            )

        summary_df = with_sql_columns(
            cumulative_df.groupBy(*group_keys).agg(*named(agg_exprs)), stat_exprs
        )
        return summary_df.select(
            *self.by, column_name_at(self.columns), *COUNT_AGGREGATES, *STATISTICS
        )

    @cached_property
    def column_summaries(self) -> dict[str, Row]:
        """The :meth:`summary` row of each column with non-null values. Only supported for ungrouped distributions."""
        if self.by:
            raise ValueError(
                "Only the summaries of whole columns can be collected, not those of groups."
            )
        return {
            row.column_name: row for row in self.summary().collect() if row.value_count
        }
