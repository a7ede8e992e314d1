"""Box plot statistics: quartiles, whiskers and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from isohyet.functions.sqltext import named
from isohyet.operators.distributions import COUNT_AGGREGATES, QUARTILES, Distributions
from isohyet.operators.reshaping import (
    column_name_at,
    unpivot_by_position,
    with_column_constants,
)

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

# Prevents floating-point error from flagging a value exactly on a fence as an outlier.
_TOLERANCE = 1e-9


class BoxStats(NamedTuple):
    """A column's quartiles and its lower and upper fences."""

    q1: float
    median_value: float
    q3: float
    low: float
    high: float

    @classmethod
    def of(cls, summary: Row) -> BoxStats:
        """Build the box statistics from a row of :meth:`Distributions.summary`."""
        margin = IQR_MULTIPLIER * (summary.q3 - summary.q1) + _TOLERANCE
        return cls(
            summary.q1,
            summary.median_value,
            summary.q3,
            summary.q1 - margin,
            summary.q3 + margin,
        )


def compute_box_plots(distributions: Distributions) -> DataFrame:
    """Compute each column's quartiles, whiskers and number of outliers beyond each fence."""
    agg_exprs = {
        "value_count": COUNT_AGGREGATES["value_count"],
        **{name: f"first({name})" for name in QUARTILES},
        "whisker_low": "min(if(value BETWEEN low AND high, value, NULL))",
        "whisker_high": "max(if(value BETWEEN low AND high, value, NULL))",
        "outliers_low": "sum(if(value < low, frequency, 0))",
        "outliers_high": "sum(if(value > high, frequency, 0))",
    }
    with_stats_df = _with_box_stats(distributions.frequencies, distributions)
    return with_stats_df.groupBy(column_name_at(distributions.columns)).agg(
        *named(agg_exprs)
    )


def find_outliers(
    df: DataFrame, distributions: Distributions, keep: Sequence[str]
) -> DataFrame:
    """Return ``(*keep, column_name, value, tail)`` for every value outside its column's fences."""
    with_stats_df = _with_box_stats(
        unpivot_by_position(df, distributions.columns, keep), distributions
    )
    tail = expr("if(value < low, 'low', 'high') AS tail")
    return with_stats_df.filter("value < low OR value > high").select(
        *keep, column_name_at(distributions.columns), "value", tail
    )


def _with_box_stats(unpivoted_df: DataFrame, distributions: Distributions) -> DataFrame:
    stats_by_column = {
        name: BoxStats.of(summary)
        for name, summary in distributions.column_summaries.items()
    }
    return with_column_constants(
        unpivoted_df, distributions.columns, BoxStats._fields, stats_by_column
    )
