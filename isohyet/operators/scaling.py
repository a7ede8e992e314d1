"""Standard scaling that ignores nulls when fitting and preserves them when transforming.

MLlib's scaler operates on whole vectors, so one null invalidates a row, and it uses the sample standard
deviation. This scaler handles each column independently and uses the population standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import double_literal, named, quoted, with_sql_columns
from isohyet.operators.reshaping import (
    column_name_at,
    create_placeholder_rows,
    unpivot_by_position,
)


def scaling_statistics(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value_count, mean_value, scale_value)`` per column. A constant column has scale 1."""
    long_df = unpivot_by_position(rows, columns)
    long_df = long_df.unionByName(
        create_placeholder_rows(rows.sparkSession, len(columns)),
        allowMissingColumns=True,
    )
    agg_exprs = {
        "value_count": "count(value)",
        "mean_value": "if(min(value) = max(value), min(value), avg(value))",
        "scale_value": "if(min(value) = max(value), 1, stddev_pop(value))",
    }
    return (
        long_df.groupBy("position")
        .agg(*named(agg_exprs))
        .select(column_name_at(columns), *agg_exprs)
    )


@dataclass(frozen=True)
class ScalingModel:
    """The fitted mean and scale of each column; both are ``None`` for a column with no non-null values."""

    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> ScalingModel:
        """Compute the mean and scale of each column in one pass."""
        return cls.from_statistics(scaling_statistics(rows, columns))

    @classmethod
    def from_statistics(cls, stats_df: DataFrame) -> ScalingModel:
        """Build a model from the output of :func:`scaling_statistics`."""
        return cls(
            {
                row.column_name: (row.mean_value, row.scale_value)
                for row in stats_df.collect()
            }
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        z_score_exprs = {
            name: f"({quoted(name)} - {double_literal(mean)}) / {double_literal(scale or 1)}"
            for name, (mean, scale) in self.moments.items()
        }
        return with_sql_columns(rows, z_score_exprs)
