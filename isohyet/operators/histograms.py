"""Equal-width histograms with automatic bin count selection."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from isohyet.functions.sqltext import named, quoted
from isohyet.operators.distributions import Distributions
from isohyet.operators.reshaping import (
    column_name_at,
    create_placeholder_rows,
    with_column_constants,
)

# The epsilon prevents floating-point error from putting a value exactly on a bin edge into the lower bin.
_BIN_INDEX_SQL = "int(greatest(0, least(bin_count - 1, floor(bin_count * (value - low) / (high - low) + 1e-9))))"

_BIN_EDGES_SQL = {
    "bin_low": "low + (high - low) * bin_no / bin_count",
    "bin_high": "if(bin_no = bin_count - 1, high, low + (high - low) * (bin_no + 1) / bin_count)",
}


class Bins(NamedTuple):
    """``bin_count`` equal-width bins from ``low`` to ``high``. The last bin includes its upper edge."""

    low: float
    high: float
    bin_count: int

    @classmethod
    def covering(cls, stats: Row, bin_count: int | None = None) -> Bins:
        """Create bins covering a column's range, given its row from :meth:`Distributions.summary`.

        The default bin count is the larger of the Sturges and Freedman-Diaconis estimates. The latter
        is capped at twice the square root of the value count so that long tails cannot inflate it.
        """
        low = stats.min_value
        high = stats.max_value
        value_count = stats.value_count
        if not math.isfinite(high - low):
            raise ValueError(
                f"Cannot bin {stats.column_name}: its range is not finite."
            )
        if low == high:
            return cls(low - 0.5, high + 0.5, bin_count or 1)
        iqr = stats.q3 - stats.q1
        fd_bin_count = (
            (high - low) * math.cbrt(value_count) / (2 * iqr) if iqr else math.inf
        )
        return cls(
            low,
            high,
            bin_count
            or math.ceil(
                max(
                    math.log2(value_count) + 1,
                    min(2 * math.sqrt(value_count), fd_bin_count),
                )
            ),
        )


def compute_histograms(
    distributions: Distributions, bin_count: int | None = None, **overlays: DataFrame
) -> DataFrame:
    """Return ``(column_name, bin_no, bin_low, bin_high, value_count)`` for every bin, including empty ones.

    Each overlay is an additional ``(position, value, frequency)`` table, counted using the same bins
    into a column named after its keyword. Out-of-range values are clamped to the first or last bin.
    """
    columns = distributions.columns
    frequency_tables = {"value_count": distributions.frequencies, **overlays}
    bins_by_column = {
        name: Bins.covering(stats, bin_count)
        for name, stats in distributions.column_summaries.items()
    }

    def with_bins(df: DataFrame) -> DataFrame:
        return with_column_constants(df, columns, Bins._fields, bins_by_column)

    bin_specs_df = with_bins(
        create_placeholder_rows(distributions.frequencies.sparkSession, len(columns))
    )
    binned_df = bin_specs_df.selectExpr(
        "position", "explode(sequence(0, int(bin_count) - 1)) AS bin_no"
    )
    for name, frequencies_df in frequency_tables.items():
        values_df = with_bins(frequencies_df).filter(
            "value IS NOT NULL AND bin_count IS NOT NULL"
        )
        counts_df = values_df.select(
            "position", *named({"bin_no": _BIN_INDEX_SQL, name: "frequency"})
        )
        binned_df = binned_df.unionByName(counts_df, allowMissingColumns=True)

    agg_exprs = {name: f"coalesce(sum({quoted(name)}), 0)" for name in frequency_tables}
    histogram_df = with_bins(
        binned_df.groupBy("position", "bin_no").agg(*named(agg_exprs))
    )
    return histogram_df.select(
        column_name_at(columns), "bin_no", *named(_BIN_EDGES_SQL), *frequency_tables
    )
