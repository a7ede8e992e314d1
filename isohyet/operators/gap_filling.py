"""Null imputation for daily time series with many rows per group and day.

There are only a few, very large groups, so a window partitioned by group, or even by group and day,
would leave most of the cluster idle. Each fill instead aggregates the rows into a small summary,
scans it in time order, and joins the result back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import (
    CUMULATIVE_FRAME,
    named,
    quoted,
    window_sql,
    with_sql_columns,
)
from isohyet.operators.lookups import Lookup
from isohyet.operators.ordering import last_non_null_sql, with_previous_values
from isohyet.operators.reshaping import unpivot_aggregates
from isohyet.workspace import materialize

# A block contains the rows of one group and day whose IDs share the same high bits, at most 2^16 rows.
BLOCK_BITS = 16


@dataclass(frozen=True)
class DailySeries:
    """Column layout of a table ordered by ``day`` and then ``row_id`` within ``groups``.

    ``day`` is a date, ``row_id`` is a unique integer, and ``columns`` are the numeric columns to fill.
    Rows with a null group or day are neither filled nor used to fill other rows. Non-null values
    are never modified.
    """

    groups: Sequence[str]
    day: str
    row_id: str
    columns: Sequence[str]

    @property
    def keys(self) -> list[str]:
        """Key columns: the group columns followed by the day column."""
        return [*self.groups, self.day]

    @property
    def fill_names(self) -> list[str]:
        """Names of the columns added by :meth:`with_fills`, one per entry in :attr:`columns`."""
        return [f"_fill_{index}" for index in self._indexes]

    def forward_fill(self, df: DataFrame) -> DataFrame:
        """Fill each null with the previous non-null value in its group."""
        return self._carry(df, backward=False)

    def backward_fill(self, df: DataFrame) -> DataFrame:
        """Fill each null with the next non-null value in its group."""
        return self._carry(df, backward=True)

    def with_day_means(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_mean``, the mean over the row's group and day."""
        mean_exprs = {f"{name}_mean": f"avg({quoted(name)})" for name in self.columns}
        daily_means_df = (
            df.filter(self._placed).groupBy(*self.keys).agg(*named(mean_exprs))
        )
        return Lookup(daily_means_df, self.keys).attach(df, self.row_id)

    def mean_fill(self, df: DataFrame, *, look_ahead: bool = True) -> DataFrame:
        """Fill nulls with the daily mean, then forward fill and, if ``look_ahead`` is set, backward fill."""
        filled_df = self.apply_fills(
            df, self.fill_lookup(self.summarize(df), look_ahead=look_ahead)
        )
        return filled_df.selectExpr(*map(quoted, df.columns))

    def fill_lookup(self, summary_df: DataFrame, *, look_ahead: bool = True) -> Lookup:
        """Build the lookup of daily fill values used by :meth:`apply_fills`."""
        return Lookup(
            self.with_fills(summary_df, look_ahead=look_ahead).select(
                *self.keys, *self.fill_names
            ),
            self.keys,
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        """Compute the mergeable aggregates needed for a mean fill, one row per group and day.

        After filling with the daily mean, each column is either fully populated or all null for that
        day. The value propagated to other days is therefore that of the day's first or last row, or
        the mean if that row is null.
        """
        row_id = quoted(self.row_id)
        agg_exprs = {
            "_rows": "count(*)",
            "_first_id": f"min({row_id})",
            "_last_id": f"max({row_id})",
        }
        for index, name in enumerate(map(quoted, self.columns)):
            agg_exprs[f"_count_{index}"] = f"count({name})"
            agg_exprs[f"_sum_{index}"] = f"sum({name})"
            agg_exprs[f"_first_{index}"] = f"min_by({name}, {row_id})"
            agg_exprs[f"_last_{index}"] = f"max_by({name}, {row_id})"
        return df.groupBy(*self.keys).agg(*named(agg_exprs))

    def merge_summaries(self, earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
        """Merge the summaries of two disjoint sets of rows."""
        agg_exprs = {
            "_rows": "sum(_rows)",
            "_first_id": "min(_first_id)",
            "_last_id": "max(_last_id)",
        }
        for index in self._indexes:
            agg_exprs[f"_count_{index}"] = f"sum(_count_{index})"
            agg_exprs[f"_sum_{index}"] = f"sum(_sum_{index})"
            agg_exprs[f"_first_{index}"] = f"min_by(_first_{index}, _first_id)"
            agg_exprs[f"_last_{index}"] = f"max_by(_last_{index}, _last_id)"
        return (
            earlier_df.unionByName(later_df).groupBy(*self.keys).agg(*named(agg_exprs))
        )

    def with_fills(
        self, summary_df: DataFrame, *, look_ahead: bool = True
    ) -> DataFrame:
        """Add each column's daily fill value, which is null if that day has nothing to fill.

        The window partitions contain one row per day, so their size is bounded by the date range.
        """
        forward_window = window_sql(self.groups, [self.day], frame=CUMULATIVE_FRAME)
        backward_window = window_sql(
            self.groups, [self.day], descending=True, frame=CUMULATIVE_FRAME
        )
        fill_exprs = {}
        for index, fill_col in enumerate(self.fill_names):
            mean = f"try_divide(_sum_{index}, _count_{index})"
            candidates = [
                mean,
                f"last(coalesce(_last_{index}, {mean}), true) OVER {forward_window}",
            ]
            if look_ahead:
                candidates.append(
                    f"last(coalesce(_first_{index}, {mean}), true) OVER {backward_window}"
                )
            fill_exprs[fill_col] = (
                f"if(_count_{index} < _rows, coalesce({', '.join(candidates)}), NULL)"
            )
        return with_sql_columns(summary_df.filter(self._placed), fill_exprs)

    def apply_fills(self, df: DataFrame, daily_fills: Lookup) -> DataFrame:
        """Join ``daily_fills`` to ``df`` and replace nulls with the values in its :attr:`fill_names` columns."""
        fill_exprs = {
            name: f"coalesce({quoted(name)}, _fill_{index})"
            for index, name in enumerate(self.columns)
        }
        return with_sql_columns(daily_fills.attach(df, self.row_id), fill_exprs).drop(
            *self.fill_names
        )

    def filled_frequencies(self, summary_df: DataFrame) -> DataFrame:
        """Return ``(position, value, frequency)`` for the values that a mean fill imputes in each column."""
        structs_sql = ", ".join(
            f"struct(_fill_{i} AS value, _rows - _count_{i} AS frequency)"
            for i in self._indexes
        )
        exploded_df = self.with_fills(summary_df).selectExpr(
            f"posexplode(array({structs_sql})) AS (position, added)"
        )
        return exploded_df.select("position", "added.*")

    def tier_counts(self, summary_df: DataFrame) -> DataFrame:
        """Count the values that are observed, imputed by each fill method, or unfilled, per group and column."""
        day = quoted(self.day)
        group_window = window_sql([*self.groups, "column_name"])
        count_templates = {"observed": "_count_{0}", "gaps": "_rows - _count_{0}"}
        daily_df = unpivot_aggregates(
            summary_df, self.columns, count_templates, keep=self.keys
        )
        tier_sql = f"""
            CASE WHEN NOT ({self._placed}) THEN 'unfilled'
                 WHEN observed > 0 THEN 'mean'
                 WHEN {day} > min(if(observed > 0, {day}, NULL)) OVER {group_window} THEN 'forward'
                 WHEN {day} < max(if(observed > 0, {day}, NULL)) OVER {group_window} THEN 'backward'
                 ELSE 'unfilled' END
        """
        tiers = ("mean", "forward", "backward", "unfilled")
        agg_exprs = {
            "observed_count": "sum(observed)",
            **{f"{t}_count": f"sum(if(tier = '{t}', gaps, 0))" for t in tiers},
        }
        return (
            with_sql_columns(daily_df, {"tier": tier_sql})
            .groupBy(*self.groups, "column_name")
            .agg(*named(agg_exprs))
        )

    def cut_into_blocks(
        self, df: DataFrame, backward: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` with a ``_block`` column, and a summary of each block's last non-null values in fill order.

        Each day starts as a single block. If a block is too large, its row count and ID range determine
        how many low bits that day's blocks may span. This keeps the summary small for both dense and
        sparse IDs.
        """
        row_id = f"bigint({quoted(self.row_id)})"
        last_value_exprs = {
            f"_fill_{index}": last_non_null_sql(name, row_id, backward)
            for index, name in enumerate(self.columns)
        }
        # Target half-full blocks. IDs are unique, so a block spanning BLOCK_BITS bits is always small enough.
        id_spacing = (
            f"(cast(max({row_id}) AS decimal(20)) - min({row_id}) + 1) / count(*)"
        )
        reduced_bits = f"greatest(least(int(log2({id_spacing})) + {BLOCK_BITS}, min(_bits)) - 1, {BLOCK_BITS})"
        sizing_exprs = {
            "_bits": "min(_bits)",
            "_wanted": f"if(count(*) > {1 << BLOCK_BITS}, {reduced_bits}, min(_bits))",
        }

        shift_bits = f"if({self._placed}, _bits, {BLOCK_BITS})"
        with_bits_df = df.selectExpr("*", "64 AS _bits")
        while True:
            blocked_df = with_sql_columns(
                with_bits_df,
                {
                    "_block": f"if({shift_bits} = 64, 0, shiftright({row_id}, {shift_bits}))"
                },
            )
            grouped = blocked_df.filter(self._placed).groupBy(*self.keys, "_block")
            block_summary_df = materialize(
                grouped.agg(*named(last_value_exprs | sizing_exprs))
            )
            if not block_summary_df.filter("_wanted < _bits").count():
                return blocked_df.drop("_bits"), block_summary_df.drop(*sizing_exprs)
            daily_bits_df = block_summary_df.groupBy(*self.keys).agg(
                *named({"_bits": "min(_wanted)"})
            )
            with_bits_df = Lookup(daily_bits_df, self.keys).attach(df, self.row_id)

    @property
    def _indexes(self) -> range:
        return range(len(self.columns))

    @property
    def _placed(self) -> str:
        return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.keys)

    def _carry(self, df: DataFrame, backward: bool) -> DataFrame:
        """Forward or backward fill in three steps, none of which sorts more than one block of rows.

        First, aggregate each block to its last non-null values. Next, scan those aggregates to find
        the values carried into each block from preceding blocks. Finally, fill each block with a
        window function, falling back to the carried values.
        """
        block_keys = [*self.keys, "_block"]
        blocked_df, block_summary_df = self.cut_into_blocks(df, backward)
        previous_values_df = with_previous_values(
            block_summary_df,
            self.groups,
            [self.day, "_block"],
            self.fill_names,
            backward,
        )

        block_window = window_sql(block_keys, [self.row_id], backward, CUMULATIVE_FRAME)
        fill_exprs = {
            name: f"if({self._placed}, coalesce(last({quoted(name)}, true) OVER {block_window}, {fill_col}), {quoted(name)})"
            for name, fill_col in zip(self.columns, self.fill_names, strict=True)
        }
        # Repartition first so the join and the window share one shuffle, before the join widens the rows.
        joined_df = blocked_df.repartition(*block_keys).join(
            previous_values_df, block_keys, "left"
        )
        return joined_df.select(
            *named({name: fill_exprs.get(name, quoted(name)) for name in df.columns})
        )
