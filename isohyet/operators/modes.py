"""Per-group and overall modes, and mode imputation.

Modes are computed from a table of value counts. Spark's ``mode`` would hold all distinct values of
a group in one task's memory, whereas counts are partially aggregated before the shuffle and
distributed across tasks. Nulls are ignored, and ties are broken by choosing the smallest value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from isohyet.functions.sqltext import named, quoted
from isohyet.operators.lookups import Lookup
from isohyet.operators.reshaping import column_name_at, create_placeholder_rows
from isohyet.workspace import materialize

OBSERVED = "observed"
GROUP_FILLED = "group_filled"


@dataclass(frozen=True)
class ValueCounts:
    """Per-group value counts for multiple columns.

    Each row of ``table`` counts one value of the column at index ``_position``; the other value columns are null.
    """

    table: DataFrame
    keys: Sequence[str]
    columns: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> ValueCounts:
        """Count the values of all columns in a single pass."""
        position_sql = _grouped_column_case_sql(columns, "{}")
        return cls(
            _aggregate_per_value(
                df, keys, columns, {"_position": position_sql, "_n": "count(*)"}
            ),
            keys,
            columns,
        )

    def materialized(self) -> ValueCounts:
        """Return a copy with the counts materialized for reuse."""
        return replace(self, table=materialize(self.table))

    def group_modes(self) -> DataFrame:
        """Return ``(*keys, row_count, *modes, gap_counts)`` per group, excluding rows with a null key."""
        null_count_exprs = (
            f"sum(if(_position = {position} AND {quoted(name)} IS NULL, _n, 0))"
            for position, name in enumerate(self.columns)
        )
        agg_exprs = {
            "row_count": "sum(if(_position = 0, _n, 0))",
            **{name: _mode_sql(name) for name in self.columns},
            "gap_counts": f"array({', '.join(null_count_exprs)})",
        }
        return (
            self.table.dropna(subset=list(self.keys))
            .groupBy(*self.keys)
            .agg(*named(agg_exprs))
        )

    def overall_modes(self, group_modes_df: DataFrame) -> DataFrame:
        """Return two ``(stage, *modes)`` rows: before (``observed``) and after (``group_filled``) group imputation.

        Imputation only adds each group's null count to the count of its mode, so the source data is not rescanned.
        """
        null_count_sql = _grouped_column_case_sql(self.columns, "sum(gap_counts[{}])")
        imputed_df = _aggregate_per_value(
            group_modes_df,
            [],
            self.columns,
            {"_observed": "0L", "_filled": null_count_sql},
        )
        observed_df = self.table.select(
            *self.columns, *named({"_observed": "_n", "_filled": "_n"})
        )
        totals_df = (
            observed_df.union(imputed_df)
            .unionByName(
                create_placeholder_rows(self.table.sparkSession, 1),
                allowMissingColumns=True,
            )
            .groupBy(*self.columns)
            .agg(*named({"_observed": "sum(_observed)", "_filled": "sum(_filled)"}))
        )
        stacked_df = totals_df.selectExpr(
            "*",
            f"stack(2, '{OBSERVED}', _observed, '{GROUP_FILLED}', _filled) AS (stage, _n)",
        )
        return stacked_df.groupBy("stage").agg(
            *named({name: _mode_sql(name) for name in self.columns})
        )


@dataclass(frozen=True)
class ModeImputer:
    """Imputes nulls with the fitted mode of the row's group, falling back to the fitted overall mode.

    The overall mode is computed on the training data after imputing it with the group modes.
    """

    by_group: Lookup
    overall: Mapping[str, Any]

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> ModeImputer:
        """Fit the group and overall modes in a single pass over ``df``."""
        return cls.from_counts(ValueCounts.of(df, keys, columns).materialized())

    @classmethod
    def from_counts(cls, counts: ValueCounts) -> ModeImputer:
        """Fit the group and overall modes from materialized value counts."""
        mode_lookup = _build_mode_lookup(
            counts.group_modes(), counts.keys, counts.columns
        )
        overall_modes_df = counts.overall_modes(
            _restore_column_names(mode_lookup, counts.columns)
        )
        return cls(
            mode_lookup,
            overall_modes_df.filter(f"stage = '{GROUP_FILLED}'")
            .drop("stage")
            .collect()[0]
            .asDict(),
        )

    @classmethod
    def from_tables(
        cls,
        group_modes_df: DataFrame,
        keys: Sequence[str],
        overall_modes: Mapping[str, Any],
    ) -> ModeImputer:
        """Restore an imputer from its :meth:`group_modes` and :attr:`overall` values."""
        return cls(
            _build_mode_lookup(group_modes_df, keys, overall_modes), overall_modes
        )

    def group_modes(self) -> DataFrame:
        """Return ``(*keys, *modes)`` for every fitted group."""
        return _restore_column_names(self.by_group, self.overall).select(
            *self.by_group.keys, *self.overall
        )

    def transform(self, df: DataFrame, row_id: str) -> DataFrame:
        """Impute nulls in the fitted columns. Non-null values are never modified."""
        imputed_cols = {
            name: coalesce(name, _mode_column_name(name), lit(mode))
            for name, mode in self.overall.items()
        }
        return (
            self.by_group.attach(df, row_id)
            .withColumns(imputed_cols)
            .selectExpr(*map(quoted, df.columns))
        )

    def value_changes(self, counts: ValueCounts, by: Sequence[str]) -> DataFrame:
        """Return each value's count before and after imputation, and the counts imputed from group and overall modes.

        Values appear in ``number_value`` or ``text_value`` depending on the column type. Both are null for missing values.
        """
        dtypes = dict(counts.table.dtypes)
        cases = []
        for position, name in enumerate(counts.columns):
            original = col(name)
            group_mode = col(_mode_column_name(name))
            imputed = coalesce(original, group_mode, lit(self.overall[name]))
            step = (
                when(imputed.eqNullSafe(original), "none")
                .when(group_mode.isNull(), "global")
                .otherwise("group")
            )
            before_after = (
                _imputation_step_struct(original, dtypes[name], lit("before")),
                _imputation_step_struct(imputed, dtypes[name], step),
            )
            cases.append(when(col("_position") == position, array(*before_after)))
        changes_df = self.by_group.attach(counts.table, "_position").select(
            *by,
            column_name_at(counts.columns, "_position"),
            "_n",
            inline(coalesce(*cases)),
        )
        step_conditions = {
            "count_before": "= 'before'",
            "group_fill_count": "= 'group'",
            "global_fill_count": "= 'global'",
            "count_after": "!= 'before'",
        }
        agg_exprs = named(
            {
                name: f"sum(if(step {condition}, _n, 0))"
                for name, condition in step_conditions.items()
            }
        )
        return changes_df.groupBy(*by, "column_name", "number_value", "text_value").agg(
            *agg_exprs
        )


def _imputation_step_struct(value: Column, data_type: str, step: Column) -> Column:
    number_value, text_value = (
        (lit(None), value) if data_type == "string" else (value, lit(None))
    )
    return struct(number_value, text_value, step).cast(
        "struct<number_value: double, text_value: string, step: string>"
    )


def _aggregate_per_value(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate with one grouping set per column, each consisting of the keys and that column."""
    return df.groupingSets([[*keys, name] for name in columns], *keys, *columns).agg(
        *named(agg_exprs)
    )


def _grouped_column_case_sql(columns: Sequence[str], template: str) -> str:
    """Build a CASE expression for :func:`_aggregate_per_value` that formats ``template`` with the grouped column's index."""
    cases = (
        f"WHEN grouping({quoted(name)}) = 0 THEN {template.format(index)}"
        for index, name in enumerate(columns)
    )
    return f"CASE {' '.join(cases)} END"


def _mode_sql(column: str) -> str:
    """Build SQL that selects the value with the highest count ``_n``, breaking ties by the smallest value."""
    return f"min(if({quoted(column)} IS NULL, NULL, struct(-_n AS rank, {quoted(column)} AS value))).value"


def _mode_column_name(column: str) -> str:
    return f"_mode_of_{column}"


def _build_mode_lookup(
    group_modes_df: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> Lookup:
    """Build a lookup of group modes, renamed to avoid collisions with the columns being imputed."""
    return Lookup(
        group_modes_df.withColumnsRenamed(
            {name: _mode_column_name(name) for name in columns}
        ),
        keys,
    )


def _restore_column_names(mode_lookup: Lookup, columns: Iterable[str]) -> DataFrame:
    return mode_lookup.rows.withColumnsRenamed(
        {_mode_column_name(name): name for name in columns}
    )
