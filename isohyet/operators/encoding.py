"""Ordinal, one-hot and cyclical (sine/cosine) encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    format_string,
    lit,
    lower,
    raise_error,
    sort_array,
    when,
)

from isohyet.functions.recode import compass_cosine, compass_degrees, compass_sine
from isohyet.functions.sqltext import quoted, text_literal, with_sql_columns
from isohyet.operators.columns import require_distinct_names
from isohyet.operators.lookups import Lookup
from isohyet.operators.ordering import with_row_number
from isohyet.operators.reshaping import column_name_at, unpivot_by_position

MISSING_CODE = -1


def build_code_table(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Return ``(column, code_col)``: the distinct non-null values, numbered from 0 in sorted order."""
    distinct_df = df.select(column).dropna().distinct()
    return with_row_number(distinct_df, [column], code_col, start=0).withColumn(
        code_col, col(code_col).cast("int")
    )


def with_category_codes(
    df: DataFrame, column: str, code_col: str, row_id: str
) -> DataFrame:
    """Add each row's ordinal code from :func:`build_code_table`, or -1 for null. Supports any cardinality."""
    return (
        Lookup(build_code_table(df, column, code_col), [column])
        .attach(df, row_id)
        .fillna({code_col: MISSING_CODE})
    )


def encode_directions(
    df: DataFrame, columns: Sequence[str], *, with_degrees: bool = False
) -> DataFrame:
    """Replace compass columns with ``<column>_sin`` and ``<column>_cos``, so that NNW stays close to N."""
    encoders = {"sin": compass_sine, "cos": compass_cosine}
    if with_degrees:
        encoders = {"deg": compass_degrees, **encoders}
    encoded_cols = {
        f"{name}_{suffix}": encode(name)
        for name in columns
        for suffix, encode in encoders.items()
    }
    return df.withColumns(encoded_cols).drop(*columns)


def category_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``(source_column, category, row_count)`` for each value of the string columns, including null.

    ``weight`` names an optional frequency weight column: the number of rows that each row represents.
    """
    unpivoted_df = unpivot_by_position(df, columns, keep=[weight] if weight else [])
    counts_df = unpivoted_df.groupBy("position", "value").agg(
        F.sum(weight or lit(1)).alias("row_count")
    )
    return counts_df.select(
        column_name_at(columns).alias("source_column"),
        col("value").alias("category"),
        "row_count",
    )


class OneHotEncoding:
    """One-hot encoding for string columns of any cardinality, with categories in code point order and null last.

    The first category of each column is dropped as the baseline and encoded as all zeros. ``table``
    holds the output of :func:`category_counts` plus ``flag_position`` and ``feature_name``, both null for
    a baseline. Rows are encoded by joining to this table.
    """

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        """Restore a fitted encoding of the columns from its ``table``."""
        self.table = table
        codes_df = table.selectExpr(
            "source_column AS _column",
            "category AS _category",
            "coalesce(flag_position + 1, 0) AS _code",
        )
        code_exprs = [
            f"if(_column = {text_literal(name)}, _code, NULL)" for name in columns
        ]
        agg_exprs = {
            "highest": f"array({', '.join(f'coalesce(max({code}), 0)' for code in code_exprs)})",
            "of_null": f"array({', '.join(f'max({code}) FILTER (WHERE _category IS NULL)' for code in code_exprs)})",
        }
        self._codes = Lookup(codes_df, ["_column", "_category"], figures=agg_exprs)
        self.flag_counts = dict(zip(columns, self._codes.figures.highest, strict=True))
        self._null_codes = dict(zip(columns, self._codes.figures.of_null, strict=True))

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> OneHotEncoding:
        """Learn the categories of all columns in one pass. See :func:`category_counts` for ``weight``."""
        sort_keys = ["source_column", asc_nulls_last("category")]
        numbered_df = with_row_number(
            category_counts(df, columns, weight), sort_keys, "_place"
        )
        baselines_df = numbered_df.groupBy("source_column").agg(
            F.min("_place").alias("_baseline")
        )
        name_expr = (
            "translate(source_column || '_' || coalesce(category, 'null'), ' -', '__')"
        )
        flag_exprs = {
            "flag_position": "int(nullif(_place - _baseline, 0) - 1)",
            "feature_name": f"if(_place > _baseline, {name_expr}, NULL)",
        }
        # Safe to broadcast: there is only one baseline row per column.
        table = with_sql_columns(
            numbered_df.join(broadcast(baselines_df), "source_column"), flag_exprs
        )
        return cls(table.drop("_place", "_baseline"), columns)

    def colliding_flags(self) -> DataFrame:
        """Return one row of ``names`` for each group of feature names that collide case-insensitively."""
        names = sort_array(collect_list("feature_name")).alias("names")
        return (
            self.table.groupBy(lower("feature_name"))
            .agg(names)
            .filter("size(names) > 1")
            .select("names")
        )

    def with_codes(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<column>_code``: the zero-based category index, or null for a category not seen during fitting."""
        for name, null_code in self._null_codes.items():
            keyed_df = df.withColumns({"_column": lit(name), "_category": col(name)})
            code = when(col("_category").isNotNull(), col("_code")).otherwise(null_code)
            df = self._codes.attach(keyed_df, row_id).select(
                *map(quoted, df.columns), code.alias(f"{name}_code")
            )
        return df

    def is_unseen(self) -> Column:
        """Return a predicate for rows of :meth:`with_codes` that have a category not seen during fitting."""
        return reduce(or_, (col(f"{name}_code").isNull() for name in self.flag_counts))

    def flags_from_codes(self, indexed_df: DataFrame) -> DataFrame:
        """Replace each ``<column>_code`` with ``<column>_flags``, an array of 0.0 and 1.0 (all nulls if unseen)."""
        one_hot_template = "transform(array_repeat(0, {count}), (zero, position) -> double(position + 1 = {code}))"
        flag_exprs = {
            f"{name}_flags": one_hot_template.format(
                count=count, code=quoted(f"{name}_code")
            )
            for name, count in self.flag_counts.items()
        }
        return with_sql_columns(indexed_df, flag_exprs).drop(
            *(f"{name}_code" for name in self.flag_counts)
        )

    def with_flag_arrays(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add the ``<column>_flags`` one-hot arrays. An unseen category fails the job."""
        indexed_df = self.with_codes(df, row_id)
        for name in self.flag_counts:
            unseen_error = raise_error(
                format_string('Unseen category "%s" in %s', name, lit(name))
            )
            indexed_df = indexed_df.filter(
                when(col(f"{name}_code").isNotNull(), True).otherwise(unseen_error)
            )
        return self.flags_from_codes(indexed_df)

    def with_flag_columns(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add one indicator column per flag, named by its ``feature_name``. Raise ``ValueError`` if names collide.

        Every flag becomes a field in the schema, so this is only suitable for low-cardinality columns.
        """
        flag_rows = (
            self.table.dropna(subset="flag_position").orderBy("flag_position").collect()
        )
        flags = [
            flag
            for name in self.flag_counts
            for flag in flag_rows
            if flag.source_column == name
        ]
        require_distinct_names([*df.columns, *(flag.feature_name for flag in flags)])
        flag_exprs = {
            flag.feature_name: f"{quoted(f'{flag.source_column}_flags')}[{flag.flag_position}]"
            for flag in flags
        }
        encoded_df = with_sql_columns(self.with_flag_arrays(df, row_id), flag_exprs)
        return encoded_df.drop(*(f"{name}_flags" for name in self.flag_counts))
