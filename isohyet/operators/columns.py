"""Projections and row filters that raise on unknown column names, which Spark sometimes silently ignores."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import quoted, with_sql_columns


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the columns are missing from the DataFrame."""
    existing = set(rows.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise KeyError(f"No such columns: {missing}")


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order."""
    require_columns(rows, names)
    return rows.selectExpr(*map(quoted, names))


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns."""
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two can swap names. Raise ``ValueError`` if the resulting names collide."""
    require_columns(rows, new_names)
    names = [new_names.get(name, name) for name in rows.columns]
    require_distinct_names(names)
    return rows.toDF(*names)


def clean_name(name: str) -> str:
    """Replace spaces and hyphens with underscores."""
    return re.sub("[ -]", "_", name)


def clean_column_names(rows: DataFrame) -> DataFrame:
    """Apply :func:`clean_name` to every column."""
    return rename_columns(rows, {name: clean_name(name) for name in rows.columns})


def find_name_collisions(names: Iterable[str]) -> list[list[str]]:
    """Return the groups of names that are ambiguous under Spark's case-insensitive column resolution."""
    names_by_lowercase = defaultdict(list)
    for name in names:
        names_by_lowercase[name.lower()].append(name)
    return [group for group in names_by_lowercase.values() if len(group) > 1]


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the names collide."""
    collisions = find_name_collisions(names)
    if collisions:
        raise ValueError(f"Column names collide: {collisions}")


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since Spark treats NaN as a non-null value."""
    float_columns = [
        (name, dtype) for name, dtype in rows.dtypes if dtype in ("double", "float")
    ]
    return with_sql_columns(
        rows,
        {
            name: f"nanvl({quoted(name)}, {dtype}(NULL))"
            for name, dtype in float_columns
        },
    )


def rows_with(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is not null."""
    require_columns(rows, [column])
    return rows.filter(f"{quoted(column)} IS NOT NULL")


def rows_missing(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    require_columns(rows, [column])
    return rows.filter(f"{quoted(column)} IS NULL")
