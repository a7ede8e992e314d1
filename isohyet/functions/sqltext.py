"""Helpers for building safely escaped SQL fragments.

Expressions repeated across many columns are written as SQL strings, because a string expression
needs one JVM call whereas the equivalent ``Column`` tree needs dozens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def double_literal(value: float | None) -> str:
    """Format a number as a SQL double without losing precision. ``None`` becomes a typed null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text_literal(value: str | None) -> str:
    """Format a SQL string literal. Text with special characters is hex-encoded to bypass escapes and ``${}``."""
    if value is None:
        return "string(NULL)"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w -]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Return a literal ``array<string>`` column."""
    return F.expr(
        f"cast(array({', '.join(map(text_literal, values))}) AS array<string>)"
    )


def window_sql(
    partition_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    descending: bool = False,
    frame: str = "",
) -> str:
    """Build the window specification for an ``OVER`` clause."""
    direction = " DESC" if descending else ""
    partition_by = (
        f"PARTITION BY {quoted_list(partition_cols)}" if partition_cols else ""
    )
    order_by = (
        f"ORDER BY {', '.join(quoted(name) + direction for name in order_cols)}"
        if order_cols
        else ""
    )
    return f"({partition_by} {order_by} {frame})"


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from a mapping of output names to SQL expressions."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of names to SQL expressions, in a single projection."""
    aliased_exprs = {
        name: f"{expr} AS {quoted(name)}" for name, expr in expressions.items()
    }
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *{**{name: quoted(name) for name in df.columns}, **aliased_exprs}.values()
    )
