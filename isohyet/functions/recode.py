"""Numeric encoding of categorical values. Matching is exact, and unmapped values become null."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, expr, lit, try_element_at

from isohyet.functions.sqltext import double_literal

YES_NO = {"Yes": 1, "No": 0}

# The 16 compass points, clockwise from north in equal steps.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)
COMPASS_DEGREES = {
    point: i * 360 / len(COMPASS_POINTS) for i, point in enumerate(COMPASS_POINTS)
}


def map_values(column: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a column's values in a small literal map."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), column
    )


def yes_no_flag(column: Column | str) -> Column:
    """Encode ``Yes`` as 1 and ``No`` as 0."""
    return map_values(column, YES_NO)


def compass_degrees(direction: Column | str) -> Column:
    """Convert a compass point to its bearing in degrees."""
    return _map_bearing(direction, "{}")


def compass_sine(direction: Column | str) -> Column:
    """Return the sine of a compass point's bearing: 1 for east, -1 for west."""
    return _map_bearing(direction, "sin(radians({}))")


def compass_cosine(direction: Column | str) -> Column:
    """Return the cosine of a compass point's bearing: 1 for north, -1 for south."""
    return _map_bearing(direction, "cos(radians({}))")


def _map_bearing(direction: Column | str, sql_template: str) -> Column:
    """Apply a SQL template to the bearing. Spark constant-folds the 16 results, avoiding per-row trigonometry."""
    entries = (
        f"'{point}', {sql_template.format(double_literal(angle))}"
        for point, angle in COMPASS_DEGREES.items()
    )
    return try_element_at(expr(f"map({', '.join(entries)})"), direction)
