"""Date expressions: strict date parsing and southern-hemisphere seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_element_at

# The meteorological seasons of the southern hemisphere.
SEASON_MONTHS = {
    "summer": (12, 1, 2),
    "autumn": (3, 4, 5),
    "winter": (6, 7, 8),
    "spring": (9, 10, 11),
}

# Spark's cast alone would also accept '2024-1-5' or a trailing time. Year 0 is not a valid calendar year.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def season_of_month(month: Column | str) -> Column:
    """Return the season for a month number, or null if the month is null or out of range."""
    entries = ", ".join(
        f"{month_num}, '{season}'"
        for season, months in SEASON_MONTHS.items()
        for month_num in months
    )
    return try_element_at(expr(f"map({entries})"), month)


def season_of_date(date_col: Column | str) -> Column:
    """Return the season for a date, or null if the date is null."""
    return season_of_month(F.month(date_col))


def parse_date_sql(text: str, *, strict: bool = False) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` date. Invalid input yields null, or fails the job if ``strict``."""
    parsed = f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"
    return (
        f"if({text} IS NULL, NULL, coalesce({parsed}, raise_error('Malformed date: ' || {text})))"
        if strict
        else parsed
    )
