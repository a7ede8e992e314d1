"""SQL expression builders for parsing and validating raw CSV lines. Lines and fields are passed as SQL expressions.

Spark's CSV reader supports only one null token, accepts ``1d`` and ``Infinity`` as numbers, and does not
report which field of a line is malformed. These expressions preserve that information for validation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from isohyet.functions.dates import parse_date_sql

# Tokens that represent a missing value in the source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

WRONG_FIELD_COUNT = 0

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_MISSING = "|".join(map(re.escape, MISSING_TOKENS))
_NON_LEAP_DATE = r"[1-9][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"

# Common formats for each data type. A mismatch is not necessarily invalid; it falls back to full validation.
_FAST_PATH_PATTERNS = {
    "date": f"(?:{_NON_LEAP_DATE}|{_MISSING})",
    "double": rf"(?:-?+[0-9]++\.?+[0-9]*+|{_MISSING})",
    "string": r'(?:[^,"]*+|"(?:[^"]++|"")*+")',
}


def raw_fields_sql(line: str) -> str:
    """Return SQL that splits a line into raw fields, preserving quotes."""
    return f"regexp_extract_all(',' || {line}, r'{_FIELD_AFTER_COMMA}')"


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted fields. An unterminated quote extends to the end of the line."""
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({line}, '"'), transform({raw_fields_sql(line)}, field -> {unquoted}), split({line}, ','))"""


def is_missing_sql(field: str) -> str:
    """Return SQL that checks whether a field is a missing-value token."""
    return f"{field} IN {MISSING_TOKENS}"


def is_decimal_sql(field: str) -> str:
    """Return SQL that checks whether a field is a decimal number: optional sign, fraction and exponent, no spaces."""
    return rf"{field} RLIKE r'\A{_DECIMAL}\z'"


def null_if_missing_sql(field: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"if({is_missing_sql(field)}, NULL, {field})"


def first_invalid_field_sql(line: str, data_types: Sequence[str]) -> str:
    """Return SQL for the 1-based index of the first invalid field, :data:`WRONG_FIELD_COUNT`, or null if valid.

    Supported types are ``date``, ``double`` and ``string``. Nearly all lines match a single fast-path regex;
    only the rest are split and validated field by field.
    """
    fast_path_pattern = ",".join(
        _FAST_PATH_PATTERNS[data_type] for data_type in data_types
    )
    fields = split_fields_sql(line)
    types = f"array({', '.join(map(repr, data_types))})"
    is_valid = f"""
        {is_missing_sql("text")}
        OR CASE kind WHEN 'double' THEN {is_decimal_sql("text")}
                     WHEN 'date' THEN {parse_date_sql("text")} IS NOT NULL
                     ELSE true END
    """
    return rf"""
        CASE WHEN {line} RLIKE r'\A{fast_path_pattern}\z' THEN NULL
             WHEN size({fields}) != {len(data_types)} THEN {WRONG_FIELD_COUNT}
             ELSE int(nullif(array_position(zip_with({fields}, {types}, (text, kind) -> {is_valid}), false), 0)) END
    """
