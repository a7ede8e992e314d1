"""Load CSV files without a predefined schema, using each file's header and inferring types from all lines."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from isohyet.functions import csv_text
from isohyet.functions.sqltext import named, quoted, text_literal
from isohyet.operators.lookups import Lookup
from isohyet.operators.screening import OUTCOME, REASON, with_outcome
from isohyet.sources.csv_lines import IS_DATA_LINE
from isohyet.sources.outputs import STORAGE_COLUMNS
from isohyet.workspace import materialize_columnar

# Column metadata key that stores the column's original header name.
HEADER_NAME = "header_name"

_LINE_METADATA_COLUMNS = ("line_id", "file_name", "line_no")


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, returning one row per non-empty data line and one column per header name.

    Columns are matched across files by exact name and are null for files that lack them. A column is double
    if all its values are plain decimal numbers, otherwise string. Names that are empty or already in use
    (case-insensitively) get a numeric suffix. The rejection reasons are ``field_count`` and ``bad_header``;
    the latter applies to every line of a file with duplicate column names.
    """
    fields_sql = csv_text.split_fields_sql("line_text")
    headers = Lookup(
        lines.filter("line_no = 1").selectExpr("file_name", f"{fields_sql} AS names"),
        ["file_name"],
    )
    split_df = headers.attach(lines.filter(IS_DATA_LINE), "line_id").selectExpr(
        "*", f"{fields_sql} AS texts"
    )
    reason_sql = """
        CASE WHEN names IS NULL OR size(array_distinct(names)) < size(names) THEN 'bad_header'
             WHEN size(texts) != size(names) THEN 'field_count' END
    """
    field_map_sql = f"map_filter(map_from_arrays(names, texts), (name, text) -> NOT {csv_text.is_missing_sql('text')})"
    content_exprs = {
        "line_text": f"if({REASON} IS NULL, NULL, line_text)",
        "fields": f"if({REASON} IS NULL, {field_map_sql}, NULL)",
    }
    parsed_df = materialize_columnar(
        split_df.withColumn(REASON, expr(reason_sql)).select(
            *_LINE_METADATA_COLUMNS, REASON, *named(content_exprs)
        )
    )

    header_names_df = headers.rows.selectExpr("explode(names) AS name", "NULL AS text")
    values_df = parsed_df.selectExpr("explode(fields) AS (name, text)").union(
        header_names_df
    )
    inferred_type_sql = (
        f"if(bool_or(NOT {csv_text.is_decimal_sql('text')}), 'string', 'double')"
    )
    column_types = dict(
        sorted(values_df.groupBy("name").agg(expr(inferred_type_sql)).collect())
    )
    columns = (
        col("fields")[name]
        .cast(column_types[name])
        .alias(column, metadata={HEADER_NAME: name})
        for name, column in _resolve_column_names(
            column_types, taken=[*_LINE_METADATA_COLUMNS, "line_text", REASON, OUTCOME]
        ).items()
    )
    return with_outcome(
        parsed_df.select(*_LINE_METADATA_COLUMNS, "line_text", REASON, *columns)
    )


def unpivot_fields(parsed_df: DataFrame) -> DataFrame:
    """Unpivot the non-null values from :func:`parse_by_header` to ``(line_id, column_name, number_value, text_value)``."""
    entries = [
        f"struct({text_literal(field.metadata[HEADER_NAME])} AS column_name, "
        f"{quoted(field.name) if data_type == 'double' else 'NULL'} AS number_value, "
        f"{quoted(field.name) if data_type == 'string' else 'NULL'} AS text_value)"
        for field, (_, data_type) in zip(
            parsed_df.schema, parsed_df.dtypes, strict=True
        )
        if HEADER_NAME in field.metadata
    ]
    entry_type = "struct<column_name: string, number_value: double, text_value: string>"
    unpivoted_df = parsed_df.selectExpr(
        "line_id", f"inline(cast(array({', '.join(entries)}) AS array<{entry_type}>))"
    )
    return unpivoted_df.filter("number_value IS NOT NULL OR text_value IS NOT NULL")


def _resolve_column_names(
    header_names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    used_names = {"", *taken, *STORAGE_COLUMNS}
    column_names = {}
    for name in header_names:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        column_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(column_names[name].lower())
    return column_names
