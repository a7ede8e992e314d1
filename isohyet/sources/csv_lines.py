"""Read CSV files with headers into a table of numbered lines, and parse those lines into typed rows.

A line table has ``line_id``, ``file_name``, ``line_no`` (1-based within each file) and ``line_text``.
Keeping the raw lines allows rejected ones to be reported with their exact location and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from isohyet.functions import csv_text
from isohyet.functions.dates import parse_date_sql
from isohyet.functions.sqltext import named, string_array_literal, with_sql_columns
from isohyet.operators.lookups import Lookup
from isohyet.operators.ordering import with_running_totals
from isohyet.operators.reshaping import column_name_at
from isohyet.operators.screening import REASON, accepted, quarantined, with_outcome
from isohyet.schema import Field
from isohyet.sources.files import relative_path_sql
from isohyet.sources.tables import file_stream_reader
from isohyet.workspace import materialize, materialize_columnar

CSV_GLOB = "*.csv"
IS_DATA_LINE = "line_no != 1 AND line_text != ''"

_SPLIT_FIELDS_SQL = csv_text.split_fields_sql("line_text")


def read_lines(spark: SparkSession, folder: str, pattern: str = CSV_GLOB) -> DataFrame:
    """Recursively read matching files into a line table, with file names relative to ``folder``."""
    return assign_line_numbers(
        _with_file_blocks(
            spark.read.text(folder, **_file_listing_options(pattern)), folder
        )
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    pattern: str = CSV_GLOB,
) -> DataFrame:
    """Stream lines from existing and newly arriving files. Pass each micro-batch to :func:`assign_line_numbers`."""
    return _with_file_blocks(
        file_stream_reader(spark, files_per_batch).text(
            folder, **_file_listing_options(pattern)
        ),
        folder,
    )


def assign_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Build a line table from a text scan, which must have file and block columns and must not have been shuffled.

    A large file is split across many tasks. Each task numbers its own lines, and per-block line counts
    convert those numbers to positions. ``line_id`` is consecutive across files, ordered by file name.
    """
    lines = materialize_columnar(
        scan_df.withColumn("serial", monotonically_increasing_id())
    )
    block_keys = ["file_name", "block_start"]
    block_stats_df = materialize(
        lines.groupBy(*block_keys).agg(
            *named({"lines": "count(*)", "first_serial": "min(serial)"})
        )
    )
    offsets_df = with_running_totals(
        block_stats_df, [], block_keys, ["lines"]
    ).selectExpr(
        *block_keys,
        "lines_before + 1 - first_serial AS shift",
        "min(lines_before) OVER (PARTITION BY file_name) AS lines_before_file",
    )
    return (
        Lookup(offsets_df, block_keys)
        .attach(lines, "serial")
        .selectExpr(
            "serial + shift AS line_id",
            "file_name",
            "line_id - lines_before_file AS line_no",
            "line_text",
        )
    )


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse lines into typed fields with a validation outcome, skipping headers and empty lines.

    The rejection reasons are ``bad_header`` (for every line of a file with the wrong header), ``field_count``,
    ``bad_date`` and ``bad_number``; for the last two, ``field_no`` identifies the first invalid field.
    Split the result with :func:`select_accepted_rows` and :func:`select_rejected_lines`.
    """
    data_types = [field.data_type for field in fields]
    raw_values_sql = f"transform({_SPLIT_FIELDS_SQL}, text -> {csv_text.null_if_missing_sql('text')})"
    data_lines = _with_header_check(lines, fields).filter(IS_DATA_LINE)
    validated_df = with_sql_columns(
        data_lines,
        {
            "_texts": raw_values_sql,
            "_fault": csv_text.first_invalid_field_sql("line_text", data_types),
        },
    )
    reasons_sql = ", ".join(
        [
            "'field_count'",
            *(
                f"'bad_{'date' if data_type == 'date' else 'number'}'"
                for data_type in data_types
            ),
        ]
    )
    output_exprs = {
        "line_text": "if(_bad_header OR _fault IS NOT NULL, line_text, NULL)",
        REASON: f"if(_bad_header, 'bad_header', get(array({reasons_sql}), _fault))",
        "field_no": f"if(_bad_header OR _fault = {csv_text.WRONG_FIELD_COUNT}, NULL, _fault)",
        **{
            field.name: f"try_cast(get(_texts, {index}) AS {field.data_type})"
            for index, field in enumerate(fields)
        },
    }
    return with_outcome(
        validated_df.select("line_id", "file_name", "line_no", *named(output_exprs))
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows from :func:`parse_lines` with their source location and typed fields."""
    return accepted(parsed_df).drop("line_text", "field_no")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the quarantined lines from :func:`parse_lines` with their source location, text and rejection reason."""
    return quarantined(parsed_df).select(
        "line_id", "file_name", "line_no", "line_text", REASON, "field_no"
    )


def parse_leading_dates(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse the text before each data line's first comma as a date, returning ``(line_id, status, day)``.

    The status is ``ok``, ``missing`` or ``malformed``; a malformed date fails the job if ``strict``.
    """
    date_text_sql = csv_text.null_if_missing_sql("substring_index(line_text, ',', 1)")
    dates_df = with_sql_columns(
        with_sql_columns(lines.filter(IS_DATA_LINE), {"text": date_text_sql}),
        {"day": parse_date_sql("text", strict=strict)},
    )
    status_sql = "CASE WHEN text IS NULL THEN 'missing' WHEN day IS NULL THEN 'malformed' ELSE 'ok' END"
    return dates_df.selectExpr("line_id", f"{status_sql} AS status", "day")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return each column's counts of missing, numeric and text values, along with its inferred type.

    All files must have the same header. Every line with the header's field count is used, without sampling.
    """
    header_row = lines.filter("line_no = 1").selectExpr(_SPLIT_FIELDS_SQL).first()
    header = header_row[0] if header_row else [""]
    explode_fields_sql = f"posexplode(if(size(_fields) = {len(header)}, _fields, NULL)) AS (position, field)"
    kind_sql = f"""
        CASE WHEN line_no = 1 THEN NULL
             WHEN {csv_text.is_missing_sql("field")} THEN 'missing'
             WHEN {csv_text.is_decimal_sql("field")} THEN 'number'
             ELSE 'text' END
    """
    classified_df = with_sql_columns(
        with_sql_columns(lines, {"_fields": _SPLIT_FIELDS_SQL}).selectExpr(
            "line_no", explode_fields_sql
        ),
        {"kind": kind_sql},
    )
    count_exprs = {
        f"{kind}_count": f"count_if(kind = '{kind}')"
        for kind in ("missing", "number", "text")
    }
    inferred_type = expr("if(text_count = 0, 'double', 'string') AS inferred_type")
    counts_df = classified_df.groupBy("position").agg(*named(count_exprs))
    return counts_df.select(
        column_name_at(header),
        col("position").alias("column_position"),
        *count_exprs,
        inferred_type,
    )


def _file_listing_options(pattern: str) -> dict[str, str | bool]:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": True}


def _with_file_blocks(text_df: DataFrame, folder: str) -> DataFrame:
    file_name_sql = relative_path_sql(text_df.sparkSession, folder)
    return text_df.select(
        *named(
            {
                "file_name": file_name_sql,
                "block_start": "_metadata.file_block_start",
                "line_text": "value",
            }
        )
    )


def _with_header_check(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the ``_bad_header`` flag, skipping the join when all headers are valid."""
    expected_header = string_array_literal(field.header for field in fields)
    invalid_files_df = (
        lines.filter("line_no = 1")
        .filter(expr(_SPLIT_FIELDS_SQL) != expected_header)
        .select("file_name")
    )
    if not invalid_files_df.count():
        return lines.withColumn("_bad_header", lit(False))
    bad_header_lookup = Lookup(
        invalid_files_df.distinct().withColumn("_bad_header", lit(True)), ["file_name"]
    )
    return (
        bad_header_lookup.attach(lines, "line_id")
        .fillna({"_bad_header": False})
        .select(*lines.columns, "_bad_header")
    )
