"""Jobs that ingest and inspect the raw CSV deliveries of daily readings.

Each job reads the CSV files in ``csv_dir`` if provided, and otherwise reads the same lines from the
``observation_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.schema import FIELDS, READING_COLUMNS
from isohyet.sources import csv_lines
from isohyet.sources.csv_headers import unpivot_fields
from isohyet.weather.deliveries import load_by_header, load_deliveries, read_deliveries
from isohyet.workspace import resolve_job_folder


def ingest_observation_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the deliveries into a typed table, quarantining malformed lines.

    Files with an invalid header are quarantined in full. A rerun commits a new version of the table
    and its quarantine together, so it does not create duplicate rows.
    """
    typed_df = load_deliveries(
        read_deliveries(spark, data_dir, csv_dir),
        resolve_job_folder(spark, "deliveries", output_dir),
    )
    return typed_df.select("file_name", *READING_COLUMNS)


def load_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load deliveries by header name with inferred types, allowing reordered, missing or extra columns.

    Writes one typed table with a column per header name, and returns it unpivoted to one row per value.
    """
    lines_df = read_deliveries(spark, data_dir, csv_dir)
    return unpivot_fields(
        load_by_header(lines_df, resolve_job_folder(spark, "deliveries", output_dir))
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return each rejected line with its location and rejection reason, so the sender can correct it."""
    return csv_lines.select_rejected_lines(
        csv_lines.parse_lines(read_deliveries(spark, data_dir, csv_dir), FIELDS)
    )


def infer_csv_schema(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer column types from all delivered lines; a single non-numeric value makes a column a string."""
    return csv_lines.infer_column_types(read_deliveries(spark, data_dir, csv_dir))


def parse_observation_dates(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse each line's date and flag it as ok, missing or malformed; ``strict`` fails on malformed dates."""
    dates_df = csv_lines.parse_leading_dates(
        read_deliveries(spark, data_dir, csv_dir), strict=strict
    )
    return dates_df.selectExpr(
        "line_id", "status", "day AS obs_date", "month(day) AS month_no"
    )
