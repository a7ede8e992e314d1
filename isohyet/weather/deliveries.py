"""Ingestion of readings from CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.screening import OUTCOME, accepted
from isohyet.schema import FIELDS, READING_COLUMNS
from isohyet.sources import csv_lines
from isohyet.sources.csv_headers import parse_by_header
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_table


def read_deliveries(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read raw CSV lines from ``csv_dir`` if given, otherwise from the ``observation_lines`` table."""
    return (
        csv_lines.read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "observation_lines")
    )


def load_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Parse the lines once, write valid and quarantined rows to ``<folder>/deliveries``, and return the valid rows."""
    table = Table(lines.sparkSession, f"{folder}/deliveries")
    return csv_lines.select_accepted_rows(
        table.write(csv_lines.parse_lines(lines, FIELDS), partition_by=[OUTCOME])
    )


def load_by_header(lines: DataFrame, folder: str) -> DataFrame:
    """Like :func:`load_deliveries`, but map columns by header name so files can have any columns in any order."""
    table = Table(lines.sparkSession, f"{folder}/deliveries")
    return accepted(table.write(parse_by_header(lines), partition_by=[OUTCOME])).drop(
        "line_text"
    )


def to_observations(parsed_lines: DataFrame) -> DataFrame:
    """Project parsed lines to the ``observations`` schema, using ``line_id`` as ``obs_id``."""
    return parsed_lines.selectExpr("line_id AS obs_id", *READING_COLUMNS)
