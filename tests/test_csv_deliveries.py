"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

import csv
import re
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from isohyet.plans import deliveries_sql
from isohyet.plans.deliveries import (
    csv_rejected_lines,
    ingest_observation_csv,
    parse_observation_dates,
)
from isohyet.schema import Field
from isohyet.sources import csv_lines
from isohyet.sources.outputs import Table
from isohyet.sources.tables import SCHEMAS, read_table
from tests.support.comparison import assert_matches_sql
from tests.support.frames import create_dataframe, session_settings, collect_sorted_rows
from tests.support.made_up_tables import (
    CSV_HEADER,
    build_csv_line,
    read_observation_files,
    build_line_rows,
    write_files,
)

SAMPLE_FIELDS = [
    Field("day", "Day", "date"),
    Field("note", "Note", "string"),
    Field("amount", "Amount", "double"),
]


def parse_with_spark(spark, lines):
    lines_df = create_dataframe(
        spark,
        SCHEMAS["observation_lines"],
        build_line_rows({"f.csv": ["Day,Note,Amount", *lines]}),
    )
    return csv_lines.parse_lines(lines_df, SAMPLE_FIELDS)


def parse_with_python(line):
    """Parse a line with the standard library and return its values or the rejection reason."""
    fields = [
        None if text in ("", "NA", "N/A", "NaN", "null", "NULL") else text
        for text in next(csv.reader([line]))
    ]
    if len(fields) != 3:
        return "field_count"
    day, note, amount = fields
    try:
        if day and date.fromisoformat(day).isoformat() != day:
            return "bad_date"
    except ValueError:
        return "bad_date"
    if amount and not re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", amount):
        return "bad_number"
    return day and date.fromisoformat(day), note, amount and float(amount)


def in_quotes_if_needed(text):
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text


_TOKEN_STRATEGY = st.sampled_from(["", "NA", "N/A", "NaN", "null", "NULL", "na", " "])
_LINE_STRATEGY = st.tuples(
    _TOKEN_STRATEGY | st.dates().map(str) | st.text("0123-", min_size=9, max_size=10),
    _TOKEN_STRATEGY | st.text('a ,"\\é\U0001f327', max_size=6),
    _TOKEN_STRATEGY | st.floats().map(repr) | st.text("01.e+-, ", max_size=4),
    st.sampled_from(["", "", "", ",", ",x"]),
).map(lambda parts: ",".join(map(in_quotes_if_needed, parts[:3])) + parts[3])


@given(st.lists(_LINE_STRATEGY, min_size=60, max_size=80))
def test_parsing_matches_standard_library(spark, lines):
    parsed_df = parse_with_spark(spark, lines)
    outcomes = {
        row.line_no: (row.day, row.note, row.amount)
        for row in csv_lines.select_accepted_rows(parsed_df).collect()
    }
    outcomes.update(
        (row.line_no, row.reason)
        for row in csv_lines.select_rejected_lines(parsed_df).collect()
    )
    assert outcomes == {
        line_no: parse_with_python(line) for line_no, line in enumerate(lines, 2)
    }


def test_accepts_all_and_only_valid_calendar_dates(spark):
    lines = [
        f"{year}-{month:02}-{day:02},,"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    accepted_rows = collect_sorted_rows(
        csv_lines.select_accepted_rows(parse_with_spark(spark, lines)), "day"
    )
    assert accepted_rows == [
        (date(2023, 1, 1) + timedelta(days),) for days in range(731)
    ]


def test_files_split_across_partitions_yield_same_lines(
    spark, awkward_dir, tmp_path, either_size
):
    input_dir = write_files(
        tmp_path / "in box",
        {**read_observation_files(awkward_dir), "readme.txt": ["not a delivery"]},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = csv_lines.read_lines(spark, input_dir)
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        read_table(spark, awkward_dir, "observation_lines")
    )


def test_ingests_single_file_with_crlf_and_bom(spark, tmp_path):
    content = (
        f"\ufeff{CSV_HEADER}\r\n{build_csv_line(rain_tomorrow='Yes')}\r\n".encode()
    )
    ingested_df = ingest_observation_csv(
        spark, "", csv_dir=write_files(tmp_path, {"w.csv": content}) + "/w.csv"
    )
    assert collect_sorted_rows(ingested_df, "file_name", "rain_tomorrow") == [
        ("w.csv", "Yes")
    ]


def test_quarantines_entire_file_with_invalid_header(spark, tmp_path):
    swapped_header = CSV_HEADER.replace("MinTemp,MaxTemp", "MaxTemp,MinTemp")
    input_dir = write_files(
        tmp_path,
        {
            "good.csv": [CSV_HEADER, build_csv_line()],
            "swapped.csv": [swapped_header, build_csv_line(), "junk"],
        },
    )
    assert collect_sorted_rows(
        csv_rejected_lines(spark, "", csv_dir=input_dir),
        "file_name",
        "line_no",
        "line_text",
        "reason",
    ) == [
        ("swapped.csv", 2, build_csv_line(), "bad_header"),
        ("swapped.csv", 3, "junk", "bad_header"),
    ]


def test_ingestion_is_idempotent_for_accepted_and_rejected_rows(
    spark, data_dir, tmp_path
):
    input_dir = write_files(tmp_path / "in", read_observation_files(data_dir))
    for _ in range(2):
        ingest_observation_csv(spark, "", str(tmp_path / "out"), input_dir)
    stored_df = Table(spark, str(tmp_path / "out" / "deliveries")).latest()
    assert_matches_sql(
        csv_lines.select_accepted_rows(stored_df).drop("line_no"),
        data_dir,
        deliveries_sql.ACCEPTED_LINES,
    )
    assert_matches_sql(
        csv_lines.select_rejected_lines(stored_df),
        data_dir,
        deliveries_sql.REJECTED_LINES,
    )


def test_strict_date_parsing_raises_on_malformed_date(spark, awkward_dir):
    with pytest.raises(SparkRuntimeException, match="Malformed date"):
        parse_observation_dates(spark, awkward_dir, strict=True).collect()
