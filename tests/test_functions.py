"""Tests for column expressions and the projections built on them."""

import math
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from isohyet.functions.dates import parse_date_sql, season_of_month
from isohyet.functions.recode import (
    compass_cosine,
    compass_degrees,
    compass_sine,
    yes_no_flag,
)
from isohyet.functions.sqltext import (
    double_literal,
    string_array_literal,
    with_sql_columns,
)
from isohyet.operators import columns
from tests.support.frames import create_dataframe


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_dataframe(spark, f"v {data_type}", [(v,) for v in values])
        .select(expression)
        .collect()
    ]


def test_months_map_to_southern_hemisphere_seasons(spark):
    expected = (
        ["summer"] * 2
        + ["autumn"] * 3
        + ["winter"] * 3
        + ["spring"] * 3
        + ["summer", None, None]
    )
    assert (
        evaluate_expression(spark, "int", [*range(1, 14), None], season_of_month("v"))
        == expected
    )


def test_parses_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "31/01/2024",
        None,
    ]
    assert (
        evaluate_expression(spark, "string", date_strings, expr(parse_date_sql("v")))
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_strict_parsing_allows_nulls_and_raises_on_malformed_date(spark):
    strict_expr = expr(parse_date_sql("v", strict=True))
    assert evaluate_expression(spark, "string", [None, "2024-01-05"], strict_expr) == [
        None,
        date(2024, 1, 5),
    ]
    with pytest.raises(SparkRuntimeException, match="Malformed date: 2024-02-30"):
        evaluate_expression(spark, "string", ["2024-02-30"], strict_expr)


def test_yes_no_flag_requires_exact_match(spark):
    assert evaluate_expression(
        spark, "string", ["Yes", "No", "yes", "No ", None], yes_no_flag("v")
    ) == [1, 0, None, None, None]


def test_compass_directions_map_to_degrees_sine_and_cosine(spark):
    directions = ["N", "E", "SW", "NNW", "sw", "CALM", None]
    assert evaluate_expression(spark, "string", directions, compass_degrees("v")) == [
        0,
        90,
        225,
        337.5,
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, "string", directions[:3], compass_sine("v")
    ) == pytest.approx([0, 1, -math.sqrt(0.5)])
    assert evaluate_expression(
        spark, "string", directions[:3], compass_cosine("v")
    ) == pytest.approx([1, 0, -math.sqrt(0.5)])


@given(st.lists(st.none() | st.text()))
@example(["it's", "back\\slash", "${spark.app.name}", "", "Île", "line\nbreak", None])
def test_string_array_literal_round_trips(spark, strings):
    assert spark.range(1).select(string_array_literal(strings)).first()[0] == strings


def test_double_literal_round_trips(spark):
    numbers = [0.1, 1 / 3, -5e-324, 1.7976931348623157e308, math.inf, None]
    assert (
        list(spark.range(1).selectExpr(*map(double_literal, numbers)).first())
        == numbers
    )


def test_with_sql_columns_replaces_in_place_and_reads_original_values(spark):
    result_df = with_sql_columns(
        create_dataframe(spark, "a int, `b.c` int", [(1, 2)]),
        {"d": "a", "a": "`b.c` * 10"},
    )
    assert list(result_df.first().asDict().items()) == [("a", 20), ("b.c", 2), ("d", 1)]


@pytest.mark.parametrize(
    ("operator", "argument"),
    [
        (columns.select_columns, ["a", "typo"]),
        (columns.drop_columns, ["typo"]),
        (columns.rename_columns, {"typo": "b"}),
        (columns.rows_with, "typo"),
        (columns.rows_missing, "typo"),
    ],
)
def test_unknown_columns_raise_key_error(spark, operator, argument):
    with pytest.raises(KeyError, match="typo"):
        operator(create_dataframe(spark, "a int", []), argument)


def test_rename_columns_can_swap_names(spark):
    swapped_df = columns.rename_columns(
        create_dataframe(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a"}
    )
    assert swapped_df.first().asDict() == {"b": 1, "a": 2}


def test_clean_column_names_rejects_collisions(spark):
    cleaned_df = columns.clean_column_names(
        create_dataframe(spark, "`East Coast-1` int, `é` int", [])
    )
    assert cleaned_df.columns == ["East_Coast_1", "é"]
    with pytest.raises(ValueError, match="collide"):
        columns.clean_column_names(create_dataframe(spark, "`a b` int, `A-b` int", []))


def test_nan_to_null_replaces_nan_and_preserves_types(spark):
    df = create_dataframe(
        spark, "a double, b float, c string", [(math.nan, math.nan, "NaN")]
    )
    cleaned_df = columns.nan_to_null(df)
    assert (tuple(cleaned_df.first()), cleaned_df.dtypes) == (
        (None, None, "NaN"),
        df.dtypes,
    )
