"""Tests for data quality checks and header-based CSV loading, using synthetic rows and hand-computed results."""

import math
from datetime import date

import pytest

from isohyet.operators.screening import accepted, quarantined
from isohyet.plans import deliveries, imputation, quality
from isohyet.schema import MEASUREMENTS
from isohyet.sources.outputs import Table
from tests.support import made_up_tables
from tests.support.frames import collect_sorted_rows


@pytest.fixture
def folder_with(spark, tmp_path):
    """Return a factory that writes the standard lookup tables and the given observations to a data directory.

    Observation IDs start at 2 because IDs 2 to 6 fall in the training split.
    """

    def write_tables(*observations):
        rows = [
            {"obs_id": obs_id, **observation}
            for obs_id, observation in enumerate(observations, 2)
        ]
        return made_up_tables.write(
            tmp_path, {**made_up_tables.awkward(), "observations": rows}
        )

    return write_tables


def test_invalid_value_counts_cover_all_measurements(spark, folder_with):
    input_dir = folder_with(
        {
            "max_temp": 57.0,
            "humidity_9am": 100.0,
            "cloud_9am": 8.0,
            "rainfall": 0.0,
            "sunshine": math.nan,
        },
        {
            "max_temp": 69.9,
            "cloud_9am": 3.5,
            "rainfall": math.inf,
            "pressure_3pm": 101.3,
            "rain_today": "yes",
        },
        {"max_temp": 69.9, "wind_gust_dir": "NNE"},
    )
    assert quality.VALID_RANGES.keys() == set(MEASUREMENTS)
    assert collect_sorted_rows(quality.invalid_value_counts(spark, input_dir)) == [
        ("cloud_9am", "3.5", 1, 3),
        ("max_temp", "69.9", 2, 3),
        ("pressure_3pm", "101.3", 1, 3),
        ("rain_today", "yes", 1, 3),
        ("rainfall", "Infinity", 1, 3),
    ]


def test_target_consistency_groups_by_canonical_station(spark, folder_with):
    observations = [
        ("Hub", 1, None, "Yes"),
        ("HubAirport", 2, "Yes", "No"),
        ("Hub", 3, "Yes", "No"),
        ("HubAirport", 3, "Yes", "Yes"),
        ("Hub", 4, "No", "No"),
        ("Tip", 1, "No", "No"),
    ]
    input_dir = folder_with(
        *(
            {
                "station": s,
                "obs_date": date(2022, 1, d),
                "rain_today": today,
                "rain_tomorrow": tomorrow,
            }
            for s, d, today, tomorrow in observations
        )
    )
    assert collect_sorted_rows(quality.target_consistency(spark, input_dir)) == [
        ("Hub", 2, 1, 1, 0.5),
        ("Tip", 0, 0, 0, None),
    ]


def test_suggests_aliases_for_spelling_variants_and_airport_suffixes(
    spark, folder_with
):
    input_dir = folder_with(
        *(
            {"station": name}
            for name in ["Hub", "HÚB ", "HÚB ", "Tip Airport", "Afar", "", None]
        )
    )
    assert collect_sorted_rows(quality.station_alias_suggestions(spark, input_dir)) == [
        ("HÚB ", "Hub", 2),
        ("Tip Airport", "Tip", 1),
    ]


def test_mode_imputation_counts_values_per_step(spark, folder_with):
    wind_directions = [(1, "W"), (1, None), (2, "E"), (3, None), (3, None)]
    common_fields = {"station": "Hub", "rain_tomorrow": "No"}
    input_dir = folder_with(
        *(
            {"obs_date": date(2022, 1, day), "wind_gust_dir": wind, **common_fields}
            for day, wind in wind_directions
        )
    )
    counts_df = imputation.mode_imputation_value_counts(spark, input_dir)
    assert collect_sorted_rows(
        counts_df.filter("column_name IN ('wind_gust_dir', 'cloud_9am')")
    ) == [
        ("train", "cloud_9am", None, None, 5, 0, 0, 5),
        ("train", "wind_gust_dir", None, None, 3, 0, 0, 0),
        ("train", "wind_gust_dir", None, "E", 1, 0, 0, 1),
        ("train", "wind_gust_dir", None, "W", 1, 1, 2, 4),
    ]


def test_csv_files_with_different_schemas_load_into_one_table(
    spark, empty_dir, tmp_path
):
    files = {
        "a.csv": ["Rain,Place,Code", '1.5,"Hub, ""East""",7', "", "NA,,8", "2,cut"],
        "b.csv": ["Code,rain,Rain,line_id,x.y", "x7,3,-2e1,4,5"],
        "c.csv": ["Unused"],
        "d.csv": ["Rain,Rain", "wet,dry"],
    }
    csv_dir = made_up_tables.write_files(tmp_path / "csv", files)
    assert collect_sorted_rows(
        deliveries.load_csv_by_header(spark, "", str(tmp_path), csv_dir)
    ) == [
        (2, "Code", None, "7"),
        (2, "Place", None, 'Hub, "East"'),
        (2, "Rain", 1.5, None),
        (4, "Code", None, "8"),
        (7, "Code", None, "x7"),
        (7, "Rain", -20, None),
        (7, "line_id", 4, None),
        (7, "rain", 3, None),
        (7, "x.y", 5, None),
    ]
    stored_df = Table(spark, str(tmp_path / "deliveries")).latest()
    assert accepted(stored_df).columns[4:] == [
        "Code",
        "Place",
        "Rain",
        "Unused",
        "line_id_2",
        "rain_2",
        "x.y",
    ]
    expected_rejected = [
        ("a.csv", "2,cut", "field_count"),
        ("d.csv", "wet,dry", "bad_header"),
    ]
    assert (
        collect_sorted_rows(quarantined(stored_df), "file_name", "line_text", "reason")
        == expected_rejected
    )
    assert deliveries.load_csv_by_header(spark, empty_dir).isEmpty()
