"""Data quality checks for the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.recode import COMPASS_POINTS
from isohyet.functions.sqltext import named, with_sql_columns
from isohyet.operators.columns import rows_with
from isohyet.operators.reshaping import column_name_at, unpivot_by_position
from isohyet.plans.stations import unknown_station_names
from isohyet.schema import CLASSES, CLOUD_COVER_COLUMNS, DIRECTIONS
from isohyet.sources.tables import read_observations, read_table
from isohyet.weather.directory import StationLookup

# Inclusive bounds for each measurement, set at the limits of its unit or just beyond the world records.
VALID_RANGES = {
    **dict.fromkeys(["min_temp", "max_temp", "temp_9am", "temp_3pm"], (-90, 57)),
    **dict.fromkeys(["wind_gust_speed", "wind_speed_9am", "wind_speed_3pm"], (0, 410)),
    **dict.fromkeys(["humidity_9am", "humidity_3pm"], (0, 100)),
    **dict.fromkeys(["pressure_9am", "pressure_3pm"], (870, 1090)),
    **dict.fromkeys(CLOUD_COVER_COLUMNS, (0, 8)),
    "rainfall": (0, 1900),
    "evaporation": (0, 200),
    "sunshine": (0, 24),
}
VALID_CODES = {
    **dict.fromkeys(DIRECTIONS, COMPASS_POINTS),
    "rain_today": CLASSES,
    "rain_tomorrow": CLASSES,
}

# Normalizes a station name for matching: ignores case, accents, whitespace, punctuation and a trailing "Airport".
_NORMALIZED_NAME_TEMPLATE = r"collate(regexp_replace(lower({}), r'airport\s*\z|[^\p{{L}}\p{{N}}]', ''), 'UNICODE_CI_AI')"


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values and invalid codes, such as a humidity of 104% or a wind direction of ``CALM``.

    The model does not flag these: it uses out-of-range numbers as is and treats invalid codes as missing.
    """
    is_valid = {name: f"{name} IN {codes}" for name, codes in VALID_CODES.items()}
    is_valid |= {
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in VALID_RANGES.items()
    }
    is_valid |= {
        name: f"{is_valid[name]} AND {name} = rint({name})"
        for name in CLOUD_COVER_COLUMNS
    }
    invalid_exprs = {
        name: f"if({predicate}, NULL, string({name}))"
        for name, predicate in is_valid.items()
    }

    values_df = unpivot_by_position(
        with_sql_columns(read_observations(spark, data_dir), invalid_exprs),
        list(invalid_exprs),
        keep=["obs_id"],
    )
    agg_exprs = {"row_count": "count(*)", "first_obs_id": "min(obs_id)"}
    return (
        rows_with(values_df, "value")
        .groupBy(column_name_at(list(invalid_exprs)), "value")
        .agg(*named(agg_exprs))
    )


def target_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's ``rain_tomorrow`` with its ``rain_today`` on the following day.

    Both cover the same 24 hours, so a mismatch means the label or the feature is wrong. Station aliases
    are resolved first. A day is compared when both values are present, but counted as ambiguous instead
    if either has both "Yes" and "No" rows. ``conflict_rate`` is null for stations with no comparable days.
    """
    readings_df = rows_with(read_observations(spark, data_dir), "station")
    labels_df = (
        StationLookup.read(spark, data_dir)
        .resolve(readings_df)
        .selectExpr(
            "station",
            "stack(2, date_add(obs_date, 1), true, rain_tomorrow, obs_date, false, rain_today) AS (day, is_target, answer)",
        )
    )
    rain_ratio_template = f"avg(int(answer = 'Yes')) FILTER (WHERE answer IN {CLASSES} AND day IS NOT NULL AND {{}})"
    daily_df = labels_df.groupBy("station", "day").agg(
        *named(
            {
                "as_target": rain_ratio_template.format("is_target"),
                "as_today": rain_ratio_template.format("NOT is_target"),
            }
        )
    )
    conflict_expr = "if(as_target IN (0, 1) AND as_today IN (0, 1), abs(as_target - as_today), NULL)"
    agg_exprs = {
        "days_compared": f"count({conflict_expr})",
        "days_ambiguous": f"count(as_target + as_today) - count({conflict_expr})",
        "days_in_conflict": f"count_if({conflict_expr} = 1)",
        "conflict_rate": f"avg({conflict_expr})",
    }
    return daily_df.groupBy("station").agg(*named(agg_exprs))


def station_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alias for each unknown name that matches exactly one station after normalization."""
    stations_df = with_sql_columns(
        read_table(spark, data_dir, "stations"),
        {"stem": _NORMALIZED_NAME_TEMPLATE.format("station")},
    )
    candidates_df = stations_df.groupBy("stem").agg(
        *named({"suggested_station": "min(station)", "stations": "count(*)"})
    )
    unknown_df = with_sql_columns(
        unknown_station_names(spark, data_dir),
        {"stem": _NORMALIZED_NAME_TEMPLATE.format("raw_station")},
    )
    matches_df = unknown_df.join(
        candidates_df.filter("stations = 1 AND stem != ''"), "stem"
    )
    return matches_df.select("raw_station", "suggested_station", "row_count")
