"""Profiling jobs for the raw readings: nulls, duplicates, distinct values and class balance."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.columns import rows_missing
from isohyet.operators.ordering import first_rows
from isohyet.operators.profiling import (
    count_duplicates,
    null_counts,
    profile_columns,
    value_counts,
)
from isohyet.operators.sketches import estimate_distinct_counts, estimate_quartiles
from isohyet.plans.stations import distinct_station_names
from isohyet.schema import MEASUREMENTS, READING_COLUMNS
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations
from isohyet.weather.readings import read_train_split
from isohyet.workspace import run_concurrently, resolve_job_folder


def profile_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the raw readings: data type, null count, distinct count and summary statistics.

    Writes the profile along with a preview of the first rows, the duplicate count, the distinct
    station names and the target class counts.
    """
    job_dir = resolve_job_folder(spark, "profile", output_dir)
    report_builders = {
        "column_profile": _build_column_profile,
        "first_rows": head_rows,
        "repeated_readings": duplicate_row_count,
        "station_names": distinct_station_names,
        "target_classes": target_value_counts,
    }

    def write_report(
        name: str, builder: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        return Table(spark, f"{job_dir}/{name}").write(builder(spark, data_dir))

    profile_df, *_ = run_concurrently(
        spark,
        *(
            partial(write_report, name, builder)
            for name, builder in report_builders.items()
        ),
    )
    return profile_df


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` readings, ordered by ``obs_id``."""
    return first_rows(read_observations(spark, data_dir), "obs_id", count)


def rows_missing_gust_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with a null gust direction, for inspection."""
    return rows_missing(read_observations(spark, data_dir), "wind_gust_dir")


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate readings, comparing all columns except ``obs_id``."""
    return count_duplicates(read_observations(spark, data_dir), READING_COLUMNS)


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank target values by frequency to reveal class imbalance and misspelled labels."""
    return value_counts(read_observations(spark, data_dir), "rain_tomorrow")


def train_null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null percentage of each feature column in the training split."""
    feature_cols = [name for name in READING_COLUMNS if name != "rain_tomorrow"]
    return null_counts(
        read_train_split(spark, data_dir), feature_cols
    ).withColumnRenamed("row_count", "train_rows")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each measurement in a single pass, with at most 0.1% rank error."""
    return estimate_quartiles(read_observations(spark, data_dir), MEASUREMENTS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, of station-days and of full readings in a single pass."""
    column_groups = {name: [name] for name in READING_COLUMNS}
    column_groups.update(
        station_day=["station", "obs_date"], reading=list(READING_COLUMNS)
    )
    return estimate_distinct_counts(read_observations(spark, data_dir), column_groups)


def _build_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(read_observations(spark, data_dir), READING_COLUMNS)
