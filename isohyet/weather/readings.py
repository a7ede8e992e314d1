"""Filtering of raw readings by label, and enrichment with station, region and season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from isohyet.functions.dates import season_of_date
from isohyet.functions.recode import yes_no_flag
from isohyet.functions.sqltext import named
from isohyet.operators.columns import rows_with, select_columns
from isohyet.operators.gap_filling import DailySeries
from isohyet.operators.screening import OUTCOME, accepted, screen
from isohyet.operators.splitting import SPLIT_COLUMN, split_by_hash, filter_train_split
from isohyet.schema import CLASSES, MEAN_IMPUTED_COLUMNS, READING_COLUMNS
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations
from isohyet.weather.directory import IS_KNOWN_STATION, StationLookup
from isohyet.workspace import limit_scan_partition_size

IS_LABELLED = f"rain_tomorrow IN {CLASSES}"
RAIN_COUNT_AGGREGATES = {
    "readings": "count(*)",
    "rainy": "count_if(rain_tomorrow = 'Yes')",
}

ENRICHED_COLUMNS = (
    "obs_id",
    *READING_COLUMNS,
    "latitude",
    "longitude",
    "region",
    "season",
)

REGION_DAY_KEYS = ("region", "obs_date")

# Nearby stations have similar weather, so missing values are imputed from the same region.
REGION_SERIES = DailySeries(["region"], "obs_date", "obs_id", MEAN_IMPUTED_COLUMNS)
# For modelling, each split is imputed separately to prevent test data from leaking into training rows.
SPLIT_REGION_SERIES = DailySeries(
    [SPLIT_COLUMN, "region"], "obs_date", "obs_id", MEAN_IMPUTED_COLUMNS
)


def split_labelled(readings: DataFrame) -> DataFrame:
    """Keep readings whose target is exactly Yes or No, and assign each to the train or test split."""
    return split_by_hash(readings.filter(IS_LABELLED), "obs_id")


def read_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train split of the labelled readings, for fitting statistics and models."""
    return filter_train_split(split_labelled(read_observations(spark, data_dir)))


def encode_rain_today(readings: DataFrame) -> DataFrame:
    """Encode ``rain_today`` as 1 for Yes, 0 for No and null otherwise."""
    return readings.withColumn("rain_today", yes_no_flag("rain_today"))


def with_season(readings: DataFrame) -> DataFrame:
    """Add a ``season`` column derived from ``obs_date``."""
    return readings.withColumn("season", season_of_date("obs_date"))


def select_with_region_day(
    readings: DataFrame,
    station_lookup: StationLookup,
    columns: Sequence[str],
    *,
    reused: bool = False,
) -> DataFrame:
    """``(obs_id, region, obs_date, *columns)`` of every reading; unknown stations have no region."""
    return station_lookup.locate(
        readings, ["obs_id", *REGION_DAY_KEYS, *columns], reused=reused
    )


def enrich(readings: DataFrame, station_lookup: StationLookup) -> DataFrame:
    """Return the :data:`ENRICHED_COLUMNS` for every reading, without dropping or duplicating rows."""
    return select_columns(
        with_season(encode_rain_today(station_lookup.resolve(readings))),
        ENRICHED_COLUMNS,
    )


def station_rejection_rules() -> dict[str, Column]:
    """Return the conditions that exclude an enriched reading from downstream use, keyed by rejection reason."""
    return {"unknown_station": expr(f"NOT {IS_KNOWN_STATION}")}


def enrich_labelled(readings: DataFrame, station_lookup: StationLookup) -> DataFrame:
    """Enrich labelled readings, keeping only those from known stations."""
    return enrich(readings.filter(IS_LABELLED), station_lookup).filter(IS_KNOWN_STATION)


def read_training_history(
    spark: SparkSession, data_dir: str, station_lookup: StationLookup | None = None
) -> DataFrame:
    """Apply :func:`enrich_labelled` to the tables in ``data_dir``, materializing if needed for multi-pass preprocessing."""
    station_lookup = station_lookup or StationLookup.read_with_regions(spark, data_dir)
    return station_lookup.for_many_passes(
        enrich_labelled(read_observations(spark, data_dir), station_lookup)
    )


def aggregate_seasonal_totals(
    readings: DataFrame, station_lookup: StationLookup
) -> DataFrame:
    """Compute :data:`RAIN_COUNT_AGGREGATES` per raw station name and season, with canonical station and region.

    Covers the same rows as :func:`enrich_labelled`, but pre-aggregates so only the counts are joined to the lookup.
    """
    seasonal_counts = (
        with_season(readings.filter(IS_LABELLED))
        .groupBy("station", "season")
        .agg(*named(RAIN_COUNT_AGGREGATES))
    )
    return station_lookup.resolve_totals(seasonal_counts).filter(IS_KNOWN_STATION)


def get_enriched_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of valid and quarantined rows that :func:`write_enriched` writes in a job's folder."""
    return Table(spark, f"{folder}/enriched")


def write_enriched(
    readings: DataFrame, station_lookup: StationLookup, folder: str
) -> DataFrame:
    """Write the rows of :func:`enrich_labelled` along with quarantined rows, and return the valid ones.

    Readings without a target are dropped; those with an invalid target or an unknown station are
    quarantined. The table is committed only if the join preserved the row count.
    """
    spark = readings.sparkSession
    readings_with_target = rows_with(readings, "rain_tomorrow")
    input_count = readings_with_target.count()

    def validate_row_count(written: DataFrame) -> None:
        output_count = written.count()
        if input_count != output_count:
            raise RuntimeError(
                f"Enrichment turned {input_count} readings into {output_count}."
            )

    enriched = enrich(readings_with_target, station_lookup)
    validated = screen(
        enriched,
        {"invalid_target": expr(f"NOT {IS_LABELLED}"), **station_rejection_rules()},
    )
    # The join shuffles the full readings when the station lookup is too large to broadcast.
    with limit_scan_partition_size(spark, input_count):
        return accepted(
            get_enriched_table(spark, folder).write(
                validated, partition_by=[OUTCOME], audit=validate_row_count
            )
        )
