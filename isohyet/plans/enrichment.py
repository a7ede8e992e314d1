"""Jobs that enrich raw readings into a labelled table with normalised station names, coordinates, region and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from isohyet.functions.sqltext import named
from isohyet.operators.ordering import with_row_number
from isohyet.operators.profiling import (
    add_group_attribute_counts,
    count_non_nulls,
    derive_null_counts,
)
from isohyet.operators.splitting import SPLIT_COLUMN, TEST, TRAIN, split_by_hash
from isohyet.sources.tables import read_observations
from isohyet.weather.directory import IS_KNOWN_STATION, StationLookup
from isohyet.weather.readings import (
    IS_LABELLED,
    RAIN_COUNT_AGGREGATES,
    select_with_region_day,
    encode_rain_today,
    with_season,
    write_enriched,
)
from isohyet.workspace import resolve_job_folder

FUNNEL_OUTCOMES = ("no_target", "invalid_target", "unknown_station", TEST, TRAIN)


def enrich_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled table with normalised station names, coordinates, region and season.

    Readings with a null target are dropped; those with an invalid target or an unknown station are
    written to the ``enriched`` table's quarantine.
    """
    station_lookup = StationLookup.read_with_regions(spark, data_dir)
    return write_enriched(
        read_observations(spark, data_dir),
        station_lookup,
        resolve_job_folder(spark, "enrichment", output_dir),
    )


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that still contain nulls after enrichment and therefore need imputation.

    Counts are aggregated by station name before the lookup, since all readings with the same name
    get the same lookup values.
    """
    readings_df = with_season(
        encode_rain_today(read_observations(spark, data_dir).filter(IS_LABELLED))
    )
    station_counts_df = count_non_nulls(
        readings_df, readings_df.columns, by=["station"]
    )
    matched_df = (
        StationLookup.read_with_regions(spark, data_dir)
        .resolve_totals(station_counts_df)
        .filter(IS_KNOWN_STATION)
    )
    lookup_columns = ["latitude", "longitude", "region"]
    null_counts_df = derive_null_counts(
        add_group_attribute_counts(matched_df, lookup_columns),
        [*readings_df.columns, *lookup_columns],
    )
    return null_counts_df.filter("null_count > 0").select("column_name", "null_count")


def month_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month and the southern-hemisphere season of every reading."""
    return with_season(read_observations(spark, data_dir)).selectExpr(
        "obs_id", "month(obs_date) AS month_no", "season"
    )


def sort_by_region_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a global row number ordered by region, date and id, with nulls last."""
    station_lookup = StationLookup.read_with_regions(spark, data_dir)
    readings_df = select_with_region_day(
        read_observations(spark, data_dir), station_lookup, []
    )
    return with_row_number(
        readings_df,
        [asc_nulls_last("region"), asc_nulls_last("obs_date"), "obs_id"],
        "row_position",
    )


def observation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw readings by pipeline outcome: dropped, quarantined, train or test."""
    initial_outcome_expr = f"""
        CASE WHEN rain_tomorrow IS NULL THEN 'no_target' WHEN {IS_LABELLED} THEN {SPLIT_COLUMN} ELSE 'invalid_target' END
    """
    station_counts_df = (
        split_by_hash(read_observations(spark, data_dir), "obs_id")
        .groupBy("station", expr(initial_outcome_expr).alias("course"))
        .agg(*named(RAIN_COUNT_AGGREGATES))
    )
    outcome_expr = f"if(course IN ('{TRAIN}', '{TEST}') AND NOT {IS_KNOWN_STATION}, 'unknown_station', course)"
    resolved_df = (
        StationLookup.read(spark, data_dir)
        .resolve_totals(station_counts_df)
        .withColumn("outcome", expr(outcome_expr))
    )

    # Use a single global aggregation so that outcomes with no readings still get a row.
    totals_sql = ", ".join(
        f"""struct('{outcome}' AS outcome,
                   coalesce(sum(readings) FILTER (WHERE outcome = '{outcome}'), 0) AS row_count,
                   coalesce(sum(rainy) FILTER (WHERE outcome = '{outcome}'), 0) AS rain_count)"""
        for outcome in FUNNEL_OUTCOMES
    )
    return resolved_df.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )
