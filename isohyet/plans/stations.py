"""Jobs that standardize, geocode and validate station names.

Reports pre-aggregate by raw station name before joining to lookup tables. The joins then process
one row per name, which avoids skew from high-volume stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from isohyet.functions.sqltext import named
from isohyet.operators.columns import rows_with
from isohyet.operators.encoding import with_category_codes
from isohyet.operators.lookups import Lookup
from isohyet.operators.profiling import (
    count_non_nulls,
    derive_null_counts,
    rank_values_by_first_seen,
)
from isohyet.operators.spatial import with_point_columns
from isohyet.schema import OBSERVED_COLUMNS
from isohyet.sources.tables import read_observations, read_table
from isohyet.weather.directory import IS_KNOWN_STATION, StationLookup, apply_aliases


def station_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine aliases and coordinates into a lookup table that maps each listed name to its station.

    Fails if either source table contains a duplicate name.
    """
    status_expr = f"""
        CASE WHEN NOT {IS_KNOWN_STATION} THEN 'unresolved' WHEN station = raw_station THEN 'direct' ELSE 'alias' END
    """
    lookup_df = StationLookup.read(spark, data_dir).entries
    return lookup_df.selectExpr(
        "raw_station AS raw_name",
        "station",
        "latitude",
        "longitude",
        f"{status_expr} AS status",
    )


def geocode_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Resolve each reading's station name and add its coordinates. With ``strict``, fail on an unknown name."""
    geocoded_df = StationLookup.read(spark, data_dir).resolve(
        read_observations(spark, data_dir), strict=strict
    )
    return geocoded_df.select(
        "obs_id", "raw_station", "station", "latitude", "longitude"
    )


def unknown_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that cannot be geocoded, with row counts and date ranges, to help extend the lookup tables."""
    agg_exprs = {
        "row_count": "count(*)",
        "first_date": "min(obs_date)",
        "last_date": "max(obs_date)",
    }
    per_name_df = (
        read_observations(spark, data_dir).groupBy("station").agg(*named(agg_exprs))
    )
    unknown_df = (
        StationLookup.read(spark, data_dir)
        .resolve_totals(per_name_df)
        .filter(f"NOT {IS_KNOWN_STATION}")
    )
    return unknown_df.selectExpr("raw_station", "station AS looked_up_as", *agg_exprs)


def distinct_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw station names, ranked by first appearance."""
    names_df = rank_values_by_first_seen(
        read_observations(spark, data_dir), "station", "obs_id"
    )
    return names_df.selectExpr(
        "station", "first_id AS first_obs_id", "first_seen_rank", "row_count"
    )


def station_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct names, including null, before and after alias resolution to show how many were merged."""
    per_name_df = read_observations(spark, data_dir).groupBy("station").count()
    aliased_df = apply_aliases(
        per_name_df, read_table(spark, data_dir, "station_aliases")
    )
    per_station_df = aliased_df.groupBy("station").agg(
        *named({"spellings": "count(*)", "readings": "sum(count)"})
    )
    totals_df = per_station_df.selectExpr(
        "coalesce(sum(spellings), 0) AS raw",
        "count(*) AS aliased",
        "coalesce(sum(readings), 0) AS row_count",
    )
    return totals_df.selectExpr(
        "stack(2, 'raw', raw, 'aliased', aliased) AS (stage, distinct_count)",
        "row_count",
    )


def station_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode raw station names as dense integer codes in sorted order, with -1 for null."""
    names_df = read_observations(spark, data_dir).select("obs_id", "station")
    return with_category_codes(names_df, "station", "station_code", "obs_id").select(
        "obs_id", "station", "station_code"
    )


def observed_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point for each known station that has at least one reading with a non-null target."""
    names_df = (
        rows_with(read_observations(spark, data_dir), "rain_tomorrow")
        .select("station")
        .distinct()
    )
    known_df = (
        StationLookup.read(spark, data_dir)
        .resolve_totals(names_df)
        .filter(IS_KNOWN_STATION)
    )
    return (
        with_point_columns(known_df)
        .select("station", "x", "y", "crs", "in_range")
        .distinct()
    )


def station_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and percentages per station and column, to detect missing or faulty instruments."""
    per_name_df = count_non_nulls(
        read_observations(spark, data_dir), OBSERVED_COLUMNS, by=["station"]
    )
    aliased_df = apply_aliases(
        per_name_df, read_table(spark, data_dir, "station_aliases")
    )
    return derive_null_counts(aliased_df, OBSERVED_COLUMNS, by=["station"])


def station_day_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with multiple readings, distinguishing merged aliases, exact duplicates and conflicts.

    Names and readings are deduplicated in separate branches, so the wide rows are shuffled only once,
    keyed on all their values. This spreads even a heavily skewed station-day across all tasks.
    """
    aliases_df = read_table(spark, data_dir, "station_aliases")
    raw_df = read_observations(spark, data_dir).dropna(subset=["station", "obs_date"])
    aliased_df = Lookup(aliases_df, ["raw_name"]).attach(
        raw_df.withColumnRenamed("station", "raw_name"), "obs_id"
    )
    readings_df = aliased_df.withColumn("station", coalesce("station", "raw_name"))

    key_cols = ["station", "obs_date"]
    target_exprs = {
        "yes": "bool_or(rain_tomorrow <=> 'Yes')",
        "no": "bool_or(rain_tomorrow <=> 'No')",
    }
    per_name_df = readings_df.groupBy(*key_cols, "raw_name").agg(
        *named({"readings": "count(*)", **target_exprs})
    )
    agg_exprs = {
        "row_count": "sum(readings)",
        "raw_name_count": "count(*)",
        "target_conflict": "max(yes) AND max(no)",
    }
    collisions_df = (
        per_name_df.groupBy(*key_cols).agg(*named(agg_exprs)).filter("row_count > 1")
    )
    distinct_counts_df = (
        readings_df.select(*key_cols, *OBSERVED_COLUMNS)
        .distinct()
        .groupBy(*key_cols)
        .count()
    )
    return collisions_df.join(distinct_counts_df, key_cols).selectExpr(
        *key_cols,
        "row_count",
        "raw_name_count",
        "count AS distinct_readings",
        "target_conflict",
    )
