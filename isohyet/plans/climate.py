"""Weather aggregations by region, season and catchment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.sqltext import named
from isohyet.operators.distributions import Distributions
from isohyet.operators.lookups import Lookup
from isohyet.schema import MEASUREMENTS
from isohyet.sources.tables import read_observations, read_table
from isohyet.weather.directory import StationLookup, apply_aliases
from isohyet.weather.readings import (
    IS_LABELLED,
    RAIN_COUNT_AGGREGATES,
    enrich,
    aggregate_seasonal_totals,
)
from isohyet.weather.regions import match_stations_to_polygons
from isohyet.workspace import run_concurrently, materialize


def rain_rate_by_region_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate by region and season."""
    totals_df = aggregate_seasonal_totals(
        read_observations(spark, data_dir),
        StationLookup.read_with_regions(spark, data_dir),
    )
    agg_exprs = {
        "row_count": "sum(readings)",
        "station_count": "count(DISTINCT station)",
        "rain_count": "sum(rainy)",
        "rain_rate": "sum(rainy) / sum(readings)",
    }
    return totals_df.groupBy("region", "season").agg(*named(agg_exprs))


def rain_rate_by_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall and the next-day rain rate for each catchment, from the stations inside it.

    A station contributes to every catchment that contains it. Readings are aggregated per station before the join.
    """
    total_exprs = {
        **RAIN_COUNT_AGGREGATES,
        "rainfall_sum": "sum(rainfall)",
        "rainfall_count": "count(rainfall)",
    }
    per_raw_name_df = (
        read_observations(spark, data_dir)
        .filter(IS_LABELLED)
        .groupBy("station")
        .agg(*named(total_exprs))
    )
    aliased_df = apply_aliases(
        per_raw_name_df, read_table(spark, data_dir, "station_aliases")
    )
    per_station_df = aliased_df.groupBy("station").agg(
        *named({name: f"sum({name})" for name in total_exprs})
    )

    stations_df, catchments_df = (
        read_table(spark, data_dir, name) for name in ("stations", "catchment_polygons")
    )
    totals_lookup, station_catchments_df = run_concurrently(
        spark,
        lambda: Lookup(per_station_df, ["station"]),
        lambda: materialize(
            match_stations_to_polygons(stations_df, catchments_df, ["polygon_id"])
        ),
    )

    count_exprs = {
        "row_count": "sum(readings)",
        "station_count": "count(*)",
        "rain_count": "sum(rainy)",
    }
    ratio_exprs = {
        "rain_rate": "sum(rainy) / sum(readings)",
        "mean_rainfall": "try_divide(sum(rainfall_sum), sum(rainfall_count))",
    }
    joined_df = totals_lookup.attach(station_catchments_df, "polygon_id", how="inner")
    per_catchment_df = joined_df.groupBy("polygon_id").agg(
        *named({**count_exprs, **ratio_exprs})
    )
    labels_df = catchments_df.select("polygon_id", "catchment_label")
    return labels_df.join(per_catchment_df, "polygon_id", "left").fillna(
        0, list(count_exprs)
    )


def describe_by_region_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's null count, mean, spread and exact quartiles by region and season."""
    readings_df = enrich(
        read_observations(spark, data_dir),
        StationLookup.read_with_regions(spark, data_dir),
    )
    return (
        Distributions(readings_df, MEASUREMENTS, by=["region", "season"])
        .summary()
        .drop("distinct_values")
    )
