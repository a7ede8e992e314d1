"""Jobs that assign stations to regions, audit the assignments and build map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from isohyet.functions.sqltext import named
from isohyet.operators.columns import rows_with
from isohyet.operators.encoding import with_category_codes
from isohyet.operators.ordering import with_row_number
from isohyet.operators.spatial import with_point_columns
from isohyet.sources.shapefiles import read_layer_files
from isohyet.sources.tables import read_observations, read_table
from isohyet.weather.directory import apply_aliases
from isohyet.weather.regions import (
    assign_regions_from_shapefiles,
    read_stations_with_region,
    write_station_regions,
)
from isohyet.workspace import resolve_job_folder, materialize

# Bounding box of the station map, in degrees.
MAP_LONGITUDE_RANGE = (110, 175)
MAP_LATITUDE_RANGE = (-45, -5)


def assign_station_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each station one region from the polygon layer, with manual overrides taking precedence.

    Writes the ``station_regions`` table and lists unassigned stations in
    ``stations_without_region``. Fails if the layer uses an unsupported CRS.
    """
    job_dir = resolve_job_folder(spark, "regions", output_dir)
    assigned_df = read_stations_with_region(spark, data_dir).drop(
        "match_count", "polygon_region", "override_region"
    )
    return write_station_regions(assigned_df, job_dir)


def place_stations_from_shapefiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Assign station regions directly from raw shapefiles, using the CRS in each layer's projection file.

    Layers are read from ``layer_dir`` if given, otherwise from the ``layer_files`` table.
    """
    files_df = (
        read_layer_files(spark, layer_dir)
        if layer_dir
        else read_table(spark, data_dir, "layer_files")
    )
    stations_df, overrides_df = (
        read_table(spark, data_dir, name) for name in ("stations", "region_overrides")
    )
    return assign_regions_from_shapefiles(
        stations_df,
        files_df,
        overrides_df,
        resolve_job_folder(spark, "regions", output_dir),
    )


def region_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations whose region needs manual review: unmatched, in overlapping polygons, or overridden."""
    finding_expr = """
        CASE WHEN override_region IS NULL AND polygon_region IS NULL THEN 'no_region'
             WHEN override_region IS NULL THEN if(match_count > 1, 'overlap', NULL)
             WHEN polygon_region IS NULL THEN 'override_fills'
             WHEN override_region = polygon_region THEN 'override_repeats'
             ELSE 'override_changes' END
    """
    audit_df = read_stations_with_region(spark, data_dir).selectExpr(
        "station",
        f"{finding_expr} AS finding",
        "match_count",
        "polygon_region",
        "override_region",
    )
    return rows_with(audit_df, "finding")


def region_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station points within the map bounds, each with a region code for colouring.

    Codes are assigned before filtering to the bounds so that they match :func:`region_legend`.
    """
    points_df = materialize(
        with_point_columns(read_stations_with_region(spark, data_dir)).select(
            "station", "x", "y", "region"
        )
    )
    encoded_df = with_category_codes(points_df, "region", "region_code", "station")
    in_bounds = col("x").between(*MAP_LONGITUDE_RANGE) & col("y").between(
        *MAP_LATITUDE_RANGE
    )
    return encoded_df.filter(in_bounds).select(
        "station", "x", "y", "region", "region_code"
    )


def region_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assigned regions, numbered in sorted order, with their station and reading counts."""
    per_name_df = read_observations(spark, data_dir).groupBy("station").count()
    aliased_df = apply_aliases(
        per_name_df, read_table(spark, data_dir, "station_aliases")
    )
    per_station_df = aliased_df.groupBy("station").agg(F.sum("count").alias("readings"))
    per_region_df = (
        rows_with(read_stations_with_region(spark, data_dir), "region")
        .join(per_station_df, "station", "left")
        .groupBy("region")
        .agg(
            *named(
                {"station_count": "count(*)", "row_count": "coalesce(sum(readings), 0)"}
            )
        )
    )
    legend_df = with_row_number(per_region_df, ["region"], "region_code", start=0)
    return legend_df.selectExpr(
        "region", "int(region_code) AS region_code", "station_count", "row_count"
    )
