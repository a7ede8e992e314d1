"""Jobs that load polygon layers and spatially join stations to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from isohyet.operators.polygons import explode_edges, to_wgs84, with_bounds
from isohyet.operators.screening import OUTCOME, accepted
from isohyet.operators.spatial import with_point_columns, left_join_within
from isohyet.sources.outputs import Table
from isohyet.sources.shapefiles import (
    decode_layers,
    read_layer_files,
    select_unreadable_layers,
)
from isohyet.sources.tables import read_table
from isohyet.weather.regions import match_stations_to_polygons
from isohyet.workspace import resolve_job_folder, materialize


def ingest_polygon_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Load shapefile layers into a single polygon table with labels, CRS and bounding boxes.

    Layers are read from ``layer_dir`` if given, otherwise from the ``layer_files`` table.
    Unreadable layers are written to the table's quarantine partition with the failure reason.
    """
    table = Table(spark, f"{resolve_job_folder(spark, 'layers', output_dir)}/polygons")
    return accepted(
        table.write(
            with_bounds(_load_decoded_layers(spark, data_dir, layer_dir)),
            partition_by=[OUTCOME],
        )
    )


def unreadable_polygon_layers(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """List the shapefile layers that fail to load, with the reason, so they can be requested again."""
    return select_unreadable_layers(_load_decoded_layers(spark, data_dir, layer_dir))


def align_polygon_crs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reproject catchments to the station CRS (WGS 84). With ``strict``, fail on an unsupported CRS."""
    reprojected_df = to_wgs84(
        read_table(spark, data_dir, "catchment_polygons"), strict=strict
    )
    return reprojected_df.select("polygon_id", "source_crs", "status", "crs", "rings")


def polygon_boundary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode region and catchment boundaries into one row per edge, for plotting borders."""
    regions_df, catchments_df = (
        read_table(spark, data_dir, f"{layer}_polygons").selectExpr(
            f"'{layer}' AS layer", "polygon_id", "crs", "rings"
        )
        for layer in ("region", "catchment")
    )
    edges_df = explode_edges(regions_df.union(catchments_df))
    return edges_df.select(
        "layer", "polygon_id", "ring_no", "edge_no", "crs", "x1", "y1", "x2", "y2"
    )


def spatial_join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station to every region polygon that contains it, keeping unmatched stations."""
    return _join_stations(
        spark, data_dir, read_table(spark, data_dir, "region_polygons"), "region_label"
    )


def spatial_join_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject catchments to WGS 84 and join each station to every catchment that contains it."""
    catchments_df = to_wgs84(read_table(spark, data_dir, "catchment_polygons"))
    return _join_stations(spark, data_dir, catchments_df, "catchment_label")


def stations_in_layer_files(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Count the stations inside each polygon, reading directly from raw shapefile layers."""
    key_cols = ["layer", "record_no"]
    polygons_df = materialize(
        accepted(_load_decoded_layers(spark, data_dir, layer_dir))
    )
    matches_df = match_stations_to_polygons(
        read_table(spark, data_dir, "stations"), polygons_df, key_cols
    )
    counts_df = matches_df.groupBy(*key_cols).agg(count("*").alias("station_count"))
    return (
        polygons_df.select(*key_cols, "polygon_label")
        .join(counts_df, key_cols, "left")
        .fillna({"station_count": 0})
    )


def _load_decoded_layers(
    spark: SparkSession, data_dir: str, layer_dir: str | None
) -> DataFrame:
    files_df = (
        read_layer_files(spark, layer_dir)
        if layer_dir
        else read_table(spark, data_dir, "layer_files")
    )
    return decode_layers(files_df)


def _join_stations(
    spark: SparkSession, data_dir: str, polygons_df: DataFrame, label_col: str
) -> DataFrame:
    points_df = with_point_columns(read_table(spark, data_dir, "stations"))
    return left_join_within(
        points_df, polygons_df.select("polygon_id", label_col, "rings"), "station"
    )
