"""Assignment of stations to regions using a point-in-polygon spatial join."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from isohyet.functions.sqltext import named
from isohyet.operators.columns import rows_missing
from isohyet.operators.lookups import assert_unique_key_sql
from isohyet.operators.ordering import with_row_number
from isohyet.operators.polygons import GEOGRAPHIC_CRS_CODES, WEB_MERCATOR, to_wgs84
from isohyet.operators.screening import accepted
from isohyet.operators.spatial import with_point_columns, find_containing_polygons
from isohyet.sources.outputs import Table
from isohyet.sources.shapefiles import (
    decode_layers,
    read_layer_files,
    select_unreadable_layers,
)
from isohyet.sources.tables import read_table
from isohyet.workspace import materialize

logger = logging.getLogger(__name__)


def match_stations_to_polygons(
    stations: DataFrame,
    layer: DataFrame,
    attributes: Sequence[str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Return ``(station, *attributes)`` for every polygon in the layer that strictly contains a station.

    Polygons with an unsupported CRS match no stations, or fail the job if ``strict``.
    """
    polygons = to_wgs84(layer, strict=strict).select(*attributes, "rings")
    return find_containing_polygons(with_point_columns(stations), polygons, "station")


def assign_station_regions(
    stations: DataFrame, region_layer: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return one row per station with its ``region`` and details of how it was assigned.

    Overrides take precedence. Otherwise the region is the label of the lowest-id polygon containing
    the station, so that overlapping polygons cannot duplicate a station's readings. A duplicate
    name in ``stations`` or ``overrides`` fails the job.
    """
    matches = match_stations_to_polygons(
        stations, region_layer, ["polygon_id", "region_label"], strict=True
    )
    # All three sources are keyed by station, so one aggregation replaces two joins and two uniqueness checks.
    combined = stations.unionByName(matches, allowMissingColumns=True).unionByName(
        overrides.withColumnRenamed("region_label", "by_hand"), allowMissingColumns=True
    )
    aggregates = {
        "latitude": "max(latitude)",
        "longitude": "max(longitude)",
        "match_count": "count(polygon_id)",
        "polygon_id": "min(polygon_id)",
        "polygon_region": "min_by(region_label, polygon_id)",
        "override_region": "max(by_hand)",
        "region": "coalesce(max(by_hand), min_by(region_label, polygon_id))",
        "assigned_by": "if(count(by_hand) > 0, 'override', if(count(polygon_id) > 0, 'polygon', 'none'))",
    }
    is_station = assert_unique_key_sql(
        "count(latitude) = 1", "station", "greatest(count(latitude), count(by_hand))"
    )
    station_regions = combined.groupBy("station").agg(
        *named({**aggregates, "is_station": is_station})
    )
    return station_regions.filter("is_station").drop("is_station")


def assign_regions_from_shapefiles(
    stations: DataFrame, files: DataFrame, overrides: DataFrame, folder: str
) -> DataFrame:
    """Assign regions from raw shapefiles, using the first matching polygon by layer and record, and write the result.

    Layers that are unreadable or have no supported CRS are written to ``unusable_layers``.
    """
    decoded = materialize(decode_layers(files))
    has_supported_crs = (
        col("crs").isin(*GEOGRAPHIC_CRS_CODES, WEB_MERCATOR).eqNullSafe(True)
    )
    unsupported_layers = (
        accepted(decoded)
        .filter(~has_supported_crs)
        .selectExpr("layer", "'no_usable_crs'")
        .distinct()
    )
    Table(stations.sparkSession, f"{folder}/unusable_layers").write(
        select_unreadable_layers(decoded).union(unsupported_layers)
    )

    polygon_exprs = {
        "polygon_id": "struct(layer, record_no, crs AS source_crs)",
        "region_label": "polygon_label",
    }
    region_layer = (
        accepted(decoded)
        .filter(has_supported_crs)
        .select(*named(polygon_exprs), "crs", "rings")
    )
    station_regions = assign_station_regions(stations, region_layer, overrides)
    return write_station_regions(
        station_regions.select("station", "polygon_id.*", "region", "assigned_by"),
        folder,
    )


def write_station_regions(station_regions: DataFrame, folder: str) -> DataFrame:
    """Write and return the ``station_regions`` table, reporting unassigned stations in ``stations_without_region``."""
    written = Table(station_regions.sparkSession, f"{folder}/station_regions").write(
        station_regions
    )
    report_table = Table(
        station_regions.sparkSession, f"{folder}/stations_without_region"
    )
    if unassigned_count := report_table.write(rows_missing(written, "region")).count():
        logger.warning(
            "%d stations have no region; they are listed in %s.",
            unassigned_count,
            report_table.path,
        )
    return written


def read_stations_with_region(
    spark: SparkSession, data_dir: str, region_layer: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`assign_station_regions` to the tables in ``data_dir``, optionally with a custom region layer."""
    if region_layer is None:
        region_layer = read_table(spark, data_dir, "region_polygons")
    stations, overrides = (
        read_table(spark, data_dir, name) for name in ("stations", "region_overrides")
    )
    return assign_station_regions(stations, region_layer, overrides)


def read_region_layer(
    spark: SparkSession, folder: str, assumed_crs: str | None = None
) -> DataFrame:
    """Read a region layer from a folder of shapefiles whose ``label`` attribute holds the region name.

    ``assumed_crs`` is the fallback when a projection file is missing or its CRS is unrecognized. An
    unreadable layer raises ``ValueError``, since its stations would otherwise silently lose their region.
    """
    decoded = materialize(decode_layers(read_layer_files(spark, folder)))
    first_error = select_unreadable_layers(decoded).first()
    if first_error:
        raise ValueError(
            f"Cannot read region layer {first_error.layer}: {first_error.reason}"
        )
    records = with_row_number(accepted(decoded), ["layer", "record_no"], "polygon_id")
    crs = coalesce("crs", lit(assumed_crs))
    return records.select(
        "polygon_id",
        col("polygon_label").alias("region_label"),
        crs.alias("crs"),
        "rings",
    )
