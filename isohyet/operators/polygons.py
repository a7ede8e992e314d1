"""Reprojection, bounding boxes and edge extraction for polygon layers.

A layer is a table with a ``crs`` code and ``rings``, an array of closed rings of ``(x, y)``
vertices. Holes and islands are stored as additional rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import quoted, with_sql_columns

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"

WGS84 = "EPSG:4326"
GDA94 = "EPSG:4283"
WEB_MERCATOR = "EPSG:3857"

# GDA94 is within about two metres of WGS84, so its coordinates are used without conversion.
GEOGRAPHIC_CRS_CODES = (WGS84, GDA94)
MERCATOR_RADIUS_METRES = 6378137


def to_wgs84(layer_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Reproject a layer to WGS84 longitude and latitude, adding ``source_crs`` and ``status``.

    The status is ``unchanged``, ``converted`` or ``unsupported``. A polygon with an unsupported or
    missing CRS is kept with null ``crs`` and ``rings``, or fails the job if ``strict`` is set.
    """
    radius = f"{MERCATOR_RADIUS_METRES}D"
    vertex_expr = f"struct(degrees(v.x / {radius}) AS x, degrees(atan(sinh(v.y / {radius}))) AS y)"
    reprojected_rings = f"transform(rings, ring -> transform(ring, v -> {vertex_expr}))"
    error_expr = (
        "raise_error('Unsupported coordinate system: ' || coalesce(crs, 'none given'))"
    )

    def crs_case_sql(
        geographic_expr: str, mercator_expr: str, unsupported_expr: str
    ) -> str:
        return f"""
            CASE WHEN crs IN {GEOGRAPHIC_CRS_CODES} THEN {geographic_expr}
                 WHEN crs = '{WEB_MERCATOR}' THEN {mercator_expr}
                 ELSE {error_expr if strict else unsupported_expr} END
        """

    column_exprs = {
        "source_crs": "crs",
        "status": crs_case_sql("'unchanged'", "'converted'", "'unsupported'"),
        "crs": crs_case_sql(f"'{WGS84}'", f"'{WGS84}'", "NULL"),
        "rings": crs_case_sql("rings", reprojected_rings, "NULL"),
    }
    return with_sql_columns(layer_df, column_exprs)


def with_bounds(layer_df: DataFrame) -> DataFrame:
    """Add each polygon's bounding box as ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return with_sql_columns(
        layer_df,
        {
            f"{bound}_{axis}": f"array_{bound}(flatten(rings).{axis})"
            for bound in ("min", "max")
            for axis in "xy"
        },
    )


def explode_edges(layer_df: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive vertices, replacing ``rings`` with ``ring_no, edge_no, x1, y1, x2, y2``."""
    attribute_cols = [quoted(name) for name in layer_df.columns if name != "rings"]
    rings_df = layer_df.selectExpr(
        *attribute_cols, "posexplode(rings) AS (ring_no, ring)"
    )
    endpoints_df = rings_df.selectExpr(
        *attribute_cols, "ring_no", "ring AS tail", "slice(ring, 2, size(ring)) AS head"
    )
    edges_df = endpoints_df.selectExpr(
        *attribute_cols,
        "ring_no",
        "posexplode(arrays_zip(tail, head)) AS (edge_no, edge)",
    )
    return edges_df.filter("edge.head IS NOT NULL").selectExpr(
        *attribute_cols,
        "ring_no",
        "edge_no",
        "edge.tail.x AS x1",
        "edge.tail.y AS y1",
        "edge.head.x AS x2",
        "edge.head.y AS y2",
    )
