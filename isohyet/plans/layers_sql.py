"""DuckDB reference queries for the jobs in ``layers``, excluding shapefile decoding."""

from isohyet.plans.common_sql import polygon_edges_sql, stations_within_sql

REPROJECTED_CATCHMENTS = """
    SELECT polygon_id, source_crs, status, if(status = 'unsupported', NULL, 'EPSG:4326') AS crs,
           CASE status
               WHEN 'unchanged' THEN rings
               WHEN 'converted' THEN list_transform(rings, lambda ring: list_transform(ring,
                   lambda v: {'x': degrees(v.x / 6378137), 'y': degrees(atan(sinh(v.y / 6378137)))}))
           END AS rings
    FROM (SELECT polygon_id, crs AS source_crs, rings,
                 CASE WHEN crs IN ('EPSG:4326', 'EPSG:4283') THEN 'unchanged'
                      WHEN crs = 'EPSG:3857' THEN 'converted' ELSE 'unsupported' END AS status
          FROM catchment_polygons)
"""

BOUNDARY_EDGES = f"""
    SELECT layer, polygon_id, ring_no, edge_no, crs, x1, y1, x2, y2
    FROM (SELECT 'region' AS layer, * FROM ({polygon_edges_sql("region_polygons")})
          UNION ALL SELECT 'catchment', * FROM ({polygon_edges_sql("catchment_polygons")}))
"""

STATIONS_IN_REGIONS = f"""
    SELECT station, polygon_id, region_label
    FROM stations
    LEFT JOIN ({stations_within_sql("region_polygons")}) USING (station)
    LEFT JOIN region_polygons USING (polygon_id)
"""

STATIONS_IN_CATCHMENTS = f"""
    SELECT station, polygon_id, catchment_label
    FROM stations
    LEFT JOIN ({stations_within_sql(f"({REPROJECTED_CATCHMENTS})")}) USING (station)
    LEFT JOIN catchment_polygons USING (polygon_id)
"""
