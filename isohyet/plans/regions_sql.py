"""DuckDB reference queries for the jobs in ``regions``."""

from isohyet.plans.common_sql import READINGS_WITH_REGION, STATIONS_WITH_REGION

STATION_REGIONS = f"""
    SELECT station, latitude, longitude, polygon_id, region,
           CASE WHEN override_region IS NOT NULL THEN 'override' WHEN polygon_id IS NOT NULL THEN 'polygon'
                ELSE 'none' END AS assigned_by
    FROM ({STATIONS_WITH_REGION})
"""

ASSIGNMENT_FINDINGS = f"""
    SELECT station,
           CASE WHEN override_region IS NOT NULL THEN
                    CASE WHEN polygon_region IS NULL THEN 'override_fills'
                         WHEN polygon_region = override_region THEN 'override_repeats' ELSE 'override_changes' END
                WHEN polygon_region IS NULL THEN 'no_region'
                WHEN match_count > 1 THEN 'overlap' END AS finding,
           match_count, polygon_region, override_region
    FROM ({STATIONS_WITH_REGION}) WHERE finding IS NOT NULL
"""

MAP_POINTS = f"""
    SELECT station, longitude AS x, latitude AS y, region,
           if(region IS NULL, -1, dense_rank() OVER (ORDER BY region NULLS LAST) - 1)::INT AS region_code
    FROM ({STATIONS_WITH_REGION}) QUALIFY x BETWEEN 110 AND 175 AND y BETWEEN -45 AND -5
"""

LEGEND = f"""
    SELECT region, (row_number() OVER (ORDER BY region) - 1)::INT AS region_code, station_count,
           coalesce(readings, 0) AS row_count
    FROM (SELECT region, count(*) AS station_count FROM ({STATIONS_WITH_REGION}) WHERE region IS NOT NULL GROUP BY region)
    LEFT JOIN (SELECT region, count(*) AS readings FROM ({READINGS_WITH_REGION}) GROUP BY region) USING (region)
"""
