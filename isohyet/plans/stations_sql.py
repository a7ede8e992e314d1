"""DuckDB reference queries for the jobs in ``stations``."""

from isohyet.plans.common_sql import GEOCODED, render_per_column, union_per_column
from isohyet.schema import OBSERVED_COLUMNS

LOOKUP_TABLE = """
    SELECT n.raw_name, coalesce(a.station, n.raw_name) AS station, s.latitude, s.longitude,
           CASE WHEN s.station IS NULL THEN 'unresolved' WHEN s.station = n.raw_name THEN 'direct'
                ELSE 'alias' END AS status
    FROM (SELECT raw_name FROM station_aliases UNION SELECT station FROM stations) n
    LEFT JOIN station_aliases a ON a.raw_name = n.raw_name
    LEFT JOIN stations s ON s.station = coalesce(a.station, n.raw_name)
"""

GEOCODED_READINGS = (
    f"SELECT obs_id, raw_station, station, latitude, longitude FROM ({GEOCODED})"
)

UNKNOWN_NAMES = f"""
    SELECT raw_station, station AS looked_up_as, count(*) AS row_count,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM ({GEOCODED}) WHERE latitude IS NULL GROUP BY ALL
"""

NAMES_BY_FIRST_APPEARANCE = """
    SELECT station, min(obs_id) AS first_obs_id, row_number() OVER (ORDER BY min(obs_id)) AS first_seen_rank,
           count(*) AS row_count
    FROM observations GROUP BY station
"""

NAME_COUNTS = f"""
    SELECT 'raw' AS stage, count(DISTINCT [raw_station]) AS distinct_count, count(*) AS row_count FROM ({GEOCODED})
    UNION ALL SELECT 'aliased', count(DISTINCT [station]), count(*) FROM ({GEOCODED})
"""

CATEGORY_CODES = """
    SELECT obs_id, station,
           if(station IS NULL, -1, dense_rank() OVER (ORDER BY station NULLS LAST) - 1)::INT AS station_code
    FROM observations
"""

OBSERVED_POINTS = f"""
    SELECT DISTINCT station, longitude AS x, latitude AS y, 'EPSG:4326' AS crs,
           abs(longitude) <= 180 AND abs(latitude) <= 90 AS in_range
    FROM ({GEOCODED}) WHERE latitude IS NOT NULL AND rain_tomorrow IS NOT NULL
"""

MISSINGNESS = f"""
    WITH readings AS ({GEOCODED})
    SELECT station, column_name, count(*) AS row_count, count(*) FILTER (gap) AS null_count,
           100e0 * null_count / row_count AS null_percent
    FROM ({union_per_column(OBSERVED_COLUMNS, "SELECT station, '{c}' AS column_name, {c} IS NULL AS gap FROM readings")})
    GROUP BY station, column_name
"""

STATION_DAY_DUPLICATES = f"""
    SELECT station, obs_date, count(*) AS row_count, count(DISTINCT raw_station) AS raw_name_count,
           count(DISTINCT row({render_per_column(OBSERVED_COLUMNS, "{c}")})) AS distinct_readings,
           count(DISTINCT rain_tomorrow) FILTER (rain_tomorrow IN ('Yes', 'No')) = 2 AS target_conflict
    FROM ({GEOCODED}) WHERE station IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY station, obs_date HAVING count(*) > 1
"""
