"""DuckDB reference queries for the jobs in ``climate``."""

from isohyet.plans.common_sql import (
    ENRICHED,
    GEOCODED,
    READINGS_WITH_REGION,
    SUMMARY_AGGREGATES,
    union_per_column,
)
from isohyet.plans.layers_sql import STATIONS_IN_CATCHMENTS
from isohyet.schema import MEASUREMENTS

_RAIN_RATE_AGGREGATES = """
    count(obs_id) AS row_count, count(DISTINCT station) AS station_count,
    count(*) FILTER (rain_tomorrow = 'Yes') AS rain_count, rain_count / nullif(row_count, 0) AS rain_rate
"""

RAIN_RATES_BY_REGION_SEASON = f"SELECT region, season, {_RAIN_RATE_AGGREGATES} FROM ({ENRICHED}) GROUP BY region, season"

RAIN_RATES_BY_CATCHMENT = f"""
    SELECT polygon_id, catchment_label, {_RAIN_RATE_AGGREGATES}, avg(rainfall) AS mean_rainfall
    FROM catchment_polygons
    LEFT JOIN (SELECT * EXCLUDE (catchment_label) FROM ({STATIONS_IN_CATCHMENTS}) JOIN ({GEOCODED}) USING (station)
               WHERE rain_tomorrow IN ('Yes', 'No')) USING (polygon_id)
    GROUP BY polygon_id, catchment_label
"""

STATISTICS_BY_REGION_SEASON = f"""
    WITH readings AS ({READINGS_WITH_REGION})
    SELECT region, season, column_name, count(*) - count(v) AS null_count, count(v) AS value_count, {SUMMARY_AGGREGATES}
    FROM ({union_per_column(MEASUREMENTS, "SELECT region, season, '{c}' AS column_name, {c} AS v FROM readings")})
    GROUP BY region, season, column_name
"""
