"""DuckDB reference queries for the jobs in ``enrichment``."""

from isohyet.plans.common_sql import (
    ENRICHED,
    GEOCODED,
    READINGS_WITH_REGION,
    SEASON_EXPR,
    SPLIT_EXPR,
    union_per_column,
)
from isohyet.schema import READING_COLUMNS

ENRICHED_READINGS = ENRICHED

_NULL_COUNT_TEMPLATE = (
    "SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM enriched"
)

COLUMNS_WITH_NULLS = f"""
    WITH enriched AS ({ENRICHED})
    SELECT * FROM ({union_per_column(["obs_id", *READING_COLUMNS, "latitude", "longitude", "region", "season"], _NULL_COUNT_TEMPLATE)})
    WHERE null_count > 0
"""

MONTHS_AND_SEASONS = f"SELECT obs_id, month(obs_date)::INT AS month_no, {SEASON_EXPR} AS season FROM observations"

REGION_DATE_POSITIONS = f"""
    SELECT obs_id, region, obs_date,
           row_number() OVER (ORDER BY region NULLS LAST, obs_date NULLS LAST, obs_id) AS row_position
    FROM ({READINGS_WITH_REGION})
"""

FUNNEL = f"""
    SELECT outcome, count(obs_id) AS row_count, count(*) FILTER (rain_tomorrow = 'Yes') AS rain_count
    FROM (SELECT unnest(['no_target', 'invalid_target', 'unknown_station', 'test', 'train']) AS outcome)
    LEFT JOIN (SELECT obs_id, rain_tomorrow,
                      CASE WHEN rain_tomorrow IS NULL THEN 'no_target'
                           WHEN rain_tomorrow NOT IN ('Yes', 'No') THEN 'invalid_target'
                           WHEN latitude IS NULL THEN 'unknown_station' ELSE {SPLIT_EXPR} END AS outcome
               FROM ({GEOCODED})) USING (outcome)
    GROUP BY outcome
"""
