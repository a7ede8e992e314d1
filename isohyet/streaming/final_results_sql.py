"""DuckDB queries for the expected output of each streaming job once all input has been processed."""

from isohyet.plans.common_sql import (
    HAS_REGION_DAY,
    READINGS_WITH_REGION,
    READINGS,
    render_per_column,
    modes,
    union_per_column,
)
from isohyet.plans.deliveries_sql import ACCEPTED_LINES, REJECTED_LINES
from isohyet.plans.forecasts_sql import SCORED_PAIRS
from isohyet.schema import MEAN_IMPUTED_COLUMNS, MEASUREMENTS, MODE_IMPUTED_COLUMNS

DELIVERY_RECEIPTS = f"""
    SELECT file_name, count(*) - count(reason) AS accepted_count, count(reason) AS quarantined_count,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM (({ACCEPTED_LINES}) UNION ALL BY NAME ({REJECTED_LINES})) GROUP BY file_name
"""

ENRICHED_READINGS = f"""
    SELECT obs_id, obs_date, station, latitude, longitude, region, season, rain_today
    FROM ({READINGS_WITH_REGION}) WHERE latitude IS NOT NULL
"""

REGION_DAY_STATISTICS = f"""
    WITH readings AS (SELECT * FROM ({READINGS_WITH_REGION}) WHERE {HAS_REGION_DAY})
    SELECT region, obs_date, row_count, {render_per_column(MEAN_IMPUTED_COLUMNS, "{c}_mean")}, {render_per_column(MODE_IMPUTED_COLUMNS, "{c} AS {c}_mode")}
    FROM (SELECT region, obs_date, {render_per_column(MEAN_IMPUTED_COLUMNS, "avg({c}) AS {c}_mean")} FROM readings GROUP BY ALL)
    JOIN ({modes("readings", "region, obs_date")}) USING (region, obs_date)
"""

MONTHLY_PROFILE = f"""
    WITH readings AS (SELECT *, date_trunc('month', obs_date)::DATE AS month_start FROM ({READINGS}))
    SELECT month_start, column_name, count(*) AS row_count, count(*) - count(v) AS null_count, avg(v) AS mean_value,
           stddev_samp(v) AS std_value, min(v) AS min_value, max(v) AS max_value
    FROM ({union_per_column(MEASUREMENTS, "SELECT month_start, '{c}' AS column_name, {c} AS v FROM readings")}) GROUP BY ALL
"""

MONTHLY_CONFUSION = f"""
    SELECT forecaster, date_trunc('month', obs_date)::DATE AS month_start, actual, forecast, count(*) AS pair_count
    FROM ({SCORED_PAIRS}) GROUP BY ALL
"""
