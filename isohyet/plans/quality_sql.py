"""DuckDB reference queries for the jobs in ``quality``."""

from isohyet.plans.common_sql import GEOCODED, READINGS, union_per_column
from isohyet.plans.stations_sql import UNKNOWN_NAMES
from isohyet.schema import CLOUD_COVER_COLUMNS, DIRECTIONS

_VIOLATION_RULES = {
    "{c} NOT BETWEEN -90 AND 57": ["min_temp", "max_temp", "temp_9am", "temp_3pm"],
    "{c} NOT BETWEEN 0 AND 410": [
        "wind_gust_speed",
        "wind_speed_9am",
        "wind_speed_3pm",
    ],
    "{c} NOT BETWEEN 870 AND 1090": ["pressure_9am", "pressure_3pm"],
    "{c} NOT BETWEEN 0 AND 1900": ["rainfall"],
    "{c} NOT BETWEEN 0 AND 200": ["evaporation"],
    "{c} NOT BETWEEN 0 AND 24": ["sunshine"],
    "{c} NOT BETWEEN 0 AND 100": ["humidity_9am", "humidity_3pm"],
    "{c} NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8)": CLOUD_COVER_COLUMNS,
    "{c} NOT IN string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')": DIRECTIONS,
    "{c} NOT IN ('Yes', 'No')": ["rain_today", "rain_tomorrow"],
}
_VIOLATIONS = " UNION ALL ".join(
    union_per_column(
        columns,
        "SELECT obs_id, '{c}' AS column_name, {c}::VARCHAR AS value FROM readings WHERE "
        + predicate,
    )
    for predicate, columns in _VIOLATION_RULES.items()
)

INVALID_VALUES = f"""
    WITH readings AS ({READINGS})
    SELECT column_name, value, count(*) AS row_count, min(obs_id) AS first_obs_id FROM ({_VIOLATIONS}) GROUP BY ALL
"""

_DAILY_LABELS_TEMPLATE = """
    SELECT station, obs_date, if(min({0}) = max({0}), min({0}), NULL) AS answer
    FROM named WHERE {0} IN ('Yes', 'No') GROUP BY station, obs_date
"""

TARGET_CONFLICTS = f"""
    WITH named AS ({GEOCODED}),
    pairs AS (
        SELECT a.station, a.obs_date, a.answer != b.answer AS differs
        FROM ({_DAILY_LABELS_TEMPLATE.format("rain_tomorrow")}) a
        JOIN ({_DAILY_LABELS_TEMPLATE.format("rain_today")}) b ON b.station = a.station AND b.obs_date = a.obs_date + 1
    )
    SELECT station, count(differs) AS days_compared, count(obs_date) FILTER (differs IS NULL) AS days_ambiguous,
           count(*) FILTER (differs) AS days_in_conflict, days_in_conflict / nullif(days_compared, 0) AS conflict_rate
    FROM (SELECT DISTINCT station FROM named WHERE station IS NOT NULL) LEFT JOIN pairs USING (station)
    GROUP BY station
"""

_NORMALIZED_NAME_TEMPLATE = (
    r"regexp_replace(lower(strip_accents({})), 'airport\s*$|[^\pL\pN]', '', 'g')"
)

ALIAS_SUGGESTIONS = f"""
    SELECT raw_station, min(station) AS suggested_station, row_count
    FROM ({UNKNOWN_NAMES}) JOIN stations ON nullif({_NORMALIZED_NAME_TEMPLATE.format("raw_station")}, '') = {_NORMALIZED_NAME_TEMPLATE.format("station")}
    GROUP BY raw_station, row_count HAVING count(*) = 1
"""
