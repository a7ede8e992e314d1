"""DuckDB reference queries for the exact (non-approximate) jobs in ``profiling``."""

from isohyet.plans.common_sql import (
    READINGS,
    SUMMARY_AGGREGATES,
    TRAIN_READINGS,
    union_per_column,
)
from isohyet.schema import FIELDS, READING_COLUMNS

COLUMN_PROFILE = f"WITH readings AS ({READINGS}) " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{data_type}' AS data_type, count(*) AS row_count,
           count(c) AS non_null_count, count(*) - count(c) AS null_count,
           100e0 * null_count / nullif(row_count, 0) AS null_percent, count(DISTINCT [c]) AS distinct_count,
           {SUMMARY_AGGREGATES}
    FROM (SELECT {name} AS c, {name if data_type == "double" else "NULL::DOUBLE"} AS v FROM readings)
    """ for position, (name, _, data_type) in enumerate(FIELDS))

FIRST_ROWS = f"""
    SELECT (row_number() OVER (ORDER BY obs_id))::INT AS row_position, * FROM ({READINGS}) ORDER BY obs_id LIMIT 5
"""

READINGS_WITHOUT_GUST_DIRECTION = (
    f"SELECT * FROM ({READINGS}) WHERE wind_gust_dir IS NULL"
)

DUPLICATE_COUNTS = f"""
    SELECT (SELECT count(*) FROM observations) AS row_count, count(*) AS distinct_rows,
           (SELECT count(*) FROM observations) - count(*) AS duplicate_rows
    FROM (SELECT DISTINCT * EXCLUDE (obs_id) FROM ({READINGS}))
"""

TARGET_FREQUENCIES = """
    SELECT rain_tomorrow, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
           (row_number() OVER (ORDER BY count(*) DESC, rain_tomorrow))::INT AS frequency_rank
    FROM observations WHERE rain_tomorrow IS NOT NULL GROUP BY rain_tomorrow
"""

TRAIN_NULL_FRACTIONS = f"WITH train AS ({TRAIN_READINGS}) " + union_per_column(
    [name for name in READING_COLUMNS if name != "rain_tomorrow"],
    """
    SELECT '{c}' AS column_name, count(*) AS train_rows, count(*) - count({c}) AS null_count,
           100e0 * null_count / nullif(train_rows, 0) AS null_percent FROM train
    """,
)
