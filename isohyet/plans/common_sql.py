"""DuckDB subqueries shared by the reference queries of several jobs."""

from collections.abc import Iterable

from isohyet.schema import MEAN_IMPUTED_COLUMNS, MEASUREMENTS, MODE_IMPUTED_COLUMNS


def render_per_column(
    columns: Iterable[str], template: str, separator: str = ", "
) -> str:
    """Render a template once per column, replacing ``{c}`` with its name and ``{i}`` with its position."""
    return separator.join(
        template.format(c=name, i=position) for position, name in enumerate(columns)
    )


def union_per_column(columns: Iterable[str], select_template: str) -> str:
    """Render one SELECT per column and combine them with UNION ALL."""
    return render_per_column(columns, select_template, " UNION ALL ")


SEASON_EXPR = """
    CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'summer' WHEN month(obs_date) IN (3, 4, 5) THEN 'autumn'
         WHEN month(obs_date) IN (6, 7, 8) THEN 'winter' WHEN month(obs_date) IN (9, 10, 11) THEN 'spring' END
"""
SPLIT_EXPR = "CASE WHEN md5('42:' || obs_id) < '33333333' THEN 'test' ELSE 'train' END"
RAIN_FLAG_EXPR = "CASE rain_today WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"

READINGS = f"SELECT * REPLACE ({render_per_column(MEASUREMENTS, 'if(isnan({c}), NULL, {c}) AS {c}')}) FROM observations"
LABELLED = f"SELECT *, {SPLIT_EXPR} AS side FROM ({READINGS}) WHERE rain_tomorrow IN ('Yes', 'No')"
TRAIN_READINGS = f"SELECT * FROM ({LABELLED}) WHERE side = 'train'"

GEOCODED = f"""
    SELECT r.* REPLACE (coalesce(a.station, r.station) AS station), r.station AS raw_station, s.latitude, s.longitude
    FROM ({READINGS}) r
    LEFT JOIN station_aliases a ON a.raw_name = r.station
    LEFT JOIN stations s ON s.station = coalesce(a.station, r.station)
"""

SUMMARY_AGGREGATES = """
    avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
"""


def polygon_edges_sql(polygon_table: str) -> str:
    """Return SQL that lists every edge in a polygon table."""
    return f"""
        SELECT polygon_id, crs, (ring_no - 1)::INT AS ring_no, (i - 1)::INT AS edge_no,
               a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
        FROM (SELECT polygon_id, crs, ring_no, generate_subscripts(ring, 1) AS i, unnest(ring) AS a,
                     unnest(ring[2:]) AS b
              FROM (SELECT polygon_id, crs, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
                    FROM {polygon_table}))
        WHERE b.x IS NOT NULL
    """


def stations_within_sql(polygon_table: str) -> str:
    """Return SQL for ``(station, polygon_id)`` matches, ray casting each station against every edge at its latitude."""
    return f"""
        SELECT station, polygon_id
        FROM (SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS turn
              FROM stations JOIN ({polygon_edges_sql(polygon_table)}) ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2))
        GROUP BY station, polygon_id
        HAVING count(*) FILTER ((y1 > latitude) != (y2 > latitude) AND (turn > 0) = (y2 > y1)) % 2 = 1
           AND NOT bool_or(turn = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
    """


STATIONS_WITH_REGION = f"""
    SELECT s.*, coalesce(m.match_count, 0) AS match_count, m.polygon_id, p.region_label AS polygon_region,
           o.region_label AS override_region, coalesce(o.region_label, p.region_label) AS region
    FROM stations s
    LEFT JOIN (SELECT station, count(*) AS match_count, min(polygon_id) AS polygon_id
               FROM ({stations_within_sql("region_polygons")}) GROUP BY station) m ON m.station = s.station
    LEFT JOIN region_polygons p ON p.polygon_id = m.polygon_id
    LEFT JOIN region_overrides o ON o.station = s.station
"""

READINGS_WITH_REGION = f"""
    SELECT g.* EXCLUDE (raw_station) REPLACE ({RAIN_FLAG_EXPR} AS rain_today), p.region, {SEASON_EXPR} AS season
    FROM ({GEOCODED}) g LEFT JOIN ({STATIONS_WITH_REGION}) p ON p.station = g.station
"""
LABELLED_WITH_REGION = f"SELECT *, {SPLIT_EXPR} AS side FROM ({READINGS_WITH_REGION}) WHERE rain_tomorrow IN ('Yes', 'No')"
ENRICHED = f"SELECT * FROM ({READINGS_WITH_REGION}) WHERE rain_tomorrow IN ('Yes', 'No') AND latitude IS NOT NULL"

HAS_REGION_DAY = "region IS NOT NULL AND obs_date IS NOT NULL"


def mean_imputation_sql(source: str, group_keys: str, look_ahead: bool = True) -> str:
    """Return SQL that imputes nulls with the group's daily mean, then forward fills and optionally backward fills.

    Uses plain windows over whole groups.
    """
    mean_fill = f"if({HAS_REGION_DAY}, coalesce({{c}}, avg({{c}}) OVER (PARTITION BY {group_keys}, obs_date)), {{c}})"
    backward_fill = ", last_value({c} IGNORE NULLS) OVER backward" if look_ahead else ""
    temporal_fill = f"if({HAS_REGION_DAY}, coalesce(last_value({{c}} IGNORE NULLS) OVER forward{backward_fill}), {{c}})"
    return f"""
        SELECT * REPLACE ({render_per_column(MEAN_IMPUTED_COLUMNS, temporal_fill + " AS {c}")})
        FROM (SELECT * REPLACE ({render_per_column(MEAN_IMPUTED_COLUMNS, mean_fill + " AS {c}")}) FROM {source})
        WINDOW forward AS (PARTITION BY {group_keys} ORDER BY obs_date, obs_id),
               backward AS (PARTITION BY {group_keys} ORDER BY obs_date DESC, obs_id DESC)
    """


def modes(source: str, group_keys: str) -> str:
    """Return SQL for the per-group mode of each mode-imputed column, breaking ties by the smallest value."""
    count_exprs = render_per_column(
        MODE_IMPUTED_COLUMNS,
        f"count({{c}}) OVER (PARTITION BY {group_keys}, {{c}}) AS n{{i}}",
    )
    mode_exprs = render_per_column(
        MODE_IMPUTED_COLUMNS, "first({c} ORDER BY n{i} DESC, {c}) AS {c}"
    )
    return f"SELECT {group_keys}, count(*) AS row_count, {mode_exprs} FROM (SELECT *, {count_exprs} FROM {source}) GROUP BY {group_keys}"


def group_filled(source: str, train: str) -> str:
    """Return SQL that imputes nulls with the training set's modes per region and day."""
    return f"""
        SELECT r.* REPLACE ({render_per_column(MODE_IMPUTED_COLUMNS, "coalesce(r.{c}, m.{c}) AS {c}")})
        FROM {source} r LEFT JOIN ({modes(train, "region, obs_date")}) m
          ON m.region = r.region AND m.obs_date = r.obs_date
    """


def mode_imputation_sql(source: str, train: str) -> str:
    """Return SQL that imputes nulls with modes per region and day, then with the imputed training set's global modes."""
    return f"""
        SELECT r.* REPLACE ({render_per_column(MODE_IMPUTED_COLUMNS, "coalesce(r.{c}, m.{c}) AS {c}")})
        FROM ({group_filled(source, train)}) r LEFT JOIN ({modes(f"({group_filled(train, train)})", "side")}) m ON true
    """


def standard_scaling_sql(source: str, train: str) -> str:
    """Return SQL that standardises the measurements using the training set's mean and scale."""
    moments = render_per_column(
        MEASUREMENTS,
        "avg({c}) AS mean{i}, if(min({c}) = max({c}), 1, stddev_pop({c})) AS scale{i}",
    )
    return f"""
        SELECT r.* REPLACE ({render_per_column(MEASUREMENTS, "({c} - mean{i}) / scale{i} AS {c}")})
        FROM {source} r LEFT JOIN (SELECT {moments} FROM {train}) ON true
    """
