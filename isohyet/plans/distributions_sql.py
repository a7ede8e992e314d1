"""DuckDB reference queries for the jobs in ``distributions``."""

from isohyet.plans.common_sql import (
    LABELLED_WITH_REGION,
    TRAIN_READINGS,
    render_per_column,
    mean_imputation_sql,
    union_per_column,
)
from isohyet.schema import MEAN_IMPUTED_COLUMNS, MEASUREMENTS

_VALUE_CTES = f"""
    train AS ({TRAIN_READINGS}),
    names AS (SELECT unnest([{render_per_column(MEASUREMENTS, "'{c}'")}]) AS column_name),
    measured AS (
        {union_per_column(MEASUREMENTS, "SELECT obs_id, station, obs_date, '{c}' AS column_name, {c} AS v FROM train")}
    ),
    known AS (SELECT * FROM measured WHERE v IS NOT NULL),
    boxes AS (
        SELECT column_name, count(v) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS q1,
               quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
        FROM names LEFT JOIN known USING (column_name) GROUP BY column_name
    ),
    tails AS (
        SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - v > 1e-9 THEN 'low'
                       WHEN v - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS tail
        FROM boxes LEFT JOIN known USING (column_name)
    ),
    layouts AS (
        SELECT column_name, if(lo = hi, lo - 0.5, lo) AS start, if(lo = hi, 1, hi - lo) AS span,
               if(lo = hi, 1, ceil(greatest(log2(n) + 1,
                   least(2 * sqrt(n), (hi - lo) * cbrt(n) / nullif(2 * (q3 - q1), 0)))))::INT AS k
        FROM boxes WHERE n > 0
    ),
    bins AS (SELECT *, unnest(range(k))::INT AS bin_no FROM layouts)
"""

_BIN_COUNTS = """
    SELECT column_name, greatest(0, least(k - 1, floor(k * (v - start) / span + 1e-9)))::INT AS bin_no, count(*) AS n
    FROM {} JOIN layouts USING (column_name) WHERE v IS NOT NULL GROUP BY ALL
"""

CORRELATIONS = f"""
    WITH {_VALUE_CTES},
    pairs AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
               if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
        FROM known a JOIN known b USING (obs_id) GROUP BY ALL
    )
    SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
    FROM (SELECT column_name AS column_a, unnest([{render_per_column(MEASUREMENTS, "'{c}'")}]) AS column_b FROM names)
    LEFT JOIN pairs USING (column_a, column_b)
"""

HISTOGRAMS = f"""
    WITH {_VALUE_CTES}
    SELECT column_name, bin_no, start + span * bin_no / k AS bin_low, start + span * (bin_no + 1) / k AS bin_high,
           coalesce(n, 0) AS value_count
    FROM bins LEFT JOIN ({_BIN_COUNTS.format("known")}) USING (column_name, bin_no)
"""

BOX_PLOTS = f"""
    WITH {_VALUE_CTES}
    SELECT column_name, n AS value_count, q1, q2 AS median_value, q3,
           min(v) FILTER (tail IS NULL) AS whisker_low, max(v) FILTER (tail IS NULL) AS whisker_high,
           count(*) FILTER (tail = 'low') AS outliers_low, count(*) FILTER (tail = 'high') AS outliers_high
    FROM tails GROUP BY ALL
"""

OUTLIERS = f"""
    WITH {_VALUE_CTES}
    SELECT obs_id, column_name, station, obs_date, v AS measured_value, tail FROM tails WHERE tail IS NOT NULL
"""

HISTOGRAMS_BEFORE_AFTER_IMPUTATION = f"""
    WITH {_VALUE_CTES},
    filled AS (SELECT * FROM ({mean_imputation_sql(f"({LABELLED_WITH_REGION})", "side, region")}) WHERE side = 'train'),
    imputed AS ({union_per_column(MEAN_IMPUTED_COLUMNS, "SELECT '{c}' AS column_name, {c} AS v FROM filled")})
    SELECT column_name, bin_no, coalesce(earlier.n, 0) AS count_before, coalesce(later.n, 0) AS count_after
    FROM bins
    LEFT JOIN ({_BIN_COUNTS.format("known")}) earlier USING (column_name, bin_no)
    LEFT JOIN ({_BIN_COUNTS.format("imputed")}) later USING (column_name, bin_no)
    WHERE column_name IN ({render_per_column(MEAN_IMPUTED_COLUMNS, "'{c}'")})
"""
