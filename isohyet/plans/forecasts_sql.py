"""DuckDB reference queries for the jobs in ``forecasts``."""

from isohyet.plans.common_sql import READINGS_WITH_REGION

SCORED_PAIRS = """
    SELECT obs_id, obs_date, forecaster, rain_tomorrow AS actual, forecast
    FROM rain_forecasts JOIN observations USING (obs_id)
    WHERE rain_tomorrow IN ('Yes', 'No') AND forecast IS NOT NULL
"""

_PAIR_AND_CLASS_CTES = f"""
    pairs AS ({SCORED_PAIRS}),
    classes AS (SELECT forecaster, actual AS class_name FROM pairs UNION SELECT forecaster, forecast FROM pairs)
"""

_CLASS_METRICS = """
    coalesce(avg((actual = class_name)::INT) FILTER (forecast = class_name), 0) AS precision_score,
    coalesce(avg((forecast = class_name)::INT) FILTER (actual = class_name), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
"""

ACCURACY = f"""
    SELECT forecaster, count(*) AS pair_count, count(*) FILTER (actual = forecast) AS correct_count,
           correct_count / pair_count AS accuracy
    FROM ({SCORED_PAIRS}) GROUP BY forecaster
"""

CONFUSION_MATRICES = f"""
    WITH {_PAIR_AND_CLASS_CTES}
    SELECT forecaster, actual, forecast, count(obs_id) AS pair_count
    FROM (SELECT forecaster, a.class_name AS actual, b.class_name AS forecast
          FROM classes a JOIN classes b USING (forecaster))
    LEFT JOIN pairs USING (forecaster, actual, forecast) GROUP BY ALL
"""

CLASSIFICATION_REPORTS = f"""
    WITH {_PAIR_AND_CLASS_CTES},
    scores AS (
        SELECT forecaster, 'class' AS entry, class_name, {_CLASS_METRICS},
               count(*) FILTER (actual = class_name) AS support
        FROM classes JOIN pairs USING (forecaster) GROUP BY forecaster, class_name
    )
    SELECT * FROM scores
    UNION ALL SELECT forecaster, 'macro avg', NULL, avg(precision_score), avg(recall_score), avg(f1_score),
                     sum(support)::BIGINT
              FROM scores GROUP BY forecaster
    UNION ALL SELECT forecaster, 'weighted avg', NULL, sum(precision_score * support) / sum(support),
                     sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
                     sum(support)::BIGINT
              FROM scores GROUP BY forecaster
    UNION ALL SELECT forecaster, 'accuracy', NULL, accuracy, accuracy, accuracy, pair_count FROM ({ACCURACY})
"""

SKILL_BY_REGION_SEASON = f"""
    SELECT forecaster, region, season, count(*) AS pair_count, avg((actual = forecast)::INT) AS accuracy,
           {_CLASS_METRICS}
    FROM (SELECT *, 'Yes' AS class_name FROM ({SCORED_PAIRS})) JOIN ({READINGS_WITH_REGION}) USING (obs_id)
    GROUP BY forecaster, region, season
"""
