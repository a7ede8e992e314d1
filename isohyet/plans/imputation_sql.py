"""DuckDB reference queries for the jobs in ``imputation``."""

from isohyet.plans.common_sql import (
    HAS_REGION_DAY,
    READINGS_WITH_REGION,
    LABELLED_WITH_REGION,
    render_per_column,
    group_filled,
    mean_imputation_sql,
    mode_imputation_sql,
    modes,
    union_per_column,
)
from isohyet.schema import DIRECTIONS, MEAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS

_SPLIT_CTES = f"labelled AS ({LABELLED_WITH_REGION}), train AS (SELECT * FROM labelled WHERE side = 'train')"

REGION_DAY_MODES = f"WITH {_SPLIT_CTES} SELECT * FROM ({modes('train', 'region, obs_date')}) WHERE {HAS_REGION_DAY}"

OVERALL_MODES = f"""
    WITH {_SPLIT_CTES},
    staged AS (
        SELECT 'observed' AS stage, * FROM train
        UNION ALL SELECT 'group_filled', * FROM ({group_filled("train", "train")})
    )
    SELECT * EXCLUDE (row_count) FROM (SELECT unnest(['observed', 'group_filled']) AS stage)
    LEFT JOIN ({modes("staged", "stage")}) USING (stage)
"""

MODE_IMPUTED_READINGS = f"""
    WITH {_SPLIT_CTES} SELECT obs_id, side, {render_per_column(MODE_IMPUTED_COLUMNS, "{c}")} FROM ({mode_imputation_sql("labelled", "train")})
"""

DAY_MEANS = f"""
    SELECT obs_id, region, obs_date,
           {render_per_column(MEAN_IMPUTED_COLUMNS, f"if({HAS_REGION_DAY}, avg({{c}}) OVER day, NULL) AS {{c}}_mean")}
    FROM ({READINGS_WITH_REGION}) WINDOW day AS (PARTITION BY region, obs_date)
"""

_DIRECTIONAL_FILL_SELECT = f"""
    SELECT obs_id, region,
           {render_per_column(MEAN_IMPUTED_COLUMNS, f"if({HAS_REGION_DAY}, last_value({{c}} IGNORE NULLS) OVER so_far, {{c}}) AS {{c}}")}
    FROM ({READINGS_WITH_REGION})
"""

FORWARD_FILLED = f"{_DIRECTIONAL_FILL_SELECT} WINDOW so_far AS (PARTITION BY region ORDER BY obs_date, obs_id)"

BACKWARD_FILLED = f"{_DIRECTIONAL_FILL_SELECT} WINDOW so_far AS (PARTITION BY region ORDER BY obs_date DESC, obs_id DESC)"

MEAN_IMPUTED_READINGS = f"""
    SELECT obs_id, side, {render_per_column(MEAN_IMPUTED_COLUMNS, "{c}")} FROM ({mean_imputation_sql(f"({LABELLED_WITH_REGION})", "side, region")})
"""

IMPUTED_WITHOUT_LOOKAHEAD = f"""
    SELECT obs_id, {render_per_column(MEAN_IMPUTED_COLUMNS, "{c}")} FROM ({mean_imputation_sql(f"({READINGS_WITH_REGION})", "region", look_ahead=False)})
"""

TIER_COUNTS = f"""
    WITH {_SPLIT_CTES},
    tiers AS (
        SELECT side, region, column_name,
               CASE WHEN v IS NOT NULL THEN 'observed'
                    WHEN NOT ({HAS_REGION_DAY}) THEN 'unfilled'
                    WHEN count(v) OVER (PARTITION BY side, region, column_name, obs_date) > 0 THEN 'mean'
                    WHEN min(obs_date) FILTER (v IS NOT NULL) OVER series < obs_date THEN 'forward'
                    WHEN max(obs_date) FILTER (v IS NOT NULL) OVER series > obs_date THEN 'backward'
                    ELSE 'unfilled' END AS tier
        FROM ({union_per_column(MEAN_IMPUTED_COLUMNS, "SELECT side, region, obs_date, '{c}' AS column_name, {c} AS v FROM labelled")})
        WINDOW series AS (PARTITION BY side, region, column_name)
    )
    SELECT side, region, column_name,
           {render_per_column(["observed", "mean", "forward", "backward", "unfilled"], "count(*) FILTER (tier = '{c}') {c}_count")}
    FROM tiers GROUP BY ALL
"""

_IMPUTATION_STAGES_TEMPLATE = """
    SELECT l.side, '{c}' AS column_name, l.{c}::VARCHAR AS observed, g.{c}::VARCHAR AS grouped, f.{c}::VARCHAR AS filled
    FROM labelled l JOIN by_group g USING (obs_id) JOIN complete f USING (obs_id)
"""

MODE_IMPUTATION_VALUE_COUNTS = f"""
    WITH {_SPLIT_CTES},
    by_group AS ({group_filled("labelled", "train")}),
    complete AS ({mode_imputation_sql("labelled", "train")}),
    moments AS (
        SELECT *, unnest([observed, filled]) AS v, unnest([false, true]) AS is_after
        FROM ({union_per_column(MODE_IMPUTED_COLUMNS, _IMPUTATION_STAGES_TEMPLATE)})
    )
    SELECT side, column_name,
           if(column_name IN {DIRECTIONS}, NULL, v)::DOUBLE + 0 AS number_value,
           if(column_name IN {DIRECTIONS}, v, NULL) AS text_value,
           count(*) FILTER (NOT is_after) AS count_before,
           count(grouped) FILTER (is_after AND observed IS NULL) AS group_fill_count,
           count(filled) FILTER (is_after AND grouped IS NULL) AS global_fill_count,
           count(*) FILTER (is_after) AS count_after
    FROM moments GROUP BY ALL
"""
