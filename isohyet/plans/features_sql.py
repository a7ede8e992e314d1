"""DuckDB reference queries for the jobs in ``features``, except the exact-size split."""

from isohyet.plans.common_sql import (
    ENRICHED,
    LABELLED,
    RAIN_FLAG_EXPR,
    READINGS,
    SPLIT_EXPR,
    TRAIN_READINGS,
    render_per_column,
    mean_imputation_sql,
    mode_imputation_sql,
    standard_scaling_sql,
    union_per_column,
)
from isohyet.schema import DIRECTIONS, MEASUREMENTS

_BEARING_TEMPLATE = "(list_position(string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '), {c}) - 1) * 22.5e0"

PREDICTORS_AND_TARGET = f"""
    SELECT * EXCLUDE (obs_date, station, rain_tomorrow) REPLACE ({RAIN_FLAG_EXPR} AS rain_today), rain_tomorrow AS target
    FROM ({READINGS}) WHERE rain_tomorrow IS NOT NULL
"""

SPLIT_ASSIGNMENTS = f"SELECT obs_id, side, rain_tomorrow AS target FROM ({LABELLED})"

CLASS_WEIGHTS = f"""
    SELECT rain_tomorrow AS target, count(*) AS row_count,
           sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS class_weight
    FROM ({TRAIN_READINGS}) GROUP BY rain_tomorrow
"""

SCALING_STATISTICS = f"WITH train AS ({TRAIN_READINGS}) " + union_per_column(
    MEASUREMENTS,
    """
    SELECT '{c}' AS column_name, count({c}) AS value_count, avg({c}) AS mean_value,
           if(min({c}) = max({c}), 1, stddev_pop({c})) AS scale_value FROM train
    """,
)

SCALED_MEASUREMENTS = f"""
    SELECT obs_id, side, {render_per_column(MEASUREMENTS, "{c}")} FROM ({standard_scaling_sql(f"({LABELLED})", f"({TRAIN_READINGS})")})
"""

_ANGLE_FEATURES_TEMPLATE = f"{_BEARING_TEMPLATE} AS {{c}}_deg, sin(radians({{c}}_deg)) AS {{c}}_sin, cos(radians({{c}}_deg)) AS {{c}}_cos"

WIND_ANGLES = f"SELECT obs_id, {render_per_column(DIRECTIONS, _ANGLE_FEATURES_TEMPLATE)} FROM observations"

_FIT_ON_ENRICHED_CTES = f"""
    train AS (SELECT * FROM enriched WHERE side = 'train'),
    scaled_train AS ({standard_scaling_sql("train", "train")}),
    categories AS (
        SELECT source_column, category, count(*) AS row_count,
               row_number() OVER (PARTITION BY source_column ORDER BY category NULLS LAST) AS place,
               count(*) OVER (PARTITION BY source_column) AS places
        FROM ({union_per_column(["season", "region"], "SELECT '{c}' AS source_column, {c} AS category FROM enriched")})
        GROUP BY source_column, category
    ),
    flags AS (SELECT *, list_transform(range(2, places + 1), lambda i: (i = place)::DOUBLE) AS flags FROM categories)
"""

# CTEs for the data that feature preparation is fitted on.
FITTED_CTES = f"enriched AS (SELECT *, {SPLIT_EXPR} AS side FROM ({ENRICHED})), {_FIT_ON_ENRICHED_CTES}"


def one_hot_encoding_sql(relation: str) -> str:
    """Return SQL that one-hot encodes ``relation``, dropping rows whose categories are not in :data:`FITTED_CTES`."""
    return f"""
        SELECT r.*, s.flags AS season_flags, g.flags AS region_flags
        FROM {relation} r
        JOIN flags s ON s.source_column = 'season' AND s.category IS NOT DISTINCT FROM r.season
        JOIN flags g ON g.source_column = 'region' AND g.category IS NOT DISTINCT FROM r.region
    """


def features_of(
    relation: str, imputation_keys: str | None, look_ahead: bool = True
) -> str:
    """Return SQL that builds model features from the enriched rows in ``relation`` using :data:`FITTED_CTES`.

    If ``imputation_keys`` is given, mean imputation is applied within the groups those keys define.
    """
    mode_imputed_sql = mode_imputation_sql(
        f"({standard_scaling_sql(f'({one_hot_encoding_sql(relation)})', 'train')})",
        "scaled_train",
    )
    wind_template = f"coalesce(sin(radians({_BEARING_TEMPLATE})), 0) AS {{c}}_sin, coalesce(cos(radians({_BEARING_TEMPLATE})), 0) AS {{c}}_cos"
    return f"""
        SELECT obs_id, {render_per_column([*MEASUREMENTS, "rain_today"], "coalesce({c}, 0) AS {c}")}, {render_per_column(DIRECTIONS, wind_template)},
               season_flags, region_flags
        FROM ({mean_imputation_sql(f"({mode_imputed_sql})", imputation_keys, look_ahead) if imputation_keys else mode_imputed_sql})
    """


ONE_HOT_FLAGS = f"WITH {FITTED_CTES} SELECT obs_id, season_flags, region_flags FROM ({one_hot_encoding_sql('enriched')})"

FLAG_NAMES = f"""
    WITH {FITTED_CTES}
    SELECT source_column, category, row_count, nullif(place - 2, -1)::INT AS flag_position,
           if(place > 1, translate(source_column || '_' || coalesce(category, 'null'), ' -', '__'), NULL)
               AS feature_name
    FROM categories
"""

_TARGETS = "(SELECT obs_id, side, (rain_tomorrow = 'Yes')::INT AS target FROM enriched)"

MODEL_FEATURES = f"""
    WITH {FITTED_CTES} SELECT * FROM {_TARGETS} JOIN ({features_of("enriched", "side, region")}) USING (obs_id)
"""


def backtest_features_sql(test_year: int) -> str:
    """Return SQL for model features that test on ``test_year`` and train on earlier years, without backward fill."""
    return f"""
        WITH enriched AS (
            SELECT *, if(year(obs_date) = {test_year}, 'test', 'train') AS side
            FROM ({ENRICHED}) WHERE year(obs_date) <= {test_year}
        ), {_FIT_ON_ENRICHED_CTES}
        SELECT * FROM {_TARGETS} JOIN ({features_of("enriched", "side, region", look_ahead=False)}) USING (obs_id)
    """
