"""Jobs that evaluate the rain classifier with a threshold sweep and a walk-forward backtest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from isohyet.functions.sqltext import named
from isohyet.operators import curves
from isohyet.operators.splitting import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    filter_test_split,
    filter_train_split,
)
from isohyet.weather.preparation import (
    select_model_columns,
    fit_transform_splits,
    require_complete,
)
from isohyet.weather.rain_model import (
    SPLIT_SIZE_AGGREGATES,
    CONFUSION_AGGREGATES,
    RainModel,
    train_and_save,
)
from isohyet.weather.readings import read_training_history
from isohyet.workspace import resolve_job_folder, materialize, materialize_columnar

_BACKTEST_AGGREGATES = {
    **SPLIT_SIZE_AGGREGATES,
    "rain_rows": f"count_if({SPLIT_COLUMN} = '{TEST}' AND target = 1)",
    "persistence_correct": f"count_if({SPLIT_COLUMN} = '{TEST}' AND target = rain_today)",
    **CONFUSION_AGGREGATES,
}


def rain_threshold_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the false negative/false positive trade-off at each whole-percent threshold, plus the ROC AUC."""
    model, features_df = train_and_save(
        read_training_history(spark, data_dir),
        resolve_job_folder(spark, "curve", output_dir),
    )
    score_counts_df = materialize(
        curves.counts_by_score(
            model.predict(filter_test_split(features_df)), "probability", "target"
        )
    )
    return curves.threshold_curve(score_counts_df).withColumn(
        "roc_auc", lit(curves.roc_auc(score_counts_df)).cast("double")
    )


def rain_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a yearly expanding-window backtest against a persistence baseline (tomorrow equals today).

    The scaler, modes and model are refitted on all earlier years for each test year, and nulls are
    never imputed from a later day. If a year's training data lacks one of the classes, its four
    confusion matrix counts are null.
    """
    dated_df = (
        read_training_history(spark, data_dir)
        .withColumn("year", F.year("obs_date"))
        .dropna(subset="year")
    )
    # Partition by year so that each fit reads only the years it is allowed to use.
    history_df = materialize_columnar(dated_df, partition_by=["year"])
    years = sorted(year for (year,) in history_df.select("year").distinct().collect())
    empty_df = spark.range(0).select(
        *named({"test_year": "0", **dict.fromkeys(_BACKTEST_AGGREGATES, "0L")})
    )
    return reduce(
        DataFrame.union,
        (_backtest_year(history_df, year) for year in years[1:]),
        empty_df,
    )


def _backtest_year(history_df: DataFrame, test_year: int) -> DataFrame:
    split_df = history_df.filter(f"year <= {test_year}").withColumn(
        SPLIT_COLUMN, expr(f"if(year < {test_year}, '{TRAIN}', '{TEST}')")
    )
    preprocessor, prepared_df = fit_transform_splits(split_df, look_ahead=False)
    features_df = materialize_columnar(
        select_model_columns(prepared_df), partition_by=[SPLIT_COLUMN]
    )
    require_complete(features_df)
    if filter_train_split(features_df).select("target").distinct().count() == 2:
        scored_df = RainModel.train(preprocessor, features_df).predict(features_df)
    else:
        scored_df = features_df.withColumn("probability", lit(None).cast("double"))
    return scored_df.agg(*named({"test_year": str(test_year), **_BACKTEST_AGGREGATES}))
