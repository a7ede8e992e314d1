"""Jobs that evaluate external next-day rain forecasts against observed outcomes.

Forecasts are joined to observations on ``obs_id``. A pair is scored if the forecast is not null and
the observation's target is exactly Yes or No; duplicate and conflicting forecasts are all counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import metrics
from isohyet.sources.tables import read_observations, read_table
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import with_season
from isohyet.weather.verification import count_forecast_confusion
from isohyet.workspace import materialize


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's accuracy."""
    return metrics.accuracy(_load_confusion_counts(spark, data_dir))


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion matrix, including cells with a zero count."""
    return metrics.confusion_matrix(
        materialize(_load_confusion_counts(spark, data_dir))
    ).withColumnRenamed("predicted", "forecast")


def forecast_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forecaster's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.classification_report(
        materialize(_load_confusion_counts(spark, data_dir))
    )


def forecast_skill_by_region_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the Yes class's precision, recall and F1 by forecaster, region and season."""
    readings_df = with_season(read_observations(spark, data_dir))
    station_counts_df = count_forecast_confusion(
        read_table(spark, data_dir, "rain_forecasts"),
        readings_df,
        by=["station", "season"],
    )
    resolved_df = StationLookup.read_with_regions(spark, data_dir).resolve_totals(
        station_counts_df
    )
    confusion_counts_df = resolved_df.select(
        "forecaster", "region", "season", "actual", "predicted", "pair_count"
    )
    return metrics.scores_for_class(confusion_counts_df, "Yes")


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_forecast_confusion(
        read_table(spark, data_dir, "rain_forecasts"),
        read_observations(spark, data_dir),
    )
