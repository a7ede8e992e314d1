"""Verify external forecasts by joining them to the corresponding observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from isohyet.operators.columns import rows_with
from isohyet.operators.metrics import confusion_counts
from isohyet.weather.readings import IS_LABELLED


def count_forecast_confusion(
    forecasts_df: DataFrame, readings_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion matrix counts grouped by forecaster and the ``by`` columns of the readings.

    Identical forecasts are aggregated before the join to avoid skew: an observation with many
    duplicate forecasts joins to only a few rows.
    """
    forecast_counts_df = (
        rows_with(forecasts_df, "forecast")
        .groupBy("obs_id", "forecaster", "forecast")
        .count()
    )
    joined_df = forecast_counts_df.join(readings_df.filter(IS_LABELLED), "obs_id")
    return confusion_counts(
        joined_df, "rain_tomorrow", "forecast", ["forecaster", *by], weight="count"
    )
