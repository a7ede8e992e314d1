"""Score external forecasts as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import DataStreamWriter

from isohyet.operators.metrics import confusion_counts
from isohyet.operators.ordering import covering_ranges
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations, stream_table
from isohyet.streaming.job import StreamingJob
from isohyet.weather.verification import count_forecast_confusion
from isohyet.workspace import resolve_job_folder


class ForecastConfusionStream(StreamingJob):
    """Maintains running confusion matrix counts by forecaster, month, actual class and forecast class.

    A stream-static join would scan the full history for every micro-batch. Using ``foreachBatch`` allows
    each batch's ID ranges to be pushed down as predicates to the readings scan.
    """

    def __init__(self, spark: SparkSession, folder: str, readings: DataFrame):
        super().__init__(spark, folder)
        self._readings = readings.withColumn("month_start", trunc("obs_date", "month"))
        self._totals = Table(spark, f"{folder}/confusion")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add_batch)

    def add_batch(self, forecasts: DataFrame, batch_id: int) -> None:
        """Commit the running totals after this batch. They build only on earlier versions, so replays are idempotent."""
        range_predicates = (
            f"obs_id BETWEEN {low}L AND {high}L"
            for low, high in covering_ranges(forecasts, "obs_id")
        )
        readings_in_range = self._readings.filter(
            " OR ".join(["false", *range_predicates])
        )
        counts_df = count_forecast_confusion(
            forecasts, readings_in_range, by=["month_start"]
        )
        previous_df = self._totals.previous(batch_id)
        if previous_df is not None:
            group_keys = ["forecaster", "month_start"]
            counts_df = confusion_counts(
                counts_df.unionByName(previous_df),
                "actual",
                "predicted",
                group_keys,
                weight="pair_count",
            )
        self._totals.write(counts_df, batch_id)

    def confusion(self) -> DataFrame:
        """Return ``(forecaster, month_start, actual, forecast, pair_count)`` over all forecasts processed so far."""
        return self._totals.latest().withColumnRenamed("predicted", "forecast")


def stream_forecast_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each forecaster's monthly confusion matrix as forecasts arrive."""
    folder = resolve_job_folder(spark, "confusion-stream", output_dir)
    job = ForecastConfusionStream(spark, folder, read_observations(spark, data_dir))
    job.catch_up(stream_table(spark, data_dir, "rain_forecasts", files_per_batch))
    return job.confusion()
