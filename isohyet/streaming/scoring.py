"""Streaming inference for next-day rain predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.screening import OUTCOME, REASON, accepted, quarantined
from isohyet.sources.tables import read_observations, stream_observations
from isohyet.streaming.job import ValidationStream
from isohyet.weather.directory import StationLookup
from isohyet.weather.rain_model import ModelStore, RainModel, train_and_save
from isohyet.weather.readings import ENRICHED_COLUMNS, enrich, read_training_history
from isohyet.workspace import resolve_job_folder


class ScoringStream(ValidationStream):
    """Appends a prediction for every reading that the model can score, and quarantines the rest.

    Missing measurements are imputed with the training mean rather than the region's daily mean, so
    a prediction never depends on which other readings have arrived and never needs to be updated.
    """

    table = "predictions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        station_lookup: StationLookup,
        model: RainModel,
    ):
        super().__init__(spark, folder)
        self._directory = station_lookup
        self._model = model

    def screen(self, readings: DataFrame) -> DataFrame:
        validated = self._model.screen(enrich(readings, self._directory))
        reading_expr = f"if({REASON} IS NULL, NULL, struct({', '.join(ENRICHED_COLUMNS)})) AS reading"
        prediction_exprs = (
            f"if({REASON} IS NULL, {name}, NULL) AS {name}"
            for name in ("probability", "prediction")
        )
        scored = self._model.score(validated.selectExpr("*", reading_expr))
        return scored.selectExpr(
            "obs_id", *prediction_exprs, "reading", REASON, OUTCOME
        )

    def predictions(self) -> DataFrame:
        """Return ``(obs_id, probability, prediction)`` for all readings scored so far."""
        return accepted(self.screened()).drop("reading")

    def quarantine(self) -> DataFrame:
        """Return the quarantined readings as they were before preprocessing, with the rejection reason."""
        return quarantined(self.screened()).select("reading.*", REASON)


def stream_rain_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Predict next-day rain for each reading as it arrives, using a pretrained model.

    ``model_dir`` is the output folder of a training job. If omitted, the first run trains a model
    on historical data and later runs with the same ``output_dir`` reuse it.
    """
    folder = resolve_job_folder(spark, "scoring-stream", output_dir)
    station_lookup = StationLookup.read_with_regions(
        spark, data_dir, history=read_observations(spark, data_dir)
    )
    model_store = ModelStore(spark, model_dir or folder)
    if not model_dir and not model_store.has_model():
        train_and_save(read_training_history(spark, data_dir, station_lookup), folder)

    job = ScoringStream(spark, folder, station_lookup, model_store.load())
    job.catch_up(stream_observations(spark, data_dir, files_per_batch))
    return job.predictions()
