"""Enrich readings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.screening import accepted, quarantined, screen
from isohyet.sources.tables import read_observations, stream_observations
from isohyet.streaming.job import ValidationStream
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import enrich, station_rejection_rules
from isohyet.workspace import resolve_job_folder


class EnrichmentStream(ValidationStream):
    """Accepts readings from known stations, labelled or not, and quarantines the rest."""

    table = "enriched"

    def __init__(self, spark: SparkSession, folder: str, station_lookup: StationLookup):
        super().__init__(spark, folder)
        self._directory = station_lookup

    def screen(self, readings: DataFrame) -> DataFrame:
        return screen(enrich(readings, self._directory), station_rejection_rules())

    def enriched(self) -> DataFrame:
        """Return all enriched readings from known stations processed so far."""
        return accepted(self.screened())

    def quarantine(self) -> DataFrame:
        """Return all readings quarantined so far, with their rejection reason."""
        return quarantined(self.screened())


def stream_enrich_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich readings with the normalized station name, coordinates, region and season as they arrive."""
    station_lookup = StationLookup.read_with_regions(
        spark, data_dir, history=read_observations(spark, data_dir)
    )
    job = EnrichmentStream(
        spark,
        resolve_job_folder(spark, "enrichment-stream", output_dir),
        station_lookup,
    )
    job.catch_up(stream_observations(spark, data_dir, files_per_batch))
    return job.enriched().select(
        "obs_id",
        "obs_date",
        "station",
        "latitude",
        "longitude",
        "region",
        "season",
        "rain_today",
    )
