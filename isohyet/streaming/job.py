"""Base classes that manage the output folder, trigger and checkpoint of streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isohyet.operators.screening import OUTCOME
from isohyet.sources.tables import SCHEMAS
from isohyet.workspace import unsorted_writes


class StreamingJob(ABC):
    """Base class for a streaming query that writes to a single output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the job's configured stream writer, ready to start."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``'1 minute'``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class ValidationStream(StreamingJob):
    """Appends all readings to one ``table`` partitioned by validation outcome, so each batch is read once.

    Spark's file sink logs the files of each batch, which gives exactly-once semantics.
    """

    table: str

    @abstractmethod
    def screen(self, readings: DataFrame) -> DataFrame:
        """Return one row per reading with its validation outcome."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = self.screen(stream).writeStream.format("parquet").partitionBy(OUTCOME)
        return sink.option("path", f"{self.folder}/{self.table}")

    def catch_up(self, stream: DataFrame) -> None:
        # The sink re-reads its config for every batch, and a backlog can produce an arbitrarily large batch.
        with unsorted_writes(stream.sparkSession):
            super().catch_up(stream)

    def screened(self) -> DataFrame:
        """Return all rows written so far. The schema is explicit because an empty sink has no files to infer it from."""
        schema = self.screen(
            self.spark.createDataFrame([], SCHEMAS["observations"])
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{self.table}")
