"""Continuously ingest CSV deliveries from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from isohyet.functions.sqltext import named
from isohyet.operators.screening import ACCEPTED, OUTCOME, QUARANTINED
from isohyet.schema import FIELDS
from isohyet.sources import csv_lines
from isohyet.sources.outputs import Table
from isohyet.streaming.job import StreamingJob
from isohyet.workspace import resolve_job_folder

_RECEIPT_SCHEMA = "file_name string, accepted_count bigint, quarantined_count bigint, first_date date, last_date date"
_RECEIPT_AGGREGATES = {
    "accepted_count": f"count_if({OUTCOME} = '{ACCEPTED}')",
    "quarantined_count": f"count_if({OUTCOME} = '{QUARANTINED}')",
    "first_date": f"min(obs_date) FILTER (WHERE {OUTCOME} = '{ACCEPTED}')",
    "last_date": f"max(obs_date) FILTER (WHERE {OUTCOME} = '{ACCEPTED}')",
}


class DeliveryStream(StreamingJob):
    """Appends typed rows and rejected lines from ``csv_lines.stream_lines``, then writes a load receipt per file.

    A line is identified by its file name and line number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._parsed = Table(spark, f"{folder}/deliveries")
        self._receipts = Table(spark, f"{folder}/receipts")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse and commit the files of one micro-batch, skipping writes already committed before a restart."""
        parsed_df = csv_lines.parse_lines(
            csv_lines.assign_line_numbers(batch_df), FIELDS
        )
        committed_df = self._parsed.write(parsed_df, batch_id, partition_by=[OUTCOME])
        self._receipts.write(
            committed_df.groupBy("file_name").agg(*named(_RECEIPT_AGGREGATES)), batch_id
        )

    def readings(self) -> DataFrame:
        """Return the accepted, typed rows from all files ingested so far."""
        return csv_lines.select_accepted_rows(self._parsed.appended()).drop("line_id")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all files ingested so far."""
        return csv_lines.select_rejected_lines(self._parsed.appended()).drop("line_id")

    def receipts(self) -> DataFrame:
        """Return the accepted and quarantined counts and the loaded date range for each file with data lines."""
        if not self._receipts.versions():
            return self.spark.createDataFrame([], _RECEIPT_SCHEMA)
        return self._receipts.appended()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the CSV files that have landed in ``data_dir`` since the last run, and return all receipts."""
    job = DeliveryStream(
        spark, resolve_job_folder(spark, "delivery-stream", output_dir)
    )
    job.catch_up(csv_lines.stream_lines(spark, data_dir, files_per_batch))
    return job.receipts()
