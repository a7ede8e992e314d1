"""Streaming job that incrementally maintains a mean-imputed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from isohyet.operators.lookups import Lookup
from isohyet.operators.splitting import SPLIT_COLUMN
from isohyet.schema import MEAN_IMPUTED_COLUMNS
from isohyet.sources.outputs import KeyedTable, Table
from isohyet.sources.tables import stream_observations
from isohyet.streaming.job import StreamingJob
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import (
    SPLIT_REGION_SERIES,
    select_with_region_day,
    split_labelled,
)
from isohyet.workspace import resolve_job_folder

_MONTH_PARTITION_EXPR = "100 * year(obs_date) + month(obs_date)"


class ImputationStream(StreamingJob):
    """Maintains a mean-imputed table of all labelled readings received so far.

    A late reading changes its day's mean, and therefore every value imputed from that day. The job
    stores the readings as received, plus a mergeable daily summary with fill values. Each batch
    upserts its own rows and any earlier rows with nulls on days whose fill values changed.
    Rows are partitioned by month, so unaffected months are never listed, read or written.
    """

    def __init__(self, spark: SparkSession, folder: str, station_lookup: StationLookup):
        super().__init__(spark, folder)
        self._directory = station_lookup
        self._series = SPLIT_REGION_SERIES
        self._received = KeyedTable(
            spark, f"{folder}/received", [], _MONTH_PARTITION_EXPR
        )
        self._days = Table(spark, f"{folder}/days")
        self._imputed = KeyedTable(
            spark, f"{folder}/imputed", ["obs_id"], _MONTH_PARTITION_EXPR
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add_batch)

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to the three tables in order. Each builds only on earlier versions, so replays are idempotent."""
        series = self._series
        regional_readings = select_with_region_day(
            split_labelled(readings),
            self._directory,
            [SPLIT_COLUMN, *MEAN_IMPUTED_COLUMNS],
        )
        new_rows = self._received.upsert(regional_readings, batch_id)
        fill_lookup = self._update_days(new_rows, batch_id)

        candidates = new_rows.selectExpr("*", "true AS is_new")
        if batch_id and (
            revised_months := self._received.parts_of(
                fill_lookup.rows.filter("is_revised")
            )
        ):
            previous_rows = self._received.current(revised_months, batch_id - 1)
            rows_with_nulls = previous_rows.filter(
                " OR ".join(f"{name} IS NULL" for name in series.columns)
            )
            candidates = candidates.unionByName(
                rows_with_nulls.selectExpr("*", "false AS is_new")
            )
        upserts = series.apply_fills(candidates, fill_lookup).filter(
            "is_new OR is_revised"
        )
        self._imputed.upsert(
            upserts.select("obs_id", SPLIT_COLUMN, series.day, *MEAN_IMPUTED_COLUMNS),
            batch_id,
        )

    def imputed(self) -> DataFrame:
        """Return ``(obs_id, side, *measurements)`` with the current imputed values."""
        return self._imputed.current().drop(self._series.day)

    def _update_days(self, new_rows: DataFrame, batch_id: int) -> Lookup:
        """Merge new rows into the daily summary and return each day's fill values with an ``is_revised`` flag."""
        series = self._series
        summary = series.summarize(new_rows)
        previous_summary = self._days.previous(batch_id)
        if previous_summary is not None:
            summary = series.merge_summaries(
                previous_summary.drop(*series.fill_names), summary
            )
        current_summary = self._days.write(series.with_fills(summary), batch_id)

        fills_expr = f"array({', '.join(series.fill_names)})"
        previous_fills = (
            current_summary.limit(0) if previous_summary is None else previous_summary
        ).selectExpr(*series.keys, f"{fills_expr} AS fills_before")
        flagged_fills = current_summary.join(
            previous_fills, series.keys, "left"
        ).selectExpr(
            *series.keys,
            *series.fill_names,
            f"coalesce(fills_before != {fills_expr}, false) AS is_revised",
        )
        return Lookup(flagged_fills, series.keys)


def stream_imputation_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the imputed table as readings arrive, recomputing values invalidated by late data."""
    station_lookup = StationLookup.read_with_regions(spark, data_dir)
    job = ImputationStream(
        spark,
        resolve_job_folder(spark, "imputation-stream", output_dir),
        station_lookup,
    )
    job.catch_up(stream_observations(spark, data_dir, files_per_batch))
    return job.imputed()
