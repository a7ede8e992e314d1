"""Streaming jobs that maintain running statistics of the readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import DataStreamWriter

from isohyet.functions.sqltext import named
from isohyet.operators.modes import ValueCounts
from isohyet.operators.reshaping import column_name_at, unpivot_by_position
from isohyet.schema import MEAN_IMPUTED_COLUMNS, MEASUREMENTS, MODE_IMPUTED_COLUMNS
from isohyet.sources.outputs import KeyedTable
from isohyet.sources.tables import stream_observations
from isohyet.streaming.job import StreamingJob
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import (
    REGION_DAY_KEYS,
    select_with_region_day,
    encode_rain_today,
)
from isohyet.workspace import resolve_job_folder, materialize

_VALUE_COUNT_KEYS = (*REGION_DAY_KEYS, *MODE_IMPUTED_COLUMNS, "_position")
_ADDITIVE_AGGREGATES = {
    "row_count": "count(*)",
    **{
        f"{name}_{agg_func}": f"{agg_func}({name})"
        for name in MEAN_IMPUTED_COLUMNS
        for agg_func in ("sum", "count")
    },
}


class RegionDayStatisticsStream(StreamingJob):
    """Maintains the means and modes used for imputation, per region and day.

    The job stores daily totals and value counts. Each batch updates them and recomputes the modes
    only for the days that appear in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, station_lookup: StationLookup):
        super().__init__(spark, folder)
        self._directory = station_lookup
        self._values = KeyedTable(
            spark, f"{folder}/value_counts", _VALUE_COUNT_KEYS, part="year(obs_date)"
        )
        self._days = KeyedTable(
            spark, f"{folder}/statistics", REGION_DAY_KEYS, part="year(obs_date)"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add_batch)

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to both tables in order. Each builds only on its earlier versions, so replays are idempotent."""
        df = select_with_region_day(
            readings,
            self._directory,
            [*MEAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS],
            reused=True,
        )
        df = encode_rain_today(df).dropna(subset=list(REGION_DAY_KEYS))
        totals = df.groupBy(*REGION_DAY_KEYS).agg(*named(_ADDITIVE_AGGREGATES))
        value_counts = ValueCounts.of(df, REGION_DAY_KEYS, MODE_IMPUTED_COLUMNS).table
        if batch_id:
            batch_totals = materialize(totals)
            affected_years = self._days.parts_of(batch_totals)
            previous_totals, previous_counts = (
                table.current(affected_years, batch_id - 1).join(
                    batch_totals, list(REGION_DAY_KEYS), "semi"
                )
                for table in (self._days, self._values)
            )
            totals = _merge_totals(batch_totals, previous_totals, REGION_DAY_KEYS)
            value_counts = _merge_totals(
                value_counts, previous_counts, _VALUE_COUNT_KEYS
            )
        modes = ValueCounts(
            self._values.upsert(value_counts, batch_id),
            REGION_DAY_KEYS,
            MODE_IMPUTED_COLUMNS,
        ).group_modes()
        self._days.upsert(
            totals.join(
                modes.select(*REGION_DAY_KEYS, *MODE_IMPUTED_COLUMNS),
                list(REGION_DAY_KEYS),
            ),
            batch_id,
        )

    def statistics(self) -> DataFrame:
        """Return the current statistics for each region and day."""
        mean_exprs = (
            f"try_divide({name}_sum, {name}_count) AS {name}_mean"
            for name in MEAN_IMPUTED_COLUMNS
        )
        mode_exprs = (f"{name} AS {name}_mode" for name in MODE_IMPUTED_COLUMNS)
        return self._days.current().selectExpr(
            *REGION_DAY_KEYS, "row_count", *mean_exprs, *mode_exprs
        )


class MeasurementProfileStream(StreamingJob):
    """Maintains the monthly null count, mean, standard deviation and range of each measurement.

    The aggregates are kept in Spark's state store, and changed rows are upserted after every batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/statistics", ["month_start", "column_name"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        aggregates = {
            "row_count": "count(*)",
            "null_count": "count(*) - count(value)",
            "mean_value": "avg(value)",
            "std_value": "stddev_samp(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
        }
        with_month = stream.withColumn("month_start", trunc("obs_date", "month"))
        unpivoted = unpivot_by_position(with_month, MEASUREMENTS, keep=["month_start"])
        profile = unpivoted.groupBy("month_start", "position").agg(*named(aggregates))
        profile = profile.select(
            "month_start", column_name_at(MEASUREMENTS), *aggregates
        )
        return profile.writeStream.outputMode("update").foreachBatch(self._upsert)

    def statistics(self) -> DataFrame:
        """Return the current statistics for each month and measurement."""
        return self._table.current()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        if self._table.versions(only=batch_id):
            # A replayed batch is already in the table, but the state store advances only if its rows are consumed.
            updates.write.format("noop").mode("append").save()
        else:
            self._table.upsert(updates, batch_id)


def _merge_totals(
    new_totals: DataFrame, previous_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both DataFrames and sum the non-key columns per key."""
    sum_exprs = {
        name: f"sum({name})" for name in new_totals.columns if name not in keys
    }
    return (
        new_totals.union(previous_totals.select(*new_totals.columns))
        .groupBy(*keys)
        .agg(*named(sum_exprs))
    )


def stream_region_day_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the means and modes per region and day as readings arrive, including late data."""
    station_lookup = StationLookup.read_with_regions(spark, data_dir)
    job = RegionDayStatisticsStream(
        spark,
        resolve_job_folder(spark, "region-day-stream", output_dir),
        station_lookup,
    )
    job.catch_up(stream_observations(spark, data_dir, files_per_batch))
    return job.statistics()


def stream_measurement_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each measurement's monthly null count, mean, standard deviation and range as readings arrive."""
    job = MeasurementProfileStream(
        spark, resolve_job_folder(spark, "profile-stream", output_dir)
    )
    job.catch_up(stream_observations(spark, data_dir, files_per_batch))
    return job.statistics()
