"""Tests that streaming jobs match their batch results regardless of arrival order or crashes."""

import os
import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from isohyet.operators.ordering import covering_ranges
from isohyet.plans import deliveries_sql, imputation_sql
from isohyet.plans.common_sql import READINGS_WITH_REGION
from isohyet.sources.outputs import Output, Table
from isohyet.sources.tables import SCHEMAS, stream_observations
from isohyet.streaming import final_results_sql
from isohyet.streaming.deliveries import DeliveryStream, stream_csv_ingest
from isohyet.streaming.enrichment import stream_enrich_observations
from isohyet.streaming.forecasts import stream_forecast_confusion
from isohyet.streaming.imputation import stream_imputation_refresh
from isohyet.streaming.scoring import stream_rain_scoring
from isohyet.streaming.statistics import (
    MeasurementProfileStream,
    stream_measurement_profile,
    stream_region_day_statistics,
)
from tests.support.comparison import assert_matches_sql
from tests.support.exact_model import ExactFit, assert_predictions_match
from tests.support.frames import arrow_table, create_dataframe, collect_sorted_rows
from tests.support.made_up_tables import read_observation_files, write_files

# (job, source table, SQL for the expected output after each micro-batch)
STREAMING_JOBS = [
    (stream_enrich_observations, "observations", final_results_sql.ENRICHED_READINGS),
    (
        stream_region_day_statistics,
        "observations",
        final_results_sql.REGION_DAY_STATISTICS,
    ),
    (stream_measurement_profile, "observations", final_results_sql.MONTHLY_PROFILE),
    (stream_forecast_confusion, "rain_forecasts", final_results_sql.MONTHLY_CONFUSION),
    (stream_imputation_refresh, "observations", imputation_sql.MEAN_IMPUTED_READINGS),
]
JOB_NAMES = [job.__name__ for job, _, _ in STREAMING_JOBS]


class IncrementalFileSource:
    """A copy of a data directory in which one table starts empty and grows file by file, in random row order."""

    def __init__(self, source_dir: str, folder: Path, table: str, parts: int):
        self.data_dir = str(folder)
        self._landing = folder / f"{table}.parquet"
        self._landing.mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            shutil.copy(f"{source_dir}/{name}.parquet", folder)
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        shuffled_indices = np.random.default_rng(5).permutation(source_table.num_rows)
        self._waiting = [
            source_table.take(indices)
            for indices in np.array_split(shuffled_indices, parts)
        ]

    def deliver(self, rows=None):
        """Write the next part, or the given rows, to a staging file and move it into the landing directory."""
        staging_path = self._landing.with_name(
            f"{len(os.listdir(self._landing))}.parquet"
        )
        pq.write_table(self._waiting.pop() if rows is None else rows, staging_path)
        staging_path.rename(self._landing / staging_path.name)


def simulate_crash_before_commit(folder: Path) -> None:
    """Delete the latest commit log entry to simulate a crash between a batch's write and its checkpoint commit."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job right after its first output commit, before the checkpoint commit."""
    original_commit = Output.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("made-up crash")

    def run_until_crash(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Output, "commit", commit_then_fail)
            job(*args)

    return run_until_crash


@pytest.mark.parametrize(("job", "table", "statement"), STREAMING_JOBS, ids=JOB_NAMES)
def test_output_matches_batch_result_across_restarts(
    spark, awkward_dir, tmp_path, crash, job, table, statement
):
    source = IncrementalFileSource(awkward_dir, tmp_path / "data", table, parts=3)
    job_args = (spark, source.data_dir, str(tmp_path / "out"), 1)
    source.deliver()
    assert_matches_sql(job(*job_args), source.data_dir, statement)

    source.deliver()
    source.deliver()
    if job is stream_enrich_observations:
        job(*job_args)
        simulate_crash_before_commit(tmp_path / "out")
    else:
        crash(job, *job_args)
    assert_matches_sql(job(*job_args), awkward_dir, statement)


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
@pytest.mark.parametrize(("job", "table", "statement"), STREAMING_JOBS, ids=JOB_NAMES)
def test_streams_single_file_table(spark, request, folder, job, table, statement):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, folder), folder, statement)


def test_stream_joins_station_lookup_too_large_to_broadcast(
    spark, awkward_dir, as_if_large
):
    assert_matches_sql(
        stream_enrich_observations(spark, awkward_dir),
        awkward_dir,
        final_results_sql.ENRICHED_READINGS,
    )
    statistics_df = stream_region_day_statistics(spark, awkward_dir)
    assert_matches_sql(
        statistics_df, awkward_dir, final_results_sql.REGION_DAY_STATISTICS
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    source = IncrementalFileSource(
        awkward_dir, tmp_path / "data", "observations", parts=2
    )
    job = MeasurementProfileStream(spark, str(tmp_path / "out"))
    source.deliver()
    query = job.start(
        stream_observations(spark, source.data_dir), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        source.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.statistics(), awkward_dir, final_results_sql.MONTHLY_PROFILE)


def test_late_reading_rewrites_only_changed_imputations(spark, awkward_dir, tmp_path):
    def make_readings(*records):
        common_fields = {"station": "Hub", "rain_tomorrow": "No"}
        rows = [
            {"obs_id": obs_id, "obs_date": day, "min_temp": value, **common_fields}
            for obs_id, day, value in records
        ]
        return arrow_table(SCHEMAS["observations"], rows)

    source = IncrementalFileSource(
        awkward_dir, tmp_path / "data", "observations", parts=1
    )
    for batch in (
        [(2, 10, 5.0), (3, 11, None), (4, 13, None), (5, 14, 9.0)],
        [(6, 12, 7.0)],
    ):
        source.deliver(make_readings(*batch))
        imputed_df = stream_imputation_refresh(
            spark, source.data_dir, str(tmp_path / "out")
        )

    assert collect_sorted_rows(imputed_df.select("side").distinct()) == [("train",)]
    assert collect_sorted_rows(imputed_df, "obs_id", "min_temp") == [
        (2, 5),
        (3, 5),
        (4, 7),
        (5, 9),
        (6, 7),
    ]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "out" / "imputed")).latest(), "obs_id"
    ) == [(4,), (6,)]


def test_late_reading_writes_only_affected_month_partitions(
    spark, awkward_dir, tmp_path
):
    source = IncrementalFileSource(
        awkward_dir, tmp_path / "data", "observations", parts=1
    )
    late_reading = {
        "obs_id": 999,
        "station": "Hub",
        "obs_date": date(2022, 7, 2),
        "min_temp": 55.0,
        "rain_tomorrow": "No",
    }
    for rows in (None, arrow_table(SCHEMAS["observations"], [late_reading])):
        source.deliver(rows)
        imputed_df = stream_imputation_refresh(
            spark, source.data_dir, str(tmp_path / "out")
        )
    assert_matches_sql(
        imputed_df, source.data_dir, imputation_sql.MEAN_IMPUTED_READINGS
    )
    written_partitions = (tmp_path / "out").glob(
        "*/table_version=1/attempt=*/table_part=*"
    )
    assert {partition_dir.name for partition_dir in written_partitions} == {
        "table_part=202207"
    }


def test_late_and_unknown_ids_do_not_widen_batch_scan_ranges(spark):
    ids_df = create_dataframe(
        spark,
        "obs_id bigint",
        [(obs_id,) for obs_id in [*range(900_000, 901_000), 17, 2**62, None]],
    )
    assert covering_ranges(ids_df, "obs_id") == [
        (17, 17),
        (900_000, 900_999),
        (2**62, 2**62),
    ]
    assert covering_ranges(ids_df, "obs_id", count=2) == [(17, 900_999), (2**62, 2**62)]


def test_scoring_trains_once_and_scores_each_reading_exactly_once(
    spark, awkward_dir, tmp_path
):
    source = IncrementalFileSource(
        awkward_dir, tmp_path / "data", "observations", parts=1
    )
    source.deliver()
    job_args = (spark, source.data_dir, str(tmp_path / "out"))
    stream_rain_scoring(*job_args)
    unlabelled_rows = [
        {"obs_id": 990, "station": "Hub", "humidity_3pm": 19.0},
        {"obs_id": 991, "station": "Nowhere"},
    ]
    source.deliver(arrow_table(SCHEMAS["observations"], unlabelled_rows))
    stream_rain_scoring(*job_args)
    simulate_crash_before_commit(tmp_path / "out")

    scored_pdf = stream_rain_scoring(*job_args).toPandas().set_index("obs_id")
    assert_predictions_match(
        scored_pdf,
        ExactFit.of(source.data_dir).score_readings(READINGS_WITH_REGION, None),
    )
    assert list(Output(spark, str(tmp_path / "out" / "classifier")).versions()) == [0]


def test_csv_ingest_loads_each_file_exactly_once(
    spark, awkward_dir, empty_dir, tmp_path, crash
):
    (first_name, first_lines), *remaining_files = read_observation_files(
        awkward_dir
    ).items()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job_args = (spark, str(landing_dir), str(tmp_path / "out"), 1)
    assert_matches_sql(
        stream_csv_ingest(*job_args), empty_dir, final_results_sql.DELIVERY_RECEIPTS
    )

    write_files(landing_dir, {first_name: first_lines})
    assert collect_sorted_rows(stream_csv_ingest(*job_args), "file_name") == [
        (first_name,)
    ]

    write_files(landing_dir, dict(remaining_files))
    for name, _ in remaining_files:
        os.utime(landing_dir / name, (10**9, 10**9))
    crash(stream_csv_ingest, *job_args)
    assert_matches_sql(
        stream_csv_ingest(*job_args), awkward_dir, final_results_sql.DELIVERY_RECEIPTS
    )

    delivery_stream = DeliveryStream(spark, str(tmp_path / "out"))
    rejected_sql = f"SELECT * EXCLUDE (line_id) FROM ({deliveries_sql.REJECTED_LINES})"
    assert_matches_sql(
        delivery_stream.readings().drop("line_no"),
        awkward_dir,
        deliveries_sql.TYPED_READINGS,
    )
    assert_matches_sql(delivery_stream.quarantine(), awkward_dir, rejected_sql)
