"""Tests that per-task memory use and input size stay bounded as tables grow."""

from unittest.mock import Mock

import pytest

from isohyet import workspace
from isohyet.cli import discover_all_jobs
from isohyet.operators import logistic, profiling
from isohyet.plans.enrichment import enrich_observations
from isohyet.plans.profiling import profile_observations
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations, stream_observations
from isohyet.streaming.enrichment import EnrichmentStream
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import enrich
from tests.support import made_up_tables
from tests.support.frames import session_settings, collect_sorted_rows
from tests.support.stages import collect_stage_metrics

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
SINGLE_CORE_CONF = {MIN_PARTITION_NUM_KEY: "1", "spark.sql.files.openCostInBytes": "1"}


def test_fit_scales_task_count_with_input_without_shuffle(spark, monkeypatch):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(500 * num_tasks, numPartitions=1).selectExpr(
        "sin(id) AS x", "int(sin(id) > cos(7 * id)) AS label"
    )
    monkeypatch.setattr(workspace, "ROW_GROUP_ROWS", 100)
    monkeypatch.setattr(logistic, "MATRIX_BYTES_PER_TASK", 500 * 3 * 8)
    materialized_df = workspace.materialize_columnar(
        df.selectExpr("*", "'train' AS side"), ["side"]
    )
    models = [logistic.fit_balanced(df, ["x"], "label")]
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        stages = collect_stage_metrics(
            spark,
            lambda: models.append(
                logistic.fit_balanced(materialized_df, ["x"], "label")
            ),
        )
        with workspace.raised_setting(spark, MIN_PARTITION_NUM_KEY, num_tasks):
            partition_counts = (
                materialized_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
                .collect()
            )
    assert (
        max(stage.tasks for stage in stages if "RDDLossFunction" in stage.name)
        >= num_tasks
    )
    assert max(row["count"] for row in partition_counts) < 1_000
    assert max(stage.shuffled_rows for stage in stages) <= 2 * num_tasks
    assert models[1].coefficients == pytest.approx(models[0].coefficients)
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_overlapping_conf_overrides_restore_when_exited_out_of_order(spark):
    with session_settings(spark, {MIN_PARTITION_NUM_KEY: "5"}):
        overrides = [
            workspace.raised_setting(spark, MIN_PARTITION_NUM_KEY, minimum)
            for minimum in (9, 7, 2)
        ]
        observed_values = []
        for override in overrides:
            override.__enter__()
        for override in overrides:
            observed_values.append(spark.conf.get(MIN_PARTITION_NUM_KEY))
            override.__exit__(None, None, None)
        assert [*observed_values, spark.conf.get(MIN_PARTITION_NUM_KEY)] == [
            "9",
            "7",
            "5",
            "5",
        ]


def test_partitioned_writes_do_not_buffer_rows(spark, tmp_path):
    df = spark.range(5_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'test' WHEN 1 THEN 'train' END AS side"
    )
    writers = (Table(spark, str(tmp_path)).write, workspace.materialize_columnar)
    written_dfs = []
    stages = collect_stage_metrics(
        spark,
        lambda: written_dfs.extend(
            write(df, partition_by=["side"]) for write in writers
        ),
    )
    assert [stage.memory_bytes for stage in stages] == [0, 0]
    assert [collect_sorted_rows(written_df) for written_df in written_dfs] == [
        collect_sorted_rows(df)
    ] * 2
    assert all(
        "/side=" in path
        for written_df in written_dfs
        for path in written_df.inputFiles()
    )


def test_duplicate_count_uses_small_tasks_and_does_not_shuffle_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "COMPARED_ROWS_PER_TASK", 200)
    signed_zero_expr = "CASE WHEN id % 3 = 0 OR id >= 6000 THEN NULL WHEN id < 3000 THEN 0D ELSE double('-0.0') END AS zero"
    df = spark.range(10_000).selectExpr(
        "if(id < 6000, string(id % 3000), NULL) AS name", signed_zero_expr
    )
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(profiling.count_duplicates(df, df.columns))
        ),
    )
    assert actual == [(10_000, 3_001, 6_999)]
    # Allow a range because a few other rows hash to the same bucket as the hot key.
    (shuffle_stage,) = [
        stage for stage in stages if 5_990 <= stage.shuffled_rows <= 6_000
    ]
    assert shuffle_stage.memory_bytes == 0
    assert max(stage.tasks for stage in stages) >= 50


def test_stream_writes_backlog_without_buffering(spark, awkward_dir, tmp_path):
    class QueryCapturingStream(EnrichmentStream):
        def start(self, stream, every=None):
            self.query = super().start(stream, every)
            return self.query

    job = QueryCapturingStream(
        spark, str(tmp_path), StationLookup.read_with_regions(spark, awkward_dir)
    )
    readings_df = stream_observations(spark, awkward_dir)

    def run_with_file_sink():
        job.catch_up(readings_df)
        return job.query.runId

    def run_with_noop_sink():
        query = (
            job.screen(readings_df)
            .writeStream.format("noop")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query.runId

    assert (
        collect_stage_metrics(spark, run_with_file_sink)[-1].memory_bytes
        == collect_stage_metrics(spark, run_with_noop_sink)[-1].memory_bytes
    )
    assert {path.name for path in tmp_path.glob("enriched/outcome=*")} == {
        "outcome=accepted",
        "outcome=quarantined",
    }


def test_enriched_write_uses_no_more_memory_than_lookup_join(spark, awkward_dir):
    enriched_df = enrich(
        read_observations(spark, awkward_dir),
        StationLookup.read_with_regions(spark, awkward_dir),
    )
    *_, join_stage = collect_stage_metrics(
        spark, enriched_df.write.format("noop").mode("append").save
    )
    stages = collect_stage_metrics(
        spark, lambda: enrich_observations(spark, awkward_dir)
    )
    (write_stage,) = [stage for stage in stages if stage.written_rows]
    assert write_stage.memory_bytes <= join_stage.memory_bytes


def test_profile_counts_duplicates_in_small_tasks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(profiling, "COMPARED_ROWS_PER_TASK", 5)
    stages = collect_stage_metrics(
        spark, lambda: profile_observations(spark, awkward_dir, str(tmp_path))
    )
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/repeated_readings").latest()
    ) == [(525, 500, 25)]
    assert max(stage.tasks for stage in stages) >= 105


def test_profile_shuffle_bounds_rows_per_scan_task(spark, tmp_path, monkeypatch):
    data_dir = made_up_tables.write(
        tmp_path / "tables", made_up_tables.awkward(), row_group_rows=5
    )
    monkeypatch.setattr(workspace, "SCANNED_ROWS_PER_TASK", 15)
    with session_settings(spark, SINGLE_CORE_CONF):
        stages = collect_stage_metrics(
            spark, lambda: profile_observations(spark, data_dir, str(tmp_path))
        )
        assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "1"
    (shuffle_stage,) = [stage for stage in stages if stage.shuffled_rows == 525]
    assert (
        shuffle_stage.shuffled_rows / shuffle_stage.tasks
        <= workspace.SCANNED_ROWS_PER_TASK
    )
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/repeated_readings").latest()
    ) == [(525, 500, 25)]


def test_non_broadcast_lookup_join_bounds_rows_per_scan_task(
    spark, tmp_path, monkeypatch
):
    tables, actual = made_up_tables.awkward(), []
    labelled_count = sum(
        reading["rain_tomorrow"] is not None for reading in tables["observations"]
    )
    data_dir = made_up_tables.write(tmp_path, tables, row_group_rows=5)
    expected = collect_sorted_rows(enrich_observations(spark, data_dir))
    monkeypatch.setattr(workspace, "SCANNED_ROWS_PER_TASK", 15)
    with session_settings(
        spark, {**SINGLE_CORE_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        stages = collect_stage_metrics(
            spark,
            lambda: actual.extend(
                collect_sorted_rows(enrich_observations(spark, data_dir))
            ),
        )
        assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "1"
    (shuffle_stage,) = [
        stage for stage in stages if stage.shuffled_rows == labelled_count
    ]
    assert (
        shuffle_stage.shuffled_rows / shuffle_stage.tasks
        <= workspace.SCANNED_ROWS_PER_TASK
    )
    assert actual == expected


@pytest.mark.parametrize(
    "job",
    [
        "rain_forecast_backtest",
        "predict_rain_holdout",
        "rain_threshold_curve",
        "score_new_deliveries",
        "stream_rain_scoring",
        "train_rain_classifier",
    ],
)
def test_training_job_passes_small_partitions_to_solver(
    spark, tmp_path, monkeypatch, job
):
    tables = made_up_tables.awkward()
    for reading in tables["observations"][::4]:
        reading["obs_date"] = reading["obs_date"] and reading["obs_date"].replace(
            year=2023
        )
    partition_sizes = []

    def record_partition_sizes_and_abort(training_df):
        partition_counts_df = (
            training_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(row["count"] for row in partition_counts_df.collect())
        raise InterruptedError

    monkeypatch.setattr(workspace, "ROW_GROUP_ROWS", 5)
    monkeypatch.setattr(logistic, "MATRIX_BYTES_PER_TASK", 800)
    monkeypatch.setattr(
        logistic.LogisticRegression,
        "fit",
        Mock(side_effect=record_partition_sizes_and_abort),
    )
    single_core_conf = {
        MIN_PARTITION_NUM_KEY: "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, single_core_conf), pytest.raises(InterruptedError):
        discover_all_jobs()[job](spark, made_up_tables.write(tmp_path, tables))
    assert sum(partition_sizes) > 100
    assert max(partition_sizes) <= 3 * workspace.ROW_GROUP_ROWS
