"""Helpers for collecting per-stage Spark task, memory, shuffle and output metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Metrics for an executed stage, summed over its tasks."""

    name: str
    tasks: int
    memory_bytes: int
    shuffled_rows: int
    written_rows: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return its stage metrics. If it starts a streaming query, it must return the query's run ID."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(
        result if isinstance(result, str) else job_group
    )
    stage_ids = sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )
    # In a long-running session the status store evicts skipped stages first, so some IDs may have no stage info.
    stage_attempts = map(
        store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return [
        StageMetrics(
            s.name(),
            s.numCompleteTasks(),
            s.peakExecutionMemory(),
            s.shuffleWriteRecords(),
            s.outputRecords(),
        )
        for s in stage_attempts
        if s.numCompleteTasks()
    ]
