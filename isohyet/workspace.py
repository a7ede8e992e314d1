"""Utilities for persisting intermediate results and running independent steps concurrently.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so completed
work survives executor loss.
"""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A scan cannot split a Parquet row group, and each open file buffers a full row group in memory.
ROW_GROUP_ROWS = 100_000

# Target number of rows per scan task in stages that shuffle full rows.
SCANNED_ROWS_PER_TASK = 500_000

# Once a task has seen this many table partitions, it sorts its remaining rows instead of opening more files.
_MAX_OPEN_FILES = 32


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="isohyet-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute an aggregate or dimension table once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(
    rows: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for large tables that benefit from column pruning."""
    spark = rows.sparkSession
    path = resolve_job_folder(spark, "intermediate")
    write_parquet(rows, path, partition_by, codec)
    return spark.read.schema(rows.schema).parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Write a new Parquet dataset. Partitioned writes limit row groups to :data:`ROW_GROUP_ROWS` rows."""
    if not partition_by:
        rows.write.parquet(path, compression=codec)
        return
    writer = rows.write.partitionBy(*partition_by).option(
        "parquet.block.row.count.limit", ROW_GROUP_ROWS
    )
    with unsorted_writes(rows.sparkSession):
        writer.parquet(path, compression=codec)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent per-partition writers to avoid the default sort, which buffers or spills all of a task's rows."""
    return raised_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


def limit_scan_partition_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Split the scan of a table with ``row_count`` rows into tasks of about :data:`SCANNED_ROWS_PER_TASK` rows.

    A task that shuffles to more than 200 partitions buffers all its rows, at over ten times their size on disk.
    """
    num_tasks = max(
        math.ceil(row_count / SCANNED_ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return raised_setting(spark, "spark.sql.files.minPartitionNum", num_tasks)


@contextmanager
def raised_setting(spark: SparkSession, name: str, least: int) -> Iterator[None]:
    """Temporarily raise a session config to ``least`` or above, restoring it when the last step using it exits.

    The change is visible to concurrent steps, so only use this for configs that cannot affect results.
    """

    def update_conf() -> None:
        if requested_minimums or original_value is not None:
            spark.conf.set(name, max([int(original_value or 0), *requested_minimums]))
        else:
            spark.conf.unset(name)

    # Track each config's original value and requested minimums. Stored on the session because modules get pickled.
    lock, overrides = vars(spark).setdefault(
        "_isohyet_raised_settings", (threading.Lock(), {})
    )
    with lock:
        original_value, requested_minimums = overrides.setdefault(
            name, (spark.conf.get(name, None), [])
        )
        requested_minimums.append(least)
        update_conf()
    try:
        yield
    finally:
        with lock:
            requested_minimums.remove(least)
            if not requested_minimums:
                del overrides[name]
            update_conf()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
