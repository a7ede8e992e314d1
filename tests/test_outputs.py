"""Tests for write-once output tables and the shared working directory."""

from types import SimpleNamespace

import pytest

from isohyet import workspace
from isohyet.sources.outputs import KeyedTable, Table
from tests.support.frames import (
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name]" / "table"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_dataframe(spark, "kind string, value int", pairs)


def test_versions_can_be_read_as_snapshots_or_appends(table, rows):
    table.write(rows(("a", 1), ("b", 1), (None, 1)))
    table.write(rows(("b", 2), (None, 2)))
    assert collect_sorted_rows(table.latest()) == [(None, 2), ("b", 2)]
    assert table.appended().count() == 5
    assert table.previous(1).count() == 3
    assert table.previous(0) is None


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["kind"], merge_after=2)
    expected = {}
    for version, keys in enumerate(
        [["a", "b", None], ["b", None], ["c"], ["a"], ["c"]]
    ):
        table.upsert(rows(*((key, version) for key in keys)), version)
        expected.update(dict.fromkeys(keys, version))
        assert collect_sorted_rows(table.current()) == collect_sorted_rows(
            rows(*expected.items())
        )
    assert collect_sorted_rows(table.latest(), "kind", "value") == collect_sorted_rows(
        table.current()
    )


def test_compaction_rewrites_only_frequently_updated_partitions(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), ["kind"], part="ascii(kind)", merge_after=2
    )
    for version, keys in enumerate([["a1", "a2", "b", None], ["a1"], ["c"]]):
        updates_df = rows(*((key, version) for key in keys))
        assert collect_sorted_rows(
            table.upsert(updates_df, version)
        ) == collect_sorted_rows(updates_df)
    assert collect_sorted_rows(table.latest(), "kind", "value") == [
        ("a1", 1),
        ("a2", 0),
        ("c", 2),
    ]
    unchanged_df = table.current(table.parts_of(rows(("b", 0), (None, 0))))
    assert collect_sorted_rows(unchanged_df) == [
        (None, 0),
        ("b", 0),
    ] and "Exchange" not in get_physical_plan(unchanged_df)


def test_slower_concurrent_writer_commits_next_version(table, rows):
    def commit_competing_write(_):
        if not table.versions():
            table.write(rows(("quick", 1)))

    table.write(rows(("slow", 2)), audit=commit_competing_write)
    assert collect_sorted_rows(table.appended()) == [("quick", 1), ("slow", 2)]
    assert collect_sorted_rows(table.latest()) == [("slow", 2)]


def test_committed_version_is_not_overwritten(table, rows):
    table.write(rows(("a", 1)), version=10)
    table.write(rows(("a", 9)), version=9)
    assert (
        collect_sorted_rows(table.write(rows(("a", 2)), version=10))
        == collect_sorted_rows(table.latest())
        == [("a", 1)]
    )


def test_write_is_not_committed_when_audit_fails(table, rows):
    def fail_audit(staged_df):
        raise ValueError(f"{staged_df.count()} rows are not enough")

    with pytest.raises(ValueError, match="1 rows"):
        table.write(rows(("a", 1)), audit=fail_audit)
    with pytest.raises(FileNotFoundError):
        table.latest()
    table.write(rows(("a", 2)))
    assert collect_sorted_rows(table.appended()) == [("a", 2)]


def test_partitioned_versions_preserve_schema_when_empty(table, rows):
    assert table.write(rows(), partition_by=["kind"]).dtypes == [
        ("kind", "string"),
        ("value", "int"),
    ]
    table.write(rows(("a", 1)), partition_by=["kind"])
    assert collect_sorted_rows(table.appended()) == [("a", 1)]


def test_job_folders_are_unique_and_under_shared_folder(spark):
    first_path, second_path = (
        workspace.resolve_job_folder(spark, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(workspace.get_shared_folder(spark))


def mock_session_without_checkpoint_dir(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
        ),
        checkpoint_dirs,
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_session_without_checkpoint_dir(
        "yarn", "hdfs:///shared"
    )
    assert (
        [workspace.get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    session, checkpoint_dirs = mock_session_without_checkpoint_dir("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
    assert not checkpoint_dirs


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
