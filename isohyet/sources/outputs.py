"""Versioned job outputs that are safe across reruns and crashes.

Every write goes to a new folder, ``<path>/table_version=<n>/attempt=<id>``, which becomes visible only
once the version's single commit marker references it. Readers therefore never see partial writes, retried
writes create no duplicates, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isohyet.functions.sqltext import quoted, window_sql, with_sql_columns
from isohyet.sources.files import FileSystem, escape_glob
from isohyet.workspace import write_parquet

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_schema.json"
_PARTITION_COLUMN = "table_part"
_PARTITIONS_FILE = "_parts.json"

# Reserved column names: partition discovery adds these to every stored row.
STORAGE_COLUMNS = (_VERSION_COLUMN, "attempt")


class Output:
    """A named output stored as numbered versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = FileSystem(spark, path)

    def versions(self, only: int | None = None) -> dict[int, str]:
        """Map each committed version to its folder, oldest first. ``only`` restricts the file listing to one version."""
        version_glob = "*" if only is None else only
        markers = self.files.glob(
            f"{escape_glob(self.path)}/{_VERSION_COLUMN}={version_glob}/{_COMMIT_MARKER}/attempt=*"
        )
        matches = (
            re.search(
                rf"/({_VERSION_COLUMN}=(\d+))/{_COMMIT_MARKER}/(attempt=\w+)$", marker
            )
            for marker in markers
        )
        return dict(
            sorted(
                (int(match[2]), f"{self.path}/{match[1]}/{match[3]}")
                for match in matches
            )
        )

    def latest_folder(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self._existing_versions()
        return versions[max(versions)]

    def commit(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Call ``write_fn`` on a new folder, commit it as the next version, and return the folder.

        If ``version`` is given and already committed, it is left unchanged, which makes streaming batch
        replays idempotent. If a concurrent writer commits the next version first, the write is retried.
        """
        committed = self.versions(only=version)
        if version in committed:
            return committed[version]
        target_version = max(committed, default=-1) + 1 if version is None else version
        version_folder = f"{self.path}/{_VERSION_COLUMN}={target_version}"
        attempt = f"attempt={uuid.uuid4().hex}"
        write_fn(f"{version_folder}/{attempt}")
        # The marker is published atomically and only once, because a rename never replaces a non-empty folder.
        self.files.create(f"{version_folder}/_{attempt}/{attempt}")
        self.files.rename(
            f"{version_folder}/_{attempt}", f"{version_folder}/{_COMMIT_MARKER}"
        )
        committed_folder = self._existing_versions(only=target_version)[target_version]
        return (
            committed_folder
            if committed_folder.endswith(attempt)
            else self.commit(write_fn, version)
        )

    def _existing_versions(self, only: int | None = None) -> dict[int, str]:
        versions = self.versions(only)
        if not versions:
            raise FileNotFoundError(
                f"{self.path} has no committed version{'' if only is None else f' {only}'}."
            )
        return versions


class Table(Output):
    """A Parquet output whose versions can be read as snapshots or as appends."""

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Commit ``df`` as a version and return the rows read back from storage.

        ``audit`` is called on the written rows before the commit and can abort it by raising.
        """

        def write_files(folder: str) -> None:
            write_parquet(df, folder, partition_by)
            self.files.write_json(f"{folder}/{_SCHEMA_FILE}", df.schema.jsonValue())
            if audit:
                audit(self._read([folder], df.schema))

        return self._read([self.commit(write_files, version)], df.schema)

    def latest(self) -> DataFrame:
        """Read the latest version."""
        return self._read([self.latest_folder()])

    def previous(self, version: int) -> DataFrame | None:
        """Read ``version - 1``, which must exist. Return ``None`` if ``version`` is 0."""
        return (
            self._read(list(self._existing_versions(only=version - 1).values()))
            if version
            else None
        )

    def appended(self) -> DataFrame:
        """Read the union of all versions."""
        return self._read(list(self._existing_versions().values()))

    def _read(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return self._scan(folders, schema).drop(_VERSION_COLUMN)

    def _scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(
            self.files.read_json(f"{folders[-1]}/{_SCHEMA_FILE}")
        )
        storage_schema = (
            StructType(list(schema.fields))
            .add(_VERSION_COLUMN, "long")
            .add("attempt", "string")
        )
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        return reader.parquet(*map(escape_glob, folders)).selectExpr(
            *map(quoted, schema.names), _VERSION_COLUMN
        )


class KeyedTable(Table):
    """A merge-on-read table with one current row per key, where each version stores only changed rows.

    Rows are partitioned by ``part``, a low-cardinality SQL expression that never changes for a key, such as
    its month. Each version has a manifest of the folders in each partition. A partition that spans
    ``merge_after`` folders is compacted independently. Without ``keys``, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        part: str = "0",
        merge_after: int = 32,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._part = f"coalesce(string({part}), 'none')"
        self._merge_after = merge_after

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Commit new and changed rows and return them as stored. Versions must be consecutive from 0, like batch IDs."""
        manifest = self._parts(version - 1) if version else {}
        to_compact = {
            partition: manifest.pop(partition)
            for partition in list(manifest)
            if len(manifest[partition]) >= self._merge_after
        }
        output_df = with_sql_columns(
            df, {_PARTITION_COLUMN: self._part, "_is_new": "true"}
        )
        if to_compact:
            existing_df = with_sql_columns(
                self._scan_parts(to_compact, output_df.schema), {"_is_new": "false"}
            )
            output_df = self._newest_per_key(
                existing_df.unionByName(
                    with_sql_columns(output_df, {_VERSION_COLUMN: f"{version}L"})
                )
            )

        def write_files(folder: str) -> None:
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
            partitions = (
                path.rpartition("=")[2]
                for path in self.files.glob(
                    f"{escape_glob(folder)}/{_PARTITION_COLUMN}=*"
                )
            )
            manifest_updates = {
                partition: [
                    *manifest.get(partition, []),
                    folder.removeprefix(self.path),
                ]
                for partition in partitions
            }
            self.files.write_json(
                f"{folder}/{_PARTITIONS_FILE}", manifest | manifest_updates
            )
            self.files.write_json(
                f"{folder}/{_SCHEMA_FILE}", output_df.schema.jsonValue()
            )

        return (
            self._read([self.commit(write_files, version)])
            .filter("_is_new")
            .drop(_PARTITION_COLUMN, "_is_new")
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            partition for (partition,) in df.selectExpr(self._part).distinct().collect()
        }

    def current(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Return the latest row per key as of a version. Other partitions are pruned, and single-folder ones need no shuffle."""
        version = max(self._existing_versions()) if version is None else version
        manifest = {
            partition: folders
            for partition, folders in self._parts(version).items()
            if partitions is None or partition in partitions
        }
        result_df = self._read([self._existing_versions(only=version)[version]]).limit(
            0
        )
        if compacted := {
            partition: folders
            for partition, folders in manifest.items()
            if len(folders) == 1
        }:
            result_df = result_df.union(
                self._scan_parts(compacted, result_df.schema).drop(_VERSION_COLUMN)
            )
        if fragmented := {
            partition: folders
            for partition, folders in manifest.items()
            if len(folders) > 1
        }:
            result_df = result_df.union(
                self._newest_per_key(self._scan_parts(fragmented, result_df.schema))
            )
        return result_df.drop(_PARTITION_COLUMN, "_is_new")

    def _parts(self, version: int) -> dict[str, list[str]]:
        return self.files.read_json(
            f"{self._existing_versions(only=version)[version]}/{_PARTITIONS_FILE}"
        )

    def _scan_parts(
        self, manifest: dict[str, list[str]], schema: StructType
    ) -> DataFrame:
        return self._scan(
            [
                f"{self.path}{folder}/{_PARTITION_COLUMN}={partition}"
                for partition in manifest
                for folder in manifest[partition]
            ],
            schema,
        )

    def _newest_per_key(self, versioned_df: DataFrame) -> DataFrame:
        if not self.keys:
            return versioned_df.drop(_VERSION_COLUMN)
        row_number_sql = f"row_number() OVER {window_sql(self.keys, [_VERSION_COLUMN], descending=True)}"
        return (
            with_sql_columns(versioned_df, {"_age": row_number_sql})
            .filter("_age = 1")
            .drop(_VERSION_COLUMN, "_age")
        )
