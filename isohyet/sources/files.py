"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI that Spark reports for a path."""
        return (
            self._path(self._files.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def rename(self, path: str, target: str) -> None:
        """Rename a folder atomically. An existing target keeps its contents, and the source may be moved inside it."""
        self._files.rename(self._path(path), self._path(target))

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a new file, raising an error if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Write a small JSON document to a new file."""
        self.create(path, json.dumps(document, indent=1).encode())

    def read_json(self, path: str) -> Any:
        """Read a JSON document written by :meth:`write_json`."""
        stream = self._files.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Return SQL for a row's source file path relative to ``folder``, or the file name if ``folder`` is that file."""
    prefix = FileSystem(spark, folder).uri(folder).rstrip("/") + "/"
    encoded_path_sql = f"coalesce(nullif(substr(_metadata.file_path, {len(prefix) + 1}), ''), _metadata.file_name)"
    return f"url_decode(replace({encoded_path_sql}, '+', '%2B'))"
