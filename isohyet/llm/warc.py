"""Indexed WARC archives with random-access reads.

Writing produces a Parquet index with each record's file, offset, length, URL and digest. Readers
filter the index like any other table, and only the byte ranges of the selected records are fetched.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from isohyet.llm.salting import salted_join, with_group_totals
from isohyet.llm.text import utf8_bytes
from isohyet.llm.warc_records import (
    Capture,
    decode_capture,
    encode_capture,
    encode_warcinfo,
)
from isohyet.sources.files import FileSystem
from isohyet.sources.outputs import Table
from isohyet.workspace import materialize_columnar

# Smaller payloads are not deduplicated: storing them again is cheaper than a revisit reference.
MIN_REVISIT_BYTES = 100

# Roll over to a new archive file at this many bytes or records.
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 100_000

# Input split size per task, maximum size of a coalesced read, and maximum gap between coalesced ranges.
SPLIT_BYTES = 16 << 20
READ_BYTES = 4 << 20
GAP_BYTES = 256 << 10

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {**_RECORD_FIELDS, "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema({**_RECORD_FIELDS, "payload": pa.binary()})


class ByteRange(NamedTuple):
    """The start and end offsets of a record in its archive."""

    start: int
    end: int


class WarcCollection:
    """A directory of ``archives`` and their ``index``, on a file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self._index = Table(spark, f"{folder}/index")
        self._archives = FileSystem(spark, folder).uri(f"{folder}/archives")

    def write(self, pages: DataFrame, captured_at: datetime | None = None) -> DataFrame:
        """Append a record for each ``(page_id, url, html)`` row and return the new index rows.

        Identical payloads of at least 100 bytes are deduplicated: the smallest id becomes the response and
        the others become revisits. Null html is written as an empty payload. A row with a null id is always
        a response, duplicate rows each get a record, and other columns are ignored.

        Each task attempt writes its own files, and the index is committed last. Orphaned files from failed
        attempts are never indexed and therefore never read.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        captures_df = pages.select(
            col("page_id").cast("bigint"), make_valid_utf8("url"), utf8_bytes("html")
        )
        captures_df = captures_df.toDF("page_id", "url", "payload").withColumn(
            "digest", sha2("payload", 256)
        )
        records_df = captures_df.join(
            _find_revisits(captures_df), ["page_id", "digest"], "left"
        )
        writer = partial(_write_archives, folder=self._archives, date=date)
        return self._index.write(
            records_df.mapInArrow(writer, from_arrow_schema(_INDEX_SCHEMA))
        )

    def index(self) -> DataFrame:
        """Return one row per written record: the columns of :meth:`read`, with its location instead of the payload."""
        return self._index.appended()

    def read(self, index_df: DataFrame) -> DataFrame:
        """Fetch the records for the given index rows. All returned values are parsed from the archives.

        The columns match the fields of :class:`~isohyet.llm.warc_records.Record`.
        """
        locations_df = index_df.selectExpr(
            "file", "offset", "length", f"offset DIV {SPLIT_BYTES} AS split"
        )
        # The index is much smaller than the data it references, so derive the partition count from the bytes to read.
        total_bytes = locations_df.agg(F.sum("length")).collect()[0][0] or 0
        num_partitions = max(
            math.ceil(total_bytes / SPLIT_BYTES),
            index_df.sparkSession.sparkContext.defaultParallelism,
        )
        sorted_df = locations_df.repartition(
            num_partitions, "file", "split"
        ).sortWithinPartitions("file", "offset")
        return sorted_df.mapInArrow(
            partial(_read_archives, folder=self._archives),
            from_arrow_schema(_RECORDS_SCHEMA),
        )

    def read_payloads(self, index_df: DataFrame) -> DataFrame:
        """Add the full ``payload`` to the given index rows, resolving revisits. Each distinct payload is read once."""
        responses_df = self.index().where("record_type = 'response'")
        locations_df = responses_df.groupBy("payload_digest").agg(
            F.min(struct("file", "offset", "length")).alias("place")
        )
        to_read_df = locations_df.join(
            index_df.select("payload_digest").distinct(), "payload_digest"
        ).select("place.*")
        payloads_df = self.read(materialize_columnar(to_read_df)).select(
            "payload_digest", "payload"
        )
        return salted_join(
            index_df, payloads_df, "payload_digest", struct("file", "offset")
        )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Group nearby sorted byte ranges so that each group can be fetched in a single read."""
    group: list[ByteRange] = []
    for byte_range in ranges:
        if group and (
            byte_range.start - group[-1].end > GAP_BYTES
            or byte_range.end - group[0].start > READ_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _find_revisits(captures_df: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``digest`` and ``original`` of each revisit, without shuffling payloads."""
    eligible_df = captures_df.where(
        f"page_id IS NOT NULL AND length(payload) >= {MIN_REVISIT_BYTES}"
    )
    pages = materialize_columnar(
        eligible_df.selectExpr("digest", "struct(page_id, url) AS page")
    )
    with_original_df = with_group_totals(
        pages, "digest", "page", original=(F.min, "page")
    )
    revisits_df = with_original_df.where("page.page_id > original.page_id").select(
        "page.page_id", "digest", "original"
    )
    return materialize_columnar(revisits_df.distinct())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root)
    pages = _rows(batches)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        with fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=READ_BYTES
        ) as archive:
            offset = archive.write(encode_warcinfo(file_name, date))
            for page in chain([first_page], pages):
                entry = _write_record(archive, page, date) | {
                    "file": file_name,
                    "offset": offset,
                }
                entries.append(entry)
                offset += entry["length"]
                if offset >= ARCHIVE_BYTES or len(entries) >= ARCHIVE_RECORDS:
                    break
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _write_record(archive: pa.NativeFile, page: dict, date: str) -> dict:
    capture = Capture(page["page_id"], page["url"], page["digest"])
    original = page["original"] and Capture(**page["original"], digest=capture.digest)
    return {
        "page_id": capture.page_id,
        "url": capture.url,
        "record_type": "revisit" if original else "response",
        "refers_to": original and original.page_id,
        "payload_bytes": len(page["payload"]),
        "payload_digest": capture.digest,
        "length": archive.write(
            encode_capture(capture, page["payload"], date, original)
        ),
    }


def _read_archives(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    for file_name, entries in groupby(_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{root}/{file_name}") as archive:
            for group in coalesce_ranges(
                ByteRange(entry["offset"], entry["offset"] + entry["length"])
                for entry in entries
            ):
                base_offset = group[0].start
                data = archive.read_at(group[-1].end - base_offset, base_offset)
                records = [
                    decode_capture(
                        data[start - base_offset : end - base_offset]
                    )._asdict()
                    for start, end in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
