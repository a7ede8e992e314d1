"""Tests for writing WARC archives and reading selected records back. The pages are synthetic test data."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from isohyet.llm import jobs, warc
from isohyet.llm.warc import ByteRange, WarcCollection, coalesce_ranges
from isohyet.llm.warc_records import Capture, decode_capture, encode_capture
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.support.comparison import assert_matches_sql
from tests.support.frames import create_dataframe, collect_sorted_rows

COPIED, SMALL = "é" * 50, "x" * 99
PAGES = [
    (9, "http://a.test/9", COPIED),
    (3, "http://a.test/3", COPIED),
    (4, None, COPIED),
    (4, None, COPIED),
    (None, "http://a.test/none", COPIED),
    (5, "http://a.test/5", SMALL),
    (6, "http://a.test/6", SMALL),
    (7, "http://a.test/a b\r\nWARC-Type: revisit", None),
    (8, "", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (0, "http://a.test/long", generate_text(1, 100_000)),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Write ``PAGES`` with at most two records per archive and return the output directory and the collection."""
    output_dir = tmp_path_factory.mktemp("warc") / "odd name%20"
    collection = WarcCollection(spark, str(output_dir))
    pages_df = with_conflicting_columns(
        create_dataframe(spark, "page_id bigint, url string, html string", PAGES)
    ).coalesce(2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "ARCHIVE_RECORDS", 2)
        collection.write(pages_df, datetime(2024, 5, 6, tzinfo=UTC))
    return output_dir, collection


def test_archive_pages_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, data_dir), data_dir, jobs.ARCHIVED_RECORDS_SQL
    )


def test_duplicates_become_revisit_records_referring_to_smallest_id(archived):
    _, collection = archived
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (4, 9)
        record_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(
        collection.read(collection.index()), *columns
    ) == sort_rows(expected)


def test_read_payloads_returns_full_payload_for_selected_records(archived):
    _, collection = archived
    selected_df = collection.read_payloads(
        collection.index().filter("url IN ('http://a.test/9', 'http://a.test/6')")
    )
    assert collect_sorted_rows(selected_df, "page_id", "payload") == [
        (6, SMALL.encode()),
        (9, COPIED.encode()),
    ]


def test_archives_parse_sequentially_as_standard_warc(archived):
    output_dir, collection = archived
    headers = []
    for archive in (output_dir / "archives").iterdir():
        remaining = gzip.decompress(archive.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            assert remaining[int(headers[-1]["Content-Length"]) :].startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert [
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [True] * 3
    assert {header["WARC-Date"] for header in headers} == {"2024-05-06T00:00:00Z"}
    assert (
        max(count for _, count in collection.index().groupBy("file").count().collect())
        == 2
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    max_gap = warc.GAP_BYTES
    max_read_bytes = warc.READ_BYTES
    nearby_ranges = [
        ByteRange(0, 10),
        ByteRange(10, 20),
        ByteRange(20 + max_gap, 30 + max_gap),
    ]
    distant_range = ByteRange(31 + 2 * max_gap, 40 + 2 * max_gap)
    oversized_range = ByteRange(40 + 2 * max_gap, 2 * max_read_bytes)
    assert list(coalesce_ranges([*nearby_ranges, distant_range, oversized_range])) == [
        nearby_ranges,
        [distant_range],
        [oversized_range],
    ]
    assert not list(coalesce_ranges([]))


def test_decoding_corrupt_record_raises():
    gzip_member = bytearray(
        encode_capture(
            Capture(1, "http://a.test/", "00"), b"payload", "2024-05-06T00:00:00Z"
        )
    )
    gzip_member[len(gzip_member) // 2] ^= 1
    with pytest.raises((gzip.BadGzipFile, zlib.error, EOFError)):
        decode_capture(bytes(gzip_member))
