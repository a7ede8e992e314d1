"""Exact substring deduplication: remove long substrings that repeat in a corpus, using sharded suffix arrays.

1. Texts are split into :mod:`~isohyet.llm.segments`. Only their anchors and digests are shuffled. A window
   with a unique anchor cannot repeat, which rules out most of a corpus without shuffling its text.
2. Each distinct remaining segment is fetched once, with its occurrence count, and partitioned by anchor,
   so identical windows always end up in the same shard.
3. Each shard builds a :mod:`~isohyet.llm.suffix_array`. Adjacent suffixes whose common prefix covers a whole
   window are identical windows, and they are repeats if their total occurrence count is at least two.

A passage shared by very many documents would skew its shard. The segments of such a hot anchor are
processed recursively with longer anchors, up to the full window length.

For word-level deduplication, the same search runs on the texts' :mod:`~isohyet.llm.word_codes`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from isohyet.llm.rows import (
    with_optimizer_barrier,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from isohyet.llm.salting import salted_join, with_group_totals
from isohyet.llm.segments import SEGMENTS_TYPE, split_into_segments
from isohyet.llm.suffix_array import SuffixArray
from isohyet.llm.text import iter_chunks, map_texts, concat_ranges, utf8_bytes
from isohyet.llm.word_codes import CODE_BYTES, encode_words, locate_words
from isohyet.workspace import materialize_columnar

MIN_BYTES = 400
MIN_WORDS = 50

# Average text size per suffix array, and the maximum that a single anchor may contribute to it.
SHARD_BYTES = 262_144

# Factor by which the segments of a hot anchor shrink at each recursion level.
_REFINEMENT = 17
_SEGMENTS_PER_BATCH = 10_000

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMAINDER_TYPE = pa.struct(
    {"spans": _SPANS_TYPE, "kept_bytes": pa.binary(), "kept_text": pa.string()}
)

# Callbacks that encode texts for the search, and map span offsets in the encoded text back to the original.
_EncodeFn = Callable[[list[bytes]], list[bytes]]
_LocateFn = Callable[[bytes, list[int], list[int]], tuple[list[int], list[int]]]


def with_repeats_removed(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` long and also occurs at another position.

    All occurrences are removed, within or across documents, overlapping or not. Adds or replaces
    these columns:

    - ``spans``: the maximal removed ranges, as ``start`` and exclusive ``end`` in UTF-8 bytes;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``kept_text``: the remaining bytes decoded, dropping any character that a span boundary splits.

    Null, empty and shorter texts are unchanged; a null text has empty ``kept_bytes`` and null ``kept_text``.
    Duplicate rows count as repeats of each other. Ids may be null or duplicated, and every row is returned.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    found = _repeated_spans(
        _keyed_texts(documents), min_bytes, anchor_bytes=math.ceil(0.32 * min_bytes)
    )
    return _remove_spans(
        documents, found, locate=lambda _, starts, ends: (starts, ends)
    )


def with_repeated_words_removed(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove every run of at least ``min_words`` words from ``text`` that also occurs at another position.

    Words are split on ASCII whitespace, so matching does not depend on word length or line wrapping.
    Whitespace inside a removed run is removed too, while surrounding whitespace is preserved.
    Output columns and edge cases are the same as for :func:`with_repeats_removed`.
    """
    return _remove_spans(
        documents, _repeated_word_spans(documents, min_words), locate_words
    )


def repeated_word_counts(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Count the words that :func:`with_repeated_words_removed` would remove, without joining the texts back.

    Returns one row of (``key``, ``n_repeated_words``) for each :func:`~isohyet.llm.rows.document_key` with repeats.
    """
    span_words_expr = (
        f"span.end DIV {CODE_BYTES} - (span.start + {CODE_BYTES - 1}) DIV {CODE_BYTES}"
    )
    total_expr = f"aggregate(spans, 0L, (words, span) -> words + {span_words_expr}) AS n_repeated_words"
    return _repeated_word_spans(documents, min_words).selectExpr("key", total_expr)


def _repeated_word_spans(documents: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    window = min_words * CODE_BYTES
    anchor_bytes = math.ceil(0.24 * min_words) * CODE_BYTES
    return _repeated_spans(
        _keyed_texts(documents), window, anchor_bytes=anchor_bytes, encode=encode_words
    )


def _keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("key"),
        utf8_bytes("text").alias("data"),
        lit(1).alias("copies"),
    )


def _remove_spans(
    documents: DataFrame, found: DataFrame, locate: _LocateFn
) -> DataFrame:
    """Remove the ``found`` spans from the documents. Only texts that have a span are sent to the Python UDF."""

    def strip_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
        remainders = [
            None if text is None else _compute_remainder(text, *locate(text, *spans))
            for text, *spans in rows
        ]
        return pa.array(remainders, _REMAINDER_TYPE)

    joined = wrap_rows(documents, key=document_key()).join(found, "key", "left")
    affected_data = when(col("spans").isNotNull(), utf8_bytes("row.text"))
    remainder = arrow_udf(strip_spans, from_arrow_type(_REMAINDER_TYPE))(
        affected_data, "spans.start", "spans.end"
    )
    return unwrap_rows(
        joined.withColumn("cut", with_optimizer_barrier(remainder)),
        spans=coalesce("cut.spans", array()),
        kept_bytes=coalesce("cut.kept_bytes", utf8_bytes("row.text")),
        kept_text=coalesce("cut.kept_text", "row.text"),
    )


def _repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, encode: _EncodeFn = list
) -> DataFrame:
    """Find and materialize the ``spans`` covered by repeated windows in rows of (``key``, ``data``, ``copies``)."""
    candidates = materialize_columnar(
        _candidate_segments(texts, window, anchor_bytes, encode)
    )
    segments = materialize_columnar(
        _fetch_distinct_segments(candidates, texts, window, encode)
    )
    sizes = dict(
        segments.groupBy("crowded").agg(F.sum(col("windows") + window)).collect()
    )

    num_shards = max(1, math.ceil(sizes.get(False, 0) / SHARD_BYTES))
    sharded = (
        segments.where("NOT crowded")
        .withColumn("shard", pmod("anchor", lit(num_shards)))
        .groupBy("shard")
    )
    found = sharded.applyInArrow(
        lambda shard: _search_shard(shard, window),
        "key binary, start bigint, end bigint",
    )
    found = materialize_columnar(found)
    if True in sizes:
        skewed = segments.where("crowded").selectExpr("digest AS key", "data", "copies")
        next_length = window - (window - anchor_bytes) // _REFINEMENT
        found = found.union(
            _repeated_spans(skewed, window, anchor_bytes=next_length).select(
                "key", inline("spans")
            )
        )

    joined = salted_join(
        candidates, found.toDF("digest", "low", "high"), "digest", _place()
    )
    return materialize_columnar(
        _merge_spans(
            joined.selectExpr("key", "start + low AS start", "start + high AS end")
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent ``spans``.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    sorted_df = spans.groupBy("key").agg(
        *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
    )
    merged_df = sorted_df.selectExpr(
        "key",
        "filter(start, (at, i) -> coalesce(at > get(end, i - 1), true)) AS start",
        "filter(end, (at, i) -> coalesce(at < get(start, i + 1), true)) AS end",
    )
    return merged_df.select("key", arrays_zip("start", "end").alias("spans"))


def _place() -> Column:
    return struct("key", "start")


def _candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int, encode: _EncodeFn
) -> DataFrame:
    """Return the segments that may contain a repeat, flagged ``crowded`` if their anchor would overload a shard."""
    split = map_texts(
        "data",
        lambda chunk: split_into_segments(encode(chunk), window, anchor_bytes),
        SEGMENTS_TYPE,
    )
    segments = materialize_columnar(texts.select("key", "copies", inline(split)))
    segments = segments.selectExpr(
        "*", "copies + int(periodic) AS sightings", f"windows + {window} AS size"
    )
    totals = with_group_totals(
        segments, "anchor", _place(), seen=(F.sum, "sightings"), load=(F.sum, "size")
    )
    # An anchor as long as the window has only one distinct segment, however often it occurs.
    is_skewed = (col("load") > SHARD_BYTES) & lit(anchor_bytes < window)
    return totals.where("seen > 1").select(
        "key",
        "copies",
        "start",
        "windows",
        "anchor",
        "digest",
        is_skewed.alias("crowded"),
    )


def _fetch_distinct_segments(
    candidates: DataFrame, texts: DataFrame, window: int, encode: _EncodeFn
) -> DataFrame:
    """Return one row per distinct segment, with its bytes and its total occurrence count."""
    representative = F.min(
        struct("key", "start", "windows", "anchor", "crowded")
    ).alias("example")
    distinct_df = candidates.groupBy("digest").agg(
        representative, F.sum("copies").alias("copies")
    )
    request = struct(
        "example.start",
        "digest",
        "example.anchor",
        "example.windows",
        "copies",
        "example.crowded",
    )
    requests = distinct_df.groupBy("example.key").agg(
        collect_list(request).alias("requests")
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [
                memoryview(text)
                for chunk in iter_chunks(batch["data"])
                for text in encode(chunk)
            ]
            segments = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
            segments = segments.append_column(
                "owner", batch["requests"].value_parent_indices()
            )
            for offset in range(0, len(segments), _SEGMENTS_PER_BATCH):
                sub_batch = segments.slice(offset, _SEGMENTS_PER_BATCH)
                locations = zip(
                    *(
                        sub_batch[name].to_numpy().tolist()
                        for name in ("owner", "start", "windows")
                    )
                )
                content = [
                    data[row][start : start + num_windows + window - 1]
                    for row, start, num_windows in locations
                ]
                yield sub_batch.drop_columns(["start", "owner"]).append_column(
                    "data", pa.array(content, pa.binary())
                )

    schema = "digest binary, anchor bigint, windows int, copies bigint, crowded boolean, data binary"
    return (
        texts.join(requests, "key")
        .select("data", "requests")
        .mapInArrow(slice_texts, schema)
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans covered by repeated windows in each segment of a shard."""
    window_counts = shard["windows"].to_numpy().astype(np.int64)
    # The separator byte stops runs of window starts from merging across segments, even for one-byte windows.
    text = b"\x00".join(shard["data"].to_pylist())
    segment_starts = np.cumsum(window_counts + window) - (window_counts + window)
    suffixes = SuffixArray(
        text, concat_ranges(segment_starts, window_counts), depth=window
    )

    group_ids = np.cumsum(suffixes.common_prefixes() < window)
    copies = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2).astype(np.uint8),
        window_counts + window,
    )
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffixes.order] = (
        np.bincount(group_ids, weights=copies[suffixes.order])[group_ids] > 1
    )

    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    row_ids = np.searchsorted(segment_starts, starts, "right") - 1
    offset = segment_starts[row_ids]
    return pa.table(
        {
            "key": shard["digest"].take(row_ids),
            "start": starts - offset,
            "end": ends - offset + window - 1,
        }
    )


def _compute_remainder(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[list[tuple[int, int]], bytes, str]:
    """Return the spans and the text remaining after their removal, both as bytes and as a string."""
    pieces = [
        text[prev_end:next_start]
        for prev_end, next_start in zip([0, *ends], [*starts, None], strict=True)
    ]
    return (
        list(zip(starts, ends)),
        b"".join(pieces),
        "".join(piece.decode(errors="ignore") for piece in pieces),
    )
