"""Packing of token pieces into training sequences with the sum-of-squares bin packing heuristic."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from isohyet.llm.rows import unwrap_rows, wrap_rows
from isohyet.llm.token_pieces import SEQUENCE_TOKENS
from isohyet.workspace import materialize_columnar

# Average number of pieces per shard. Larger shards would barely improve packing efficiency.
SHARD_PIECES = 16_384


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``, keeping all columns.

    Pieces are never split and are contiguous from offset 0 within each sequence. They are hash-partitioned
    into shards and streamed through a :class:`SumOfSquaresPacker`, longest first with ties broken by id,
    so the result does not depend on the input's partitioning. Null and duplicate ids are packed like
    any others. A length that is null or not between 1 and ``max_tokens`` raises an error.
    """
    sort_key = struct((-col("length")).alias("shortness"), "doc_id", "piece")
    # Token ids have many zero bytes but few long repeats, so they need a codec with entropy coding.
    df = materialize_columnar(
        wrap_rows(pieces, length=col("length").cast("bigint"), order=sort_key),
        codec="zstd",
    )
    num_shards = max(1, math.ceil(df.count() / SHARD_PIECES))
    sharded_df = df.withColumn(
        "shard", pmod(xxhash64("order"), lit(num_shards)).cast("int")
    )
    sorted_df = (
        sharded_df.repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "order")
        .drop("order")
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current_shard = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    packer = SumOfSquaresPacker(max_tokens)
                    current_shard = shard
                sequence, offset = packer.place(length)
                placements.append((sequence * num_shards + shard, offset))
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(sorted_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return unwrap_rows(
        sorted_df.mapInArrow(pack_batches, schema),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``offsets`` and ``doc_ids`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared counts of open sequences per gap (remaining capacity).

    This keeps a few sequences open at many different gap sizes, so most later pieces fill one exactly.
    Ties go to the tightest fit. A new sequence is opened only if none has room, since any gaps left
    at the end of the input are wasted.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence enters or leaves each gap size. Full sequences are excluded.
        self._arriving = np.array([0.0, *[1.0] * capacity])
        self._leaving = np.full(capacity + 1, np.inf)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset in it."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {self._capacity} tokens."
            )
        gap = length + int((self._leaving[length:] + self._arriving[:-length]).argmin())
        if self._leaving[gap] == np.inf:
            sequence, gap = self._opened, self._capacity
            self._opened += 1
        else:
            sequence = self._with_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._recount(gap - length)
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._arriving[gap] = (count + 1) ** 2 - count**2
        self._leaving[gap] = (count - 1) ** 2 - count**2 if count else np.inf
