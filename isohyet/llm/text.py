"""Executor-side text utilities: split Arrow batches into cache-sized chunks and tokenize them with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20
_CHUNK_BYTES = 1 << 18

# Odd multipliers with well-distributed bits: 2**64 over the golden ratio, and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of :func:`utf8_bytes` texts and returns one value per text."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [pa.array(func(chunk), return_type) for chunk in iter_chunks(texts)],
            return_type,
        ).combine_chunks()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(map_batch, from_arrow_type(return_type))(utf8_bytes(text))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures a limit.

    The JVM and Python each hold several off-heap copies of a batch. Text columns fill Spark's default
    of 64 MB, which costs each executor hundreds of megabytes without improving throughput.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges that split a batch into chunks of about ``chunk_bytes``, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    )


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Iterate over a batch of texts in chunks that fit in the CPU cache."""
    return (texts[start:end].to_pylist() for start, end in chunk_bounds(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as unsigned 64-bit values."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


class Words:
    """The words of a batch of texts, in order, split on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        in_word = (self.data > 32) | (
            (self.data != 32) & ((self.data < 9) | (self.data > 13))
        )
        self.starts, self.ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        self.counts = np.diff(np.searchsorted(self.starts, self._text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed as the sum of the hashes of its eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
        block_starts = np.repeat(self.starts, block_counts) + 8 * block_indices
        excess_bits = 8 * np.maximum(
            block_starts + 8 - np.repeat(self.ends, block_counts), 0
        )
        blocks = sliding_uint64_view(self.data)[block_starts] << excess_bits.view(
            np.uint64
        )
        block_hashes = mix64(
            mix64(blocks)
            + (64 * block_indices + excess_bits + 1).view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.add.reduceat(block_hashes, np.cumsum(block_counts) - block_counts)

    def ngrams(
        self, n: int, tokens: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of every word n-gram that lies within a single text.

        If given, ``tokens`` are used instead of the word hashes.
        """
        tokens = self.hashes if tokens is None else tokens
        num_ngrams = max(len(tokens) - n + 1, 0)
        ngram_hashes = np.full(num_ngrams, n, np.uint64)
        for offset in range(n):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO_64 + tokens[offset : offset + num_ngrams]
            )
        ngram_starts = np.flatnonzero(self.owners[:num_ngrams] == self.owners[n - 1 :])
        return mix64(ngram_hashes[ngram_starts]), ngram_starts

    def in_repeated_ngram(self, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        hashes, ngram_starts = self.ngrams(n)
        per_text_hashes = (
            hashes + self.owners[ngram_starts].view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(per_text_hashes)
        duplicates = np.flatnonzero(np.diff(per_text_hashes[order]) == 0)
        duplicate_starts = ngram_starts[
            order[np.concatenate([duplicates, duplicates + 1])]
        ]
        is_covered = np.zeros(len(self.owners), bool)
        for offset in range(n):
            is_covered[duplicate_starts + offset] = True
        return is_covered

    def repeats_previous(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        is_repeat = np.zeros(len(self.owners), bool)
        is_repeat[1:] = (self.hashes[1:] == self.hashes[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        return is_repeat

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def count_bytes(self, byte_table: np.ndarray) -> np.ndarray:
        """Count each text's bytes that are in a :func:`byte_lookup_table`, which must not include the space."""
        return self._byte_counts[:, byte_table].sum(axis=1)

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.data[start:end], minlength=256)
                for start, end in pairwise(self._text_starts)
            ]
        )
