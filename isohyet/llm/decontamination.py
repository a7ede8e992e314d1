"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles found in the document.
MinHash estimates Jaccard similarity instead, which drops as documents get longer. Items are therefore partitioned
by size, and for each partition documents are sketched in windows no longer than its smallest item.

Under one permutation, an item's minimum shingle is in the document with probability equal to its
containment ``t``, and is then also the minimum of its window with probability above
``size / (size + window)``. Each partition uses enough single-row LSH bands to make false negatives negligible,
regardless of how the shingles are distributed. Every candidate is then verified by exact shingle comparison.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from isohyet.llm.rows import (
    with_optimizer_barrier,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from isohyet.llm.sharing import broadcast
from isohyet.llm.text import (
    GOLDEN_RATIO_64,
    Words,
    map_texts,
    mix64,
    concat_ranges,
    utf8_bytes,
)
from isohyet.workspace import materialize_columnar

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6

# Approximate memory limit for the index of one block of items. Larger benchmarks are searched block by block.
BLOCK_BYTES = 64 << 20
_SKETCH_BYTES = 600

_FILTER_SLOTS_PER_VALUE = 8

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = re.compile(r"[\xa0¡«»¿\u2000-\u206f\u3000-\u3003]")

_MATCHES = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``matches``: the ``item_id`` and exact ``containment`` of each item found in ``text``, sorted by id.

    Case and punctuation are ignored. An item shorter than a shingle must occur as a whole phrase, and
    items or texts that are null or have no words never match. Items are deduplicated. All document rows
    are preserved, even those with null or duplicate ids, and an existing ``matches`` column is replaced.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    items_df = benchmark.select(
        col("item_id").cast("bigint"), utf8_bytes("text").alias("text")
    ).distinct()
    estimated_bytes = (
        items_df.agg(F.sum(length("text") + _SKETCH_BYTES)).collect()[0][0] or 1
    )
    num_blocks = math.ceil(estimated_bytes / BLOCK_BYTES)

    def search_block(block: int) -> Column:
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).collect()
        index = broadcast(
            documents.sparkSession,
            ContainmentIndex(block_items, min_containment, shingle_words),
        )
        return map_texts("text", lambda texts: index.value.matches(texts), _MATCHES)

    # Search the first block inline, so a typical single-block benchmark needs one scan and no shuffle.
    matches_df = wrap_rows(
        documents, key=document_key(), found=with_optimizer_barrier(search_block(0))
    )
    if num_blocks > 1:
        block_dfs = (
            _materialize_matches(documents, search_block(block))
            for block in range(1, num_blocks)
        )
        other_matches_df = (
            reduce(DataFrame.union, block_dfs)
            .groupBy("key")
            .agg(collect_set("match").alias("others"))
        )
        matches_df = matches_df.join(other_matches_df, "key", "left")
        matches_df = matches_df.withColumn(
            "found", concat("found", coalesce("others", array()))
        )
    return unwrap_rows(matches_df, matches=sort_array("found"))


def _materialize_matches(documents: DataFrame, matches: Column) -> DataFrame:
    return materialize_columnar(
        documents.select(document_key().alias("key"), explode(matches).alias("match"))
    )


class ContainmentIndex:
    """MinHash index of one block of benchmark items, partitioned by shingle count into power-of-two ranges."""

    def __init__(
        self,
        items: Iterable[tuple[int, bytes]],
        min_containment: float,
        shingle_words: int,
    ):
        self._items = [(item_id, normalize_text(text)) for item_id, text in items]
        self._min_containment = min_containment
        items_by_size = defaultdict(dict)
        for item_index, (_, text) in enumerate(self._items):
            words = Words([text])
            if width := min(shingle_words, len(words.owners)):
                shingles = np.unique(words.ngrams(width)[0])
                items_by_size[width, len(shingles).bit_length()][item_index] = shingles
        self._partitions = defaultdict(list)
        for (width, _), members in items_by_size.items():
            self._partitions[width].append(_SizePartition(members, min_containment))

    def matches(self, texts: Sequence[bytes]) -> list[list[tuple[int, float]]]:
        """Return the ``(item_id, containment)`` pairs of the items found in each text."""
        texts = [normalize_text(text) for text in texts]
        words, results = Words(texts), [[] for _ in texts]
        for width, partitions in self._partitions.items():
            shingles, _ = words.ngrams(width)
            candidates = defaultdict(set)
            for partition in partitions:
                for text_index, item_index in partition.candidates(
                    shingles, np.maximum(words.counts - width + 1, 0)
                ):
                    candidates[text_index].add(item_index)
            for text_index, item_indices in candidates.items():
                results[text_index].extend(
                    self._verified(texts[text_index], item_indices, width)
                )
        return results

    def _verified(
        self, text: bytes, candidates: Iterable[int], width: int
    ) -> Iterator[tuple[int, float]]:
        text_shingles = _shingle_set(text, width)
        for item_id, item_text in map(self._items.__getitem__, candidates):
            item_shingles = _shingle_set(item_text, width)
            if (
                containment := len(item_shingles & text_shingles) / len(item_shingles)
            ) >= self._min_containment:
                yield item_id, containment


class _SizePartition:
    """Sorted MinHash values of similarly sized items, with a bitmap prefilter that rejects most lookups."""

    def __init__(self, members: dict[int, np.ndarray], min_containment: float):
        self._window = min_size = min(map(len, members.values()))
        collision_probability = min_containment * min_size / (min_size + self._window)
        num_bands = math.ceil(
            math.log(MISS_PROBABILITY) / math.log1p(-collision_probability)
        )
        # Multiplying by an odd number permutes the 64-bit shingle hashes.
        self._permutations = (
            mix64(np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
        )

        minhashes = np.concatenate(
            [
                np.outer(self._permutations, shingles).min(axis=1)
                for shingles in members.values()
            ]
        )
        order = np.argsort(minhashes)
        self._values = minhashes[order]
        self._items = np.repeat(np.array(list(members), np.int32), num_bands)[order]
        self._filter = np.zeros(
            max(1 << (_FILTER_SLOTS_PER_VALUE * len(minhashes)).bit_length(), 1 << 18),
            bool,
        )
        self._filter[self._slots(minhashes)] = True

    def candidates(
        self, shingles: np.ndarray, shingle_counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) pairs that share a MinHash value in one of the text's windows."""
        window_counts = -(-shingle_counts // self._window)
        text_indices = np.repeat(np.arange(len(shingle_counts)), window_counts)
        window_starts = (np.cumsum(shingle_counts) - shingle_counts)[
            text_indices
        ] + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        for permutation in self._permutations:
            minhashes = np.minimum.reduceat(shingles * permutation, window_starts)
            filter_hits = np.flatnonzero(self._filter[self._slots(minhashes)])
            start, end = (
                np.searchsorted(self._values, minhashes[filter_hits], side)
                for side in ("left", "right")
            )
            texts = np.repeat(text_indices[filter_hits], end - start)
            items = self._items[concat_ranges(start, end - start)]
            yield from zip(texts.tolist(), items.tolist())

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        """Map MinHash values to bitmap slots using their middle bits, since their high bits are mostly 0."""
        return (minhashes >> 16).view(np.int64) & (len(self._filter) - 1)


def normalize_text(text: bytes) -> bytes:
    """Lowercase the text and replace punctuation with spaces."""
    if not text.isascii():
        text = _UNICODE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_PUNCTUATION_TO_SPACE)


def _shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(width))))
