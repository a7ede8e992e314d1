"""Quality rules: fixed thresholds on length and repetition, then a hashed n-gram log-likelihood ratio."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from isohyet.llm.multinomials import log_ratios
from isohyet.llm.rows import (
    with_optimizer_barrier,
    sample_labels,
    unwrap_rows,
    wrap_rows,
)
from isohyet.llm.sharing import broadcast
from isohyet.llm.text import (
    Words,
    byte_lookup_table,
    chunk_bounds,
    map_texts,
    mix64,
    utf8_bytes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# In nats per n-gram. Negative so that a corpus of the same quality as the trusted texts is kept in full.
MIN_LOG_RATIO = -0.5

MAX_TRUSTED_DOCUMENTS = 200_000
NUM_BUCKETS = 1 << 16
_SMOOTHING = 5.0

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_IS_WORD_CHAR_START = ~byte_lookup_table(
    string.whitespace.encode() + bytes(range(0x80, 0xC0))
)

# Word shapes map uppercase letters to "A", all other letters to "a" and digits to "0".
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_TO_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_TO_SHAPE[list(string.digits.encode())] = ord("0")

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    {**dict.fromkeys(_COUNT_FIELDS, pa.int64()), "log_ratio": pa.float64()}
)


@dataclass(frozen=True)
class QualityRules:
    """A quality filter based on each n-gram bucket's log-likelihood ratio of trusted text to the raw corpus.

    The n-grams are the unigrams and bigrams of words and of word shapes. Shapes let the model detect
    all-caps text, symbol runs and consecutive repeated words, even for words too rare to have been counted.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        max_trusted: int = MAX_TRUSTED_DOCUMENTS,
    ) -> QualityRules:
        """Count n-grams in one pass: in all documents, and in up to ``max_trusted`` of those with a trusted ``doc_id``.

        Each task emits two count vectors. Without any trusted text, every weight is 0.
        """
        trusted_df = F.broadcast(sample_labels(trusted_ids, lit(True), max_trusted))
        flagged_df = documents.select("doc_id", utf8_bytes("text").alias("text")).join(
            trusted_df, "doc_id", "left"
        )
        partial_counts_df = flagged_df.selectExpr(
            "text", "label IS NOT NULL AS trusted"
        ).mapInArrow(_count_buckets, "bucket bigint, raw bigint, target bigint")
        totals = partial_counts_df.groupBy("bucket").sum("target", "raw").toArrow()
        counts = np.zeros((2, NUM_BUCKETS))
        counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
        return cls(log_ratios(*counts, _SMOOTHING))

    def judge(
        self, documents: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
    ) -> DataFrame:
        """Add quality metrics and the filter result for each ``text``, replacing any columns with the same names.

        - ``n_words`` and ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them;
        - ``n_symbols``: the number of ``#*$%&|<>`` characters;
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: the number of words in 8-word windows that occur more than once in the text;
        - ``base_failed``: the text has under 20 words, or over 30% of them are in repeated windows;
        - ``log_ratio``: the mean weight of the text's n-grams;
        - ``kept``: ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.

        A null or empty text gets 0 for every metric and fails. Rows, including duplicates, are scored independently.
        """
        weights = broadcast(documents.sparkSession, self.weights)
        metrics = map_texts(
            "text", lambda texts: _compute_metrics(texts, weights.value), _METRICS_TYPE
        )
        metrics_df = wrap_rows(documents, measures=with_optimizer_barrier(metrics))
        counts = {name: col("measures")[name] for name in _COUNT_FIELDS}
        log_ratio = col("measures.log_ratio")
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        is_kept = ~base_failed & (log_ratio >= min_log_ratio)
        return unwrap_rows(
            metrics_df,
            **counts,
            base_failed=base_failed,
            kept=is_kept,
            log_ratio=log_ratio,
        )


def _ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and the text index of every n-gram."""
    first_byte = _BYTE_TO_SHAPE[words.data[words.starts]]
    last_byte = _BYTE_TO_SHAPE[words.data[words.ends - 1]]
    shapes = mix64(first_byte << 9 | last_byte << 1 | words.repeats_previous())
    hashes, starts = zip(
        *(
            words.ngrams(width, tokens)
            for tokens in (words.hashes, shapes)
            for width in (1, 2)
        )
    )
    return (
        np.concatenate(hashes).view(np.int64) & (NUM_BUCKETS - 1),
        words.owners[np.concatenate(starts)],
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, NUM_BUCKETS), np.int64)
    for batch in batches:
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        for start, end in chunk_bounds(batch["text"]):
            buckets, text_indices = _ngram_buckets(
                Words(batch["text"][start:end].to_pylist())
            )
            raw_counts += np.bincount(buckets, minlength=NUM_BUCKETS)
            target_counts += np.bincount(
                buckets[is_trusted[start:end][text_indices]], minlength=NUM_BUCKETS
            )
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _compute_metrics(texts: list[bytes], weights: np.ndarray) -> pa.Array:
    words = Words(texts)
    buckets, text_indices = _ngram_buckets(words)
    ngram_counts = np.bincount(text_indices, minlength=len(texts))
    metrics = [
        words.counts,
        words.count_bytes(_IS_WORD_CHAR_START),
        words.count_bytes(_SYMBOLS),
        np.array([_count_duplicate_lines(text) for text in texts]),
        words.count_words(words.in_repeated_ngram(REPEAT_WINDOW_WORDS)),
        np.bincount(text_indices, weights[buckets], len(texts))
        / np.maximum(ngram_counts, 1),
    ]
    return pa.StructArray.from_arrays(metrics, fields=list(_METRICS_TYPE))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
