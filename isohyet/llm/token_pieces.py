"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from isohyet.llm.sharing import broadcast
from isohyet.llm.text import chunk_bounds, limit_arrow_batch_size

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

ID_TYPE = np.dtype("<u4")

# Maximum number of words in a worker's token id cache: about 35 MB, plus the same again for the hash table.
CACHED_WORDS = 900_000
_TEXT_BYTES_PER_CHUNK = 8 << 20
_WORDS_PER_CALL = 500

# Common word patterns, keyed by the number of end-of-word tokens produced: letters only, and letters plus punctuation.
_COMMON_WORD_PATTERNS = {1: "^[A-Za-zÀ-ÖØ-öø-ÿ]+$", 2: "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]$"}


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only the documents longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``,
    packed as little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``. Every row
    produces its own pieces, even if its id is null or duplicated; other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, by default in ``$TOKENIZER_DIR``. Only the driver reads it.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    tokenizer_bc = broadcast(documents.sparkSession, _CachingTokenizer(tokenizer_json))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    piece_bytes = max_tokens * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"], _TEXT_BYTES_PER_CHUNK):
                encoded = (
                    ids + eos_bytes
                    for ids in tokenizer_bc.value.encode(batch["text"][start:end])
                )
                pieces = [
                    (row_index, piece_index, ids[offset : offset + piece_bytes])
                    for row_index, ids in enumerate(encoded, start)
                    for piece_index, offset in enumerate(
                        range(0, len(ids), piece_bytes)
                    )
                ]
                row_indices, piece_indices, token_ids = zip(*pieces)
                columns = [
                    batch["doc_id"].take(pa.array(row_indices)),
                    pa.array(piece_indices, pa.int32()),
                    pa.array(token_ids),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])
            # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(documents.sparkSession)
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id bigint, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


class _CachingTokenizer:
    """A tokenizer that is loaded once per worker.

    If it encodes each word independently, token ids are cached per word, which avoids most of the work.
    """

    _SEPARATOR = "\x00"

    def __init__(self, tokenizer_json: str):
        self._vocabulary = tokenizer_json
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each string in the array, without adding special tokens."""
        if not self._is_wordwise:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        # Put the cached words first so that they keep their dictionary indices.
        dict_array = pa.concat_arrays(
            [self._words, word_lists.values.cast(pa.binary())]
        ).dictionary_encode()
        words = dict_array.dictionary
        num_cached = len(self._words)
        word_ids = pa.concat_arrays(
            [self._word_ids, self._ids_of_words(words[num_cached:].cast(pa.string()))]
        )
        # Evict the newest entries on overflow: the earliest words include nearly all the frequent ones.
        cache_size = len(words) if len(words) <= CACHED_WORDS else CACHED_WORDS * 7 // 8
        self._words, self._word_ids = words[:cache_size], word_ids[:cache_size]
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, word_ids.take(dict_array.indices[num_cached:])
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Words matching the same pattern are batched, which halves the cost."""
        eow_counts = sum(
            count * np.array(pc.match_substring_regex(words, pattern))
            for count, pattern in _COMMON_WORD_PATTERNS.items()
        )
        word_strings = words.to_numpy(zero_copy_only=False)
        encoded = [pa.array([], pa.binary())]
        for eow_count in np.unique(eow_counts):
            group = word_strings[eow_counts == eow_count]
            batches = np.split(
                group, range(_WORDS_PER_CALL, len(group), _WORDS_PER_CALL)
            )
            encoded += [self._encode_together(batch, eow_count) for batch in batches]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(eow_counts, kind="stable"))
        )

    def _encode_together(self, words: np.ndarray, eow_count: int) -> pa.Array:
        """Encode words in one call, splitting every ``eow_count`` end-of-word tokens, or on a separator if 0 (unknown)."""
        if eow_count:
            ids = self._ids(" ".join(words))
            boundaries = np.flatnonzero(self._ends_word[ids])
            ends = boundaries[eow_count - 1 :: eow_count] + 1
        else:
            ids = self._ids("".join(f"{word} {self._SEPARATOR} " for word in words))
            boundaries = np.flatnonzero(ids == ids[-1])
            ids = np.delete(ids, boundaries)
            ends = boundaries - np.arange(len(boundaries))
        if len(boundaries) != len(words) * max(eow_count, 1):
            return pa.array([self._ids(word).tobytes() for word in words])
        offsets = np.append(0, ends * ID_TYPE.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._tokenizer.model.end_of_word_suffix
        vocab = self._tokenizer.get_vocab()
        return (
            np.bincount(
                list(vocab.values()), [token.endswith(suffix) for token in vocab]
            )
            > 0
        )

    @cached_property
    def _is_wordwise(self) -> bool:
        """Whether the tokenizer uses an end-of-word suffix and discards the whitespace between words."""
        has_eow_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        return (
            has_eow_suffix
            and len(self._ids(" \t\n\v\f\r")) == 0
            and len(self._ids(self._SEPARATOR)) == 1
        )
