"""Tests for tokenization, chunking and sequence packing."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from isohyet.llm import jobs, packing, token_pieces
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.frames import create_dataframe, collect_sorted_rows


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_expected_chunks(rows, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            yield doc_id, chunk_index, start, len(ids[start : start + 2048]), ids[
                start : start + 2048
            ].tobytes()


def count_contiguous_sequences(packed_df, capacity):
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    sequences = [list(rows) for _, rows in groupby(placements, lambda row: row[0])]
    for rows in sequences:
        *offsets, end = accumulate((length for *_, length in rows), initial=0)
        assert offsets == [offset for _, offset, _ in rows] and end <= capacity
    return len(sequences)


def test_job_packs_documents_near_optimally(spark, data_dir):
    packed_df = jobs.pack_documents(spark, data_dir).cache()
    chunks = list(
        generate_expected_chunks(
            read_table_rows(data_dir, "documents", "doc_id", "text"),
            get_tokenizer_path(),
        )
    )
    expected = sorted((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_contiguous_sequences(packed_df, 2048)
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_cases(spark, name):
    edge_case_texts = [
        "a " * 2047,
        "a " * 2048,
        "it 's İ ΟΔΟΣ ́x\x1cy\x85z \x00 <|endoftext|>x <|ENDOFTEXT|>",
        "\x00",
    ]
    rows = [*make_edge_case_rows(), *enumerate(edge_case_texts, 10)]
    chunks_df = token_pieces.tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name)
    )
    assert collect_sorted_rows(chunks_df) == sort_rows(
        generate_expected_chunks(rows, get_tokenizer_path(name))
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_pieces, "CACHED_WORDS", 40)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    caching_tokenizer = token_pieces._CachingTokenizer(tokenizer.to_str())
    for text in (generate_text(seed % 3, 90) for seed in range(6)):
        (ids,) = caching_tokenizer.encode(pa.array(["skipped", text])[1:])
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text).ids


def test_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    packer, gaps, rng = packing.SumOfSquaresPacker(12), [], random.Random(4)
    for length in rng.choices(range(1, 13), k=400):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert (sequence_id == len(gaps)) == (not candidates)
        gaps += [12] * (not candidates)
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates or [gaps]))


@pytest.mark.parametrize("length", [None, 0, 13])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        packing.SumOfSquaresPacker(12).place(length)


def test_sharded_packing_is_independent_of_partitioning_and_round_trips(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 200)
    lengths = random.Random(5).choices(range(1, 40), k=600)
    rows = [
        (doc_id, 0, length, bytes([doc_id % 256]) * 4 * length)
        for doc_id, length in enumerate(lengths)
    ]
    rows += [rows[0], (None, 0, 64, bytes(256))]
    chunks_df = with_conflicting_columns(
        create_dataframe(
            spark, "doc_id bigint, piece int, length bigint, ids binary", rows
        )
    )
    packed_df = packing.pack_pieces(chunks_df, 64).cache()
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        packing.pack_pieces(chunks_df.repartition(5), 64)
    )
    assert count_contiguous_sequences(packed_df, 64) <= 1.03 * sum(lengths) / 64
    assert_conflicting_columns_preserved(packed_df)

    unpacked = [
        (doc_id, sequence.ids[4 * start : end and 4 * end])
        for sequence in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    ]
    assert sort_rows(unpacked) == sort_rows((doc_id, ids) for doc_id, *_, ids in rows)
