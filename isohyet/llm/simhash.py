"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Two fingerprints within Hamming distance ``r`` match on at least one of ``r + 1`` disjoint bit bands. Each
distinct fingerprint is therefore assigned to one bucket per band, and buckets are grouped into shards of
bounded size. A BK-tree is built for each shard and joined to that shard's fingerprints. Matches are
reduced to a spanning forest within the task, so a group of duplicates is never materialized as all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    xxhash64,
)

from isohyet.llm.bk_tree import BKTree
from isohyet.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from isohyet.llm.rows import document_key, unwrap_rows, wrap_rows
from isohyet.llm.salting import salted_join, with_group_totals
from isohyet.llm.text import map_texts
from isohyet.operators.lookups import Lookup
from isohyet.workspace import materialize_columnar

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42

# Buckets with more fingerprints than this are split on additional bits.
BUCKET_LIMIT = 1024
# Average number of fingerprints per BK-tree.
SHARD_SIZE = 512


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency.
    A text with too few words is a single shingle. A null text or one with no words returns 0.
    """
    return map_texts(
        text,
        lambda texts: [_simhash(text_bytes, shingle_words) for text_bytes in texts],
        pa.int64(),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits; null and empty texts are
    duplicates of each other. Duplicate rows each produce an output row. Rows with a null id are matched as
    usual, and ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    return _assign_groups(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one full row from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties, such as duplicate rows or null ids, are broken by a hash.
    """
    candidates_df = _assign_groups(documents, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    retained_keys_df = materialize_columnar(
        candidates_df.groupBy("root").agg(F.min("key").alias("key")).select("key")
    )
    retained_df = wrap_rows(documents, key=document_key()).join(retained_keys_df, "key")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return unwrap_rows(retained_df.withColumn("copy", row_number).filter("copy = 1"))


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build (``node``, ``root``) edges between ``fingerprint`` values, with the same connectivity as all near pairs."""
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be between 0 and 7 bits.")
    bucketed_df, row_count = _assign_buckets(
        materialize_columnar(fingerprints_df.select("fingerprint").distinct()),
        max_distance,
    )
    shard = pmod("bucket", lit(max(1, math.ceil(row_count / SHARD_SIZE)))).alias(
        "shard"
    )
    probes_df = materialize_columnar(
        bucketed_df.groupBy(shard).agg(collect_list("fingerprint").alias("probes"))
    )

    trees = Lookup(
        probes_df.mapInArrow(
            _build_trees, "shard bigint, nodes array<bigint>, edges array<bigint>"
        ),
        ["shard"],
    )
    joined_df = probes_df.join(
        broadcast(trees.rows) if trees.is_broadcast else trees.rows, "shard"
    )
    return joined_df.mapInArrow(
        partial(_search_trees, radius=max_distance), EDGE_SCHEMA
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, id and fingerprint, with its group's smallest fingerprint (``root``) and id."""
    fingerprints_df = materialize_columnar(
        documents.select(
            "doc_id",
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    roots_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    with_root_df = salted_join(fingerprints_df, roots_df, "fingerprint", "key", "left")
    with_root_df = materialize_columnar(
        with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    return with_group_totals(
        with_root_df, "root", "key", component_id=(F.min, "doc_id")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _assign_buckets(distinct_df: DataFrame, radius: int) -> tuple[DataFrame, int]:
    """Return (``bucket``, ``fingerprint``) rows in which every near pair shares a bucket, and the row count.

    Fingerprints in a bucket match on the bits of its ``mask``. Oversized buckets, caused by many near-duplicates
    of one text, are split recursively on the remaining bits until they are small enough or too few bits remain.
    """
    bucketed_dfs, total_count = [], 0
    pending_df, masks, pending_count = (
        distinct_df.withColumn("mask", lit(0).cast("bigint")),
        [0],
        distinct_df.count(),
    )
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({_refined_masks_sql(mask, radius + 1)})" for mask in masks
        )
        split_df = pending_df.selectExpr(
            "fingerprint", f"explode(map({mask_map_sql})[mask]) AS mask"
        )
        split_df = split_df.selectExpr(
            "*", "xxhash64(mask, fingerprint & mask) AS bucket"
        )
        sizes_df = (
            split_df.groupBy("bucket", "mask")
            .agg(count("*").alias("size"))
            .withColumnRenamed("mask", "bits")
        )
        oversized = Lookup(
            sizes_df.filter(f"size > {BUCKET_LIMIT} AND bit_count(~bits) > {radius}"),
            ["bucket"],
            figures={"masks": "collect_set(bits)", "members": "coalesce(sum(size), 0)"},
        )
        total_count += pending_count * (radius + 1) - oversized.figures.members
        masks, pending_count = oversized.figures.masks, oversized.figures.members
        if masks:
            flagged_df = materialize_columnar(oversized.attach(split_df, "fingerprint"))
            split_df = flagged_df.filter("size IS NULL")
            pending_df = flagged_df.filter("size IS NOT NULL")
        bucketed_dfs.append(split_df.select("bucket", "fingerprint"))
    return reduce(DataFrame.union, bucketed_dfs), total_count


def _refined_masks_sql(mask: int, parts: int) -> str:
    """Return SQL bigint literals, each extending ``mask`` with one of ``parts`` disjoint bands of the unset bits."""
    unset_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return ", ".join(f"{mask + sum(unset_bits[band::parts])}L" for band in range(parts))


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, edges = zip(
            *(BKTree.of(probes.values.to_numpy()) for probes in batch["probes"])
        )
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "nodes": pa.array(nodes),
                "edges": pa.array(edges),
            }
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["probes"], batch["nodes"], batch["edges"]):
            probes, nodes, edges = (cell.values.to_numpy() for cell in row)
            yield from build_star_edges(
                *BKTree(nodes, edges).search(np.unique(probes), radius)
            ).to_batches()
