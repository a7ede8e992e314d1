"""Tests for SimHash grouping and its building blocks: BK-trees, connected components and salted joins."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from isohyet.llm import components, jobs, simhash
from isohyet.llm.bk_tree import BKTree
from isohyet.llm.salting import salted_join, with_group_totals
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.frames import create_dataframe, session_settings, collect_sorted_rows


def make_clustered_fingerprints(count):
    """Generate near-duplicate fingerprints: about half within a few bits of one centre, the rest in small clusters."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(count // 8)]
    fingerprints = []
    for _ in range(count):
        fingerprint = rng.choice([centres[0], rng.choice(centres)])
        for bit in rng.choices([*range(0, 64, 5), 63], k=rng.randint(0, 6)):
            fingerprint ^= 1 << bit
        fingerprints.append(fingerprint)
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = np.unique(make_clustered_fingerprints(400))
    probes, matches = BKTree.of(fingerprints).search(fingerprints, radius)
    pairs = brute_force.find_near_duplicate_pairs(fingerprints.tolist(), radius)
    expected = [
        *pairs,
        *((b, a) for a, b in pairs),
        *zip(fingerprints.tolist(), fingerprints.tolist()),
    ]
    assert sorted(zip(probes.tolist(), matches.tolist())) == sorted(expected)


def test_group_near_duplicates_job_matches_brute_force(spark, data_dir):
    groups = brute_force.find_near_duplicate_groups(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    result_df = jobs.group_near_duplicates(spark, data_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in sorted(groups)
    ]


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(1, 2_200).split()
    rows = [
        (200 - shift, " ".join(words[shift : shift + 2_000])) for shift in range(200)
    ]
    expected = brute_force.find_near_duplicate_groups(rows)
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sorted(expected)
    assert any(
        left[2] == right[2] and (left[1] ^ right[1]).bit_count() > 2
        for left in expected
        for right in expected
    )


def test_sharding_oversized_buckets_preserves_connectivity(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 25)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 4)
    fingerprints = make_clustered_fingerprints(400).tolist()
    edges = simhash.build_fingerprint_edges(
        create_dataframe(
            spark, "fingerprint bigint", [(value,) for value in fingerprints]
        )
    ).collect()
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )


def test_connected_components_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 20)
    chain = random.Random(1).sample(range(-50, 50), 24)
    pairs = [
        *zip(chain, chain[1:]),
        *((leaf, 100) for leaf in range(101, 140)),
        (201, 200),
        (201, 200),
    ]
    edges_df = create_dataframe(
        spark, components.EDGE_SCHEMA, [(max(pair), min(pair)) for pair in pairs]
    )
    component_by_node = brute_force.connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert collect_sorted_rows(components.connected_components(edges_df)) == expected


def test_edge_case_groups_match_brute_force(spark):
    reformatted_text = generate_text(8, 120).replace(" ", "\n").replace("b", "B")
    rows = [
        *make_edge_case_rows(),
        (20, reformatted_text),
        (21, "two words"),
        (22, "TWO  words"),
    ]
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(
        brute_force.find_near_duplicate_groups(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, make_edge_case_rows())
    ).cache()
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_salting_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(9_000).selectExpr("id", "if(id % 3 > 0, -1, id) AS key")
    lookup_df = create_dataframe(
        spark, "key bigint, name string", [(-1, "hot"), (3, "cold")]
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
        totals_df = with_group_totals(skewed_df, "key", "id", first=(F.min, "id"))
        for result_df in (joined_df, totals_df):
            assert (
                max(
                    size
                    for _, size in result_df.groupBy(spark_partition_id())
                    .count()
                    .collect()
                )
                < 1_500
            )
    assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
        (None, 2_999),
        ("cold", 1),
        ("hot", 6_000),
    ]
    assert totals_df.filter("first = if(key = -1, 1, id)").count() == 9_000
