"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from isohyet.llm.salting import salted_join
from isohyet.workspace import materialize_columnar

EDGE_SCHEMA = "node bigint, root bigint"

# Approximate maximum number of edges that one task merges in memory.
BLOCK_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node itself has no output row. As in the small-star/large-star algorithm, two steps alternate
    so that even long chains converge in few iterations: each block of edges is merged into stars, then pointer
    jumping moves every edge to its root's root. Blocks are hash-partitioned by ``node``, so a root may have
    any number of nodes.
    """
    edges = materialize_columnar(edges)
    while True:
        num_blocks = max(1, math.ceil(edges.count() / BLOCK_EDGES))
        grouped_edges = edges.withColumn(
            "block", pmod(xxhash64("node"), lit(num_blocks))
        ).groupBy("block")
        edges = materialize_columnar(
            grouped_edges.applyInArrow(_merge_block, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize_columnar(_shortcut_edges(edges))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce node pairs to a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _merge_block(block: pa.Table) -> pa.Table:
    return build_star_edges(block["node"].to_numpy(), block["root"].to_numpy())


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
    return salted_join(edges, parents_df, "root", "node", "left").selectExpr(
        "node", "coalesce(above, root) AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root points to another node."""
    roles_df = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    return (
        roles_df.groupBy("node")
        .agg(expr("sum(roots) + max(is_root) AS ties"))
        .filter("ties > 1")
        .count()
        == 0
    )
