"""BK-tree for Hamming-distance search over 64-bit fingerprints, stored as two arrays so that it fits in a row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from isohyet.llm.text import concat_ranges

# The Hamming distance between a parent and a child ranges from 0 to 64.
_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """Fingerprints in breadth-first order, with the incoming edge of each non-root node.

    Edge ``i`` leads to node ``i + 1`` and is encoded as ``parent * 65 + distance``. The edges are therefore
    sorted, and a node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from a non-empty array of fingerprints, one level at a time."""
        distinct = np.unique(fingerprints)
        nodes = [distinct[:1]]
        edges = [np.empty(0, np.int64)]
        pending = distinct[1:]
        parents = np.zeros(len(pending), np.int64)
        level_start = 0
        while len(pending):
            edge_keys = (level_start + parents) * _NUM_DISTANCES + hamming_distance(
                pending, nodes[-1][parents]
            )
            level_edges, child_indices, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            level_start += len(nodes[-1])
            nodes.append(pending[child_indices])
            edges.append(level_edges)
            pending = np.delete(pending, child_indices)
            parents = np.delete(parents, child_indices)
        return cls(np.concatenate(nodes), np.concatenate(edges))

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within Hamming distance ``radius``, as two parallel arrays.

        By the triangle inequality, any match below a node at distance ``d`` from the query lies under
        an edge between ``d - radius`` and ``d + radius``. All other subtrees are pruned.
        """
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        frontier = np.zeros(len(queries), np.int64)
        while len(frontier):
            distance = hamming_distance(queries, self.nodes[frontier])
            is_match = distance <= radius
            matched_queries.append(queries[is_match])
            matched_nodes.append(self.nodes[frontier[is_match]])
            start = np.searchsorted(
                self.edges, frontier * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                frontier * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            queries = np.repeat(queries, end - start)
            frontier = concat_ranges(start + 1, end - start)
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
