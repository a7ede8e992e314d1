"""Two-stage suffix sorting and longest common prefix (LCP) computation for one shard of text.

A suffix is *S-type* if it sorts before its successor, the suffix that starts one byte later, and *L-type*
otherwise. Only S-type suffixes are sorted directly. L-type suffixes are placed by induced sorting: each is
appended to the bucket for its first byte when a scan of the buckets reaches its successor.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_PAIRS_PER_BATCH = 2048


class SuffixArray:
    """A sparse suffix array over the given positions of a text, sorted by the first ``depth`` bytes.

    The text is treated as zero-padded. The order of suffixes that are equal to that depth is unspecified.
    """

    def __init__(self, text: bytes, positions: np.ndarray, depth: int):
        # The sentinel 1 makes the first padding suffix S-type, so the text's last suffix can be induced from it.
        data = np.frombuffer(text + bytes(depth) + b"\x01", np.uint8)
        self._depth = depth
        self._prefixes = np.ndarray(len(text) + 1, f"V{depth}", data, strides=(1,))
        is_selected = np.zeros(len(text) + 1, bool)
        is_selected[positions] = True

        is_s_type = _is_s_type(data)[: len(is_selected)]
        is_required = _with_successors(is_selected, is_s_type)
        s_suffixes = np.flatnonzero(is_required & is_s_type)
        order = _induced_sort(
            data,
            s_suffixes[np.argsort(self._prefixes[s_suffixes], kind="stable")],
            is_required & ~is_s_type,
        )
        self.order = order[is_selected[order]]

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: bytes shared with the previous suffix, capped at ``depth``; 0 for the first."""
        lcp = np.zeros(len(self.order), np.int64)
        for start in range(1, len(lcp), _PAIRS_PER_BATCH):
            suffixes = self.order[start - 1 : start + _PAIRS_PER_BATCH]
            prefixes = self._prefixes[suffixes].view(np.uint8).reshape(-1, self._depth)
            is_mismatch = prefixes[1:] != prefixes[:-1]
            first_mismatch = is_mismatch.argmax(axis=1)
            lcp[start : start + len(first_mismatch)] = np.where(
                (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, self._depth
            )
        return lcp


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal bytes, the first byte after the run determines the type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    return np.repeat((data[:-1] < data[1:])[run_ends], np.diff(run_ends, prepend=-1))


def _with_successors(is_selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the selection with the suffixes it is induced from: successors up to the next S-type suffix."""
    is_required = is_selected.copy()
    missing = np.flatnonzero(is_selected[:-1] & ~is_s_type[:-1] & ~is_selected[1:]) + 1
    while len(missing):
        is_required[missing] = True
        missing = missing[~is_s_type[missing]] + 1
        missing = missing[~is_required[missing]]
    return is_required


def _induced_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Sort suffixes by scanning the buckets in byte order. In each bucket, L-type suffixes precede S-type ones."""
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = [sorted_s_suffixes[:0]]

    def emit_and_induce(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        # Index -1 wraps around to the padding, which is S-type and therefore never induced.
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        sizes = np.bincount(data[predecessors])
        ends = np.cumsum(sizes)
        for byte in np.flatnonzero(sizes).tolist():
            buckets[byte].append(predecessors[ends[byte] - sizes[byte] : ends[byte]])

    bounds = np.searchsorted(data[sorted_s_suffixes], np.arange(257)).tolist()
    for bucket, (start, end) in zip(buckets, pairwise(bounds), strict=True):
        while bucket:
            l_suffixes = np.concatenate(bucket)
            bucket.clear()
            emit_and_induce(l_suffixes)
        if start < end:
            emit_and_induce(sorted_s_suffixes[start:end])
    return np.concatenate(order)
