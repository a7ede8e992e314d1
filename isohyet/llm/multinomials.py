"""Log-probability ratios of two multinomials over hashed tokens, used by the n-gram and URL filters."""

from __future__ import annotations

import numpy as np


def log_ratios(
    counts: np.ndarray, other_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each bucket's probability under ``counts`` to that under ``other_counts``.

    The smaller sample gets ``smoothing`` pseudo-counts per bucket and the larger one proportionally
    more, so an unseen bucket has a log ratio of 0. If either sample is empty, all log ratios are 0.
    """
    total = counts.sum()
    other_total = other_counts.sum()
    if not total or not other_total:
        return np.zeros(len(counts))
    epsilon = smoothing / min(total, other_total)
    return np.log(counts / total + epsilon) - np.log(
        other_counts / other_total + epsilon
    )
