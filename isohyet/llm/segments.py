"""Split texts into overlapping segments so that identical substrings can be routed to the same suffix array.

A *window* is a substring of the length being checked for duplicates. Its *anchor* is its minimizer, the
smallest hash among its k-grams, so identical windows have the same anchor at any position. A *segment* is
the text spanned by a run of consecutive windows with the same anchor. Each window is in exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from isohyet.llm.text import GOLDEN_RATIO_64, mix64, sliding_uint64_view, concat_ranges

_SEGMENT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "windows": pa.int32(),
        "anchor": pa.int64(),
        "digest": pa.binary(),
        "periodic": pa.bool_(),
    }
)
SEGMENTS_TYPE = pa.list_(_SEGMENT_TYPE)

# Positions hashed per chunk: small enough to fit in the CPU cache regardless of text length.
_STRIDE = 1 << 15


def split_into_segments(
    texts: list[bytes], window_size: int, anchor_bytes: int
) -> pa.Array:
    """Return each text's segments: start byte offset, window count, anchor and 128-bit content digest.

    A segment is ``periodic`` if the substring common to all its windows occurs in it again. Only periodic
    segments can contain duplicate windows.
    """
    sizes = np.array([len(text) for text in texts])
    text_starts = np.cumsum(sizes) - sizes
    text_ends = text_starts + np.maximum(sizes - window_size + 1, 0)
    buffer = b"".join([*texts, bytes(window_size + 8)])

    change_positions, anchors = _find_anchor_changes(
        np.frombuffer(buffer, np.uint8), sizes.sum() + 1, window_size, anchor_bytes
    )
    bounds = np.unique(np.concatenate([change_positions, text_starts, text_ends]))
    in_text = (
        bounds[:-1] < text_ends[np.searchsorted(text_starts, bounds[:-1], "right") - 1]
    )
    # Periodic text keeps the same anchor indefinitely, so cap runs at the number of windows one occurrence can cover.
    starts, window_counts = _split_long_runs(
        bounds[:-1][in_text], np.diff(bounds)[in_text], window_size - anchor_bytes + 1
    )

    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    contents = [
        buffer[start:end]
        for start, end in zip(
            starts.tolist(), (starts + window_counts + window_size - 1).tolist()
        )
    ]
    columns = (
        starts - text_starts[text_indices],
        window_counts,
        mix64(anchors[np.searchsorted(change_positions, starts, "right") - 1]).view(
            np.int64
        ),
        [xxhash.xxh3_128_digest(content) for content in contents],
        [
            content[-window_size:window_size]
            in content[len(content) - window_size + 1 :]
            for content in contents
        ],
    )
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, _SEGMENT_TYPE, strict=True)
    ]
    segments = pa.StructArray.from_arrays(arrays, fields=list(_SEGMENT_TYPE))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), segments
    )


def _find_anchor_changes(
    data: np.ndarray, num_positions: int, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions below ``num_positions`` where the anchor changes, and the new anchor at each."""
    block_bytes = min(anchor_bytes, 8)
    positions, new_anchors, prev_anchor = [], [], None
    for start in range(0, num_positions, _STRIDE):
        chunk = data[
            start : min(start + _STRIDE, num_positions) + window_size + 7 - block_bytes
        ]
        block_hashes = mix64(sliding_uint64_view(chunk) << (64 - 8 * block_bytes))
        hashes = _widen_windows(
            block_hashes,
            block_bytes,
            anchor_bytes,
            lambda left, right: left * GOLDEN_RATIO_64 ^ right,
        )
        anchors = _widen_windows(hashes, 1, window_size - anchor_bytes + 1, np.minimum)
        change_offsets = np.flatnonzero(
            np.concatenate([[anchors[0] != prev_anchor], anchors[1:] != anchors[:-1]])
        )
        positions.append(start + change_offsets)
        new_anchors.append(anchors[change_offsets])
        prev_anchor = anchors[-1]
    return np.concatenate(positions), np.concatenate(new_anchors)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _split_long_runs(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    split_counts = -(-lengths // max_length)
    offsets = concat_ranges(np.zeros_like(split_counts), split_counts) * max_length
    return np.repeat(starts, split_counts) + offsets, np.minimum(
        np.repeat(lengths, split_counts) - offsets, max_length
    )
