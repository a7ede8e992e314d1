"""Encode texts as fixed-width word hashes, so that a fixed number of bytes covers a fixed number of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from isohyet.llm.text import Words

# A hash collision only matters between passages whose other words all match, so 32 bits are enough.
CODE_BYTES = 4


def encode_words(texts: Sequence[bytes]) -> list[bytes]:
    """Encode each text as its concatenated word hashes, discarding whitespace."""
    words = Words(texts)
    codes = words.hashes.astype(f"<u{CODE_BYTES}")
    return [
        text_codes.tobytes()
        for text_codes in np.split(codes, np.cumsum(words.counts))[:-1]
    ]


def locate_words(
    text: bytes, starts: Sequence[int], ends: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Map spans of the encoded text to byte spans of the original, excluding words whose code is only partly covered."""
    words = Words([text])
    first_indices = -(-np.array(starts) // CODE_BYTES)
    last_indices = np.array(ends) // CODE_BYTES - 1
    # Subtract 1 because Words prepends a space to the text, which shifts its offsets.
    return (words.starts[first_indices] - 1).tolist(), (
        words.ends[last_indices] - 1
    ).tolist()
