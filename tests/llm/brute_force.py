"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_near_duplicate_groups(rows: Sequence[tuple]) -> list[tuple]:
    """Return ``(doc_id, unsigned fingerprint, component_id)`` for each ``(doc_id, text)`` row."""
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def remove_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeats of at least ``length`` bytes and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removed_mask[i : i + length] = b"\x01" * length
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def remove_repeated_word_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeats of at least ``length`` words and return each text's removed spans and remaining bytes."""

    def hash_ngrams(data: bytes) -> list[int]:
        words = data.split()
        return [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]

    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(ngram for data in encoded for ngram in hash_ngrams(data))
    results = []
    for data in encoded:
        words = list(re.finditer(rb"\S+", data))
        removed_indices = {
            i + offset
            for i, ngram in enumerate(hash_ngrams(data))
            if ngram_counts[ngram] > 1
            for offset in range(length)
        }
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        )
        spans = [(words[run[0]].start(), words[run[-1]].end()) for run in runs]
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((spans, bytes(remaining)))
    return results


def compute_base_metrics(text: str | None) -> tuple:
    """Return the counts of words, word characters, symbols, duplicate lines and repeated words, and a failure flag."""
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def find_contained_items(
    text: str | None, items: Iterable[tuple]
) -> list[tuple[int, float]]:
    """Return ``(item_id, containment)`` for items with at least 80% of their five-word shingles in the text."""

    def get_shingles(words: list[str], width: int) -> set:
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (value or "").casefold())

    words = tokenize(text)
    shingles_by_width = {}
    scores = []
    for item_id, item_text in set(items):
        if width := min(len(tokenize(item_text)), 5):
            item_shingles = get_shingles(tokenize(item_text), width)
            shingles_by_width[width] = shingles_by_width.get(width) or get_shingles(
                words, width
            )
            scores.append(
                (
                    item_id,
                    len(item_shingles & shingles_by_width[width]) / len(item_shingles),
                )
            )
    return sorted(match for match in scores if match[1] >= 0.8)
