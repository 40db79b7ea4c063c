"""Represent a text as a set of word shingles, each stored as a 64-bit hash."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of `width` consecutive words.

    Fewer than `width` words produce a single shingle, and empty input produces the empty set.
    """
    return shingle_set_from_hashes(hash_words(words), width)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set_from_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Like `shingle_set`, but take precomputed word hashes."""
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        shingles *= _ODD_MULTIPLIER
        shingles ^= shingles >> 32
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[run_start_mask(shingles)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two shingle sets. `right` must not be empty."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
