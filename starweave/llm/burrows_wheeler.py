"""Find duplicate substrings in a shard of segments using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed from the BWT in order of increasing length, using
the breadth-first interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013).
The expansion stops at the minimum match length: adjacent suffixes still unresolved at that point
share at least that many bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starweave.llm.shingles import run_start_mask


def find_first_occurrences(
    segments: Sequence[bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Find the first occurrence of each distinct `length`-byte substring, by segment then offset.

    Returns runs of consecutive start positions as three arrays: segment index, offset and count.
    """
    sizes = np.array([len(segment) + 1 for segment in segments])
    ends = np.cumsum(sizes)

    # End each segment with a unique sentinel that sorts below all bytes, so no match spans two.
    text = np.frombuffer(b"\0".join([*segments, b""]), np.uint8) + np.int64(
        len(segments)
    )
    text[ends - 1] = np.arange(len(segments))
    suffixes = suffix_array(text)
    lcp = bounded_lcp_array(text[suffixes - 1], length)

    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(lcp < length))] = True
    is_first &= np.arange(len(text)) + length < np.repeat(ends, sizes)
    starts, stops = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    segment_ids = np.searchsorted(ends, starts, "right")
    return segment_ids, starts - (ends - sizes)[segment_ids], stops - starts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol of `text` must be unique."""
    keys = text.copy()
    depth = 1
    bits = int(text.max()).bit_length()
    while depth < len(text) and (depth + 1) * bits + len(text).bit_length() < 64:
        keys <<= bits
        keys[:-depth] |= text[depth:]
        depth += 1
    suffixes, sorted_keys = _sort_with_indices(keys)
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while True:
        # Tied suffixes take their group's first row as their rank; only ties are sorted again.
        is_run_start = run_start_mask(sorted_keys)
        ranks[suffixes[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(tied):
            return suffixes
        pending = suffixes[tied]
        order, sorted_keys = _sort_with_indices(
            ranks[pending] * len(text) + ranks[pending + depth]
        )
        suffixes[tied], depth = pending[order], 2 * depth


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute each row's common prefix length with the previous row, capped at `limit`."""
    size = len(bwt)
    rows_by_symbol, first_column = _sort_with_indices(bwt)
    is_run_start = run_start_mask(first_column)
    occurrences = first_column * size + rows_by_symbol

    # Build the last-to-first (LF) mapping, and links to each symbol's next and previous occurrence.
    last_to_first = np.empty(size, np.int64)
    next_occ = np.empty(size, np.int32)
    last_to_first[rows_by_symbol] = np.arange(size)
    next_occ[rows_by_symbol] = np.append(
        np.where(is_run_start, size, rows_by_symbol)[1:], size
    )
    prev_occ = np.where(is_run_start, -1, np.roll(rows_by_symbol, 1))

    # The queue holds row intervals [low, high) for substrings of length `level`.
    lows = np.flatnonzero(is_run_start)
    highs = np.append(lows[1:], size)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[lows] = lcp[size] = 0
    for level in range(1, limit):
        if not len(lows):
            break
        # Extend each substring backwards by every symbol in its BWT interval. The symbol's last
        # occurrence in that interval determines the end of the new interval.
        widths = highs - lows
        ends = widths.cumsum()
        interval_ids = np.repeat(np.arange(len(lows)), widths)
        rows = np.arange(ends[-1]) + (highs - ends)[interval_ids]
        last_occ = np.flatnonzero(next_occ[rows] >= highs[interval_ids])
        end_rows = last_to_first[rows[last_occ]]

        # Set the LCP at interval ends that are still unset, and enqueue only those intervals.
        unvisited = np.flatnonzero(lcp[1:][end_rows] == limit)
        parent_lows = lows[interval_ids[last_occ[unvisited]]]
        lows = end_rows[unvisited]
        highs = lows + 1
        lcp[highs] = level
        wide = np.flatnonzero(prev_occ[lows] >= parent_lows)
        lows[wide] = occurrences.searchsorted(
            first_column[lows[wide]] * size + parent_lows[wide]
        )
    return lcp[:size]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort and the sorted keys, packing indices into keys for speed."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits
