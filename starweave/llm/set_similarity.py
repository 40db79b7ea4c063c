"""Executor-side near-duplicate detection: MinHash sketching and comparison within small groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column

from starweave.llm.shingles import intersection_size, shingle_set, run_start_mask

SKETCH_SIZE = 128
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, tokens array<int>, brief binary"
)

# Maximum probability that sketches of similar sets have fewer matches than `min_sketch_matches`.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6
_SHINGLE_BATCH_SIZE = 1024
_SKETCH_BATCH_SIZE = 32

Count = int | np.ndarray | Column


def min_sketch_matches(similarity: float) -> int:
    """Return a high-probability lower bound on matching sketch positions at this similarity."""
    match_prob = max(similarity, 0)
    binomial_pmf = (
        comb(SKETCH_SIZE, count)
        * match_prob**count
        * (1 - match_prob) ** (SKETCH_SIZE - count)
        for count in range(SKETCH_SIZE + 1)
    )
    return sum(cdf <= _SKETCH_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their shingle sets is at least `threshold`.

    Texts are UTF-8 bytes. Words are split on ASCII whitespace, and only A-Z are lower-cased.
    """

    threshold: Fraction
    shingle_words: int

    def sketch(self, rows: Iterator[tuple], seed: int) -> Iterator[tuple]:
        """Yield `SKETCH_SCHEMA` rows: shingle set digest, MinHash tokens and their low bytes."""
        random_ints = np.random.default_rng(seed).integers(
            0, 2**32, (SKETCH_SIZE, 1), np.uint32
        )
        multipliers = random_ints | 1
        for doc_id, raw in rows:
            shingles = self._shingles(raw)
            tokens = _minhash_tokens(shingles, multipliers) if len(shingles) else None
            compact_sketch = (
                None if tokens is None else tokens.astype(np.uint8).tobytes()
            )
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), tokens, compact_sketch

    def plausible_groups(self, groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        """Compare each group's (id, compact sketch) rows pairwise; yield candidate id clusters."""
        min_matches = min_sketch_matches(float(self.threshold))
        for members in groups:
            ids = np.array([doc_id for doc_id, _ in members])
            sketches = np.frombuffer(
                b"".join(sketch for _, sketch in members), np.uint8
            )
            labels = _connected_components(
                _pairwise_match_counts(sketches.reshape(len(ids), -1)) >= min_matches
            )
            for label in np.flatnonzero(np.bincount(labels) > 1):
                yield (ids[labels == label],)

    def spanning_links(self, groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        """Compare each group's (id, text) rows exactly; link each to its component's first id."""
        for members in groups:
            labels = _connected_components(self._similar([raw for _, raw in members]))
            for i in np.flatnonzero(labels != np.arange(len(labels))):
                yield members[i][0], members[labels[i]][0]

    def around_first(self, groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        """Compare each (id, text) row with the first row of its group, the pivot.

        Yields the pivot id, the document id, whether they are similar, the document's shingle
        count, and its shingles that are missing from the pivot. Skips documents so far from the
        pivot that no text could be similar to both.
        """
        two_hop = replace(self, threshold=2 * self.threshold - 1)
        for (pivot_id, pivot_text), *others in groups:
            pivot = self._shingles(pivot_text)
            for doc_id, raw in others:
                shingles = self._shingles(raw)
                novel = shingles[
                    pivot.take(pivot.searchsorted(shingles), mode="clip") != shingles
                ]
                sizes = len(shingles) - len(novel), len(shingles) + len(pivot)
                if two_hop.reached(*sizes):
                    yield pivot_id, doc_id, self.reached(*sizes), len(
                        shingles
                    ), novel.view(np.int64)

    def links_inward(self, groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        """Link each document outside the pivot's cluster to a similar one inside it, if any.

        Input rows are (group, pivot, in_cluster, id, text).
        """
        for members in groups:
            _, pivots, in_cluster, ids, texts = zip(*members)
            inbound_edges = self._similar(texts) & np.less.outer(in_cluster, in_cluster)
            for i in np.flatnonzero(inbound_edges.any(axis=1)):
                yield pivots[i], ids[i], ids[inbound_edges[i].argmax()]

    def reached(self, overlap: Count, total: Count) -> bool | np.ndarray | Column:
        """Test the Jaccard threshold, given two sets' intersection size and their summed sizes."""
        return (
            overlap * self.threshold.denominator
            >= (total - overlap) * self.threshold.numerator
        )

    def _shingles(self, raw: bytes) -> np.ndarray:
        return shingle_set(raw.lower().split(), self.shingle_words)

    def _similar(self, texts: Sequence[bytes]) -> np.ndarray:
        sets = [self._shingles(raw) for raw in texts]
        sizes = np.array([len(shingles) for shingles in sets])
        return self.reached(_pairwise_intersection_sizes(sets), sizes[:, None] + sizes)


def _minhash_tokens(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each permutation of the low 32 bits, return the high 32 bits of the minimising hash."""
    low_bits = shingles.astype(np.uint32)
    starts = range(0, len(low_bits), _SHINGLE_BATCH_SIZE)
    candidates = [
        (multipliers * low_bits[i : i + _SHINGLE_BATCH_SIZE]).argmin(axis=1) + i
        for i in starts
    ]
    candidates = np.array(candidates).T
    min_indices = candidates[
        np.arange(len(candidates)), (multipliers * low_bits[candidates]).argmin(axis=1)
    ]
    return (shingles[min_indices] >> 32).astype(np.int32)


def _pairwise_match_counts(sketches: np.ndarray) -> np.ndarray:
    """Return the number of matching bytes for every pair of sketches."""
    batch_counts = []
    for start in range(0, len(sketches), _SKETCH_BATCH_SIZE):
        matches = sketches[start : start + _SKETCH_BATCH_SIZE, None] == sketches
        batch_counts.append(
            np.bitwise_count(matches.view(np.uint64)).sum(axis=2, dtype=np.uint8)
        )
    return np.concatenate(batch_counts)


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    if len(sets) == 2:
        return np.full((2, 2), intersection_size(*sets))
    shingles = np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order[is_shared]]
    bounds = np.append(np.flatnonzero(is_run_start[is_shared]), len(set_ids))

    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, len(bounds) - 1, _SHINGLE_BATCH_SIZE):
        batch = bounds[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((len(batch) - 1, len(sets)), np.float32)
        incidence[
            np.repeat(np.arange(len(incidence)), np.diff(batch)),
            set_ids[batch[0] : batch[-1]],
        ] = 1
        counts += incidence.T @ incidence
    return counts.astype(np.int64)


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        min_labels = np.minimum(min_labels, labels)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
