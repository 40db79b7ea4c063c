"""Viterbi segmentation using an Aho-Corasick automaton built from a vocabulary.

The Viterbi pass is vectorised across independent text chunks, one byte position at a time. The few
longest chunks are finished sequentially, since NumPy overhead outweighs the gain on tiny arrays.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

NONE = -1

# Use vectorised steps while more than this many chunks are still active.
FEW_STRETCHES = 8

_CACHED_NEIGHBOURS = 1 << 16

# Transition filter: whether each piece may follow its previous piece (NONE at a chunk's start).
Admits = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PieceAutomaton:
    """Finds the best segmentation into `pieces`, which must be unique and include all single bytes.

    Failure links are precomputed into a dense transition table, which takes 1 KB per state.
    """

    def __init__(self, pieces: Sequence[bytes], scores: np.ndarray):
        self._scores = scores
        self._lengths = np.array([len(piece) for piece in pieces])
        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[:, 0x80:0xC0] = True
        for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            self._inside_piece[pair] = True

        children, piece_by_state = [{}], {}
        for piece_idx, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            piece_by_state[state] = piece_idx

        # `longest_match` maps each state to the longest piece ending there. `output_links` maps
        # each piece to the longest piece that is a proper suffix of it.
        self._next = np.zeros((len(children), 256), np.int32)
        longest_match = [NONE] * len(children)
        output_links = [NONE] * len(pieces)
        queue = deque([(0, 0)])
        while queue:
            state, failure_state = queue.popleft()
            longest_match[state] = piece_by_state.get(
                state, longest_match[failure_state]
            )
            if state in piece_by_state:
                output_links[piece_by_state[state]] = longest_match[failure_state]
            transitions = self._next[state]
            transitions[:] = self._next[failure_state]
            for byte, child in children[state].items():
                queue.append((child, transitions.item(byte)))
                transitions[byte] = child
        self._longest = np.array(longest_match)
        self._shorter = np.array(output_links)

    def breaks(self, text: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that no piece can cross, such as word starts."""
        is_boundary = np.ones(len(text), bool)
        is_boundary[1:] = ~self._inside_piece.take(
            text[:-1].astype(np.uint16) << 8 | text[1:]
        )
        return is_boundary

    def segment(
        self, text: np.ndarray, offsets: np.ndarray, is_allowed: Admits | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best pieces for each chunk as a flat array, and the chunks' offsets into it.

        `offsets` must delimit non-empty chunks. Ties go to the path ending in the longest piece.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))

        # Each chunk has one lattice node at its start and one after each byte.
        byte_starts = offsets[order].astype(np.int64)
        start_nodes = byte_starts + order
        best_scores = np.full(len(text) + len(order), -np.inf, self._scores.dtype)
        last = np.full(len(best_scores), NONE)
        best_scores[start_nodes] = 0

        states = np.zeros(len(order), np.int32)
        n_steps = int(np.count_nonzero(n_active > FEW_STRETCHES))
        for position, count in enumerate(n_active[:n_steps].tolist()):
            states = self._next.take(
                states[:count] * 256 + text[byte_starts[:count] + position]
            )
            nodes = start_nodes[:count] + (position + 1)
            pieces = self._longest[states]
            while len(nodes):
                prev_nodes = nodes - self._lengths[pieces]
                scores = best_scores[prev_nodes] + self._scores[pieces]
                improved = np.flatnonzero(scores > best_scores[nodes])
                if is_allowed and len(improved):
                    improved = improved[
                        is_allowed(last[prev_nodes[improved]], pieces[improved])
                    ]
                updated_nodes = nodes[improved]
                best_scores[updated_nodes], last[updated_nodes] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = self._shorter[pieces]
                remaining = np.flatnonzero(pieces != NONE)
                nodes = nodes[remaining]
                pieces = pieces[remaining]

        for i in np.flatnonzero(lengths[order] > n_steps):
            tail = text[byte_starts[i] + n_steps : offsets[order[i] + 1]].tobytes()
            self._read_on(
                tail,
                states.item(i),
                start_nodes.item(i) + n_steps,
                best_scores,
                last,
                is_allowed,
            )

        path_nodes = self._trace_back(start_nodes + lengths[order], last)
        return last[path_nodes], np.searchsorted(
            path_nodes, offsets + np.arange(len(offsets))
        )

    def _read_on(
        self,
        tail: bytes,
        state: int,
        resume_node: int,
        best_scores: np.ndarray,
        last: np.ndarray,
        is_allowed: Admits | None,
    ) -> None:
        """Finish one chunk's forward pass sequentially, starting from `state` at `resume_node`."""

        @lru_cache(_CACHED_NEIGHBOURS)
        def can_follow(prev_piece: int, piece: int) -> bool:
            return (
                not is_allowed
                or is_allowed(np.array([prev_piece]), np.array([piece])).item()
            )

        tables = (
            self._next.ravel(),
            self._longest,
            self._shorter,
            self._lengths,
            self._scores,
        )
        transitions, longest_match, output_links, lengths, scores = map(
            memoryview, tables
        )
        best_view = memoryview(best_scores)
        last_view = memoryview(last)
        for node, byte in enumerate(tail, resume_node + 1):
            state = transitions[state * 256 + byte]
            piece = longest_match[state]
            while piece != NONE:
                prev_node = node - lengths[piece]
                score = best_view[prev_node] + scores[piece]
                if score > best_view[node] and can_follow(last_view[prev_node], piece):
                    best_view[node], last_view[node] = score, piece
                piece = output_links[piece]

    def _trace_back(self, nodes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Backtrack from `nodes` and return the end node of every piece on the best paths."""
        on_path = np.zeros(len(last), bool)
        while len(nodes) > FEW_STRETCHES:
            on_path[nodes] = True
            nodes = nodes - self._lengths[last[nodes]]
            nodes = nodes[last[nodes] != NONE]
        for node in nodes.tolist():
            while (piece := last.item(node)) != NONE:
                on_path[node] = True
                node -= self._lengths.item(piece)
        return np.flatnonzero(on_path)
