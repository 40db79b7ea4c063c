"""Find the minimum-cost edits that make a conversation's role initials match `(s?(ua)+)?`.

Edits depend only on a conversation's signature, which has one symbol per turn: `s`, `u`, `a` or `o`
(other) for its role, in upper case if it is truncated, or `x` if it must be deleted. `^` and `$`
mark the start and the end, so a signature missing either is a segment of a longer conversation.

Signatures are read in reverse into an acyclic automaton in which equal suffixes share a node. For
each grammar state, a node stores the cost-to-go and the best audit of its suffix, computed from the
next node in constant time. An audit is an edit script with one letter per edit: Delete, Insert,
Keep, Rerole. Ties between audits of equal cost are broken by ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

OPENS, CLOSES, MUST_GO = "^", "$", "x"
DELETE, INSERT, KEEP, REROLE = "DIKR"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Indexed by state: the expected role, and the state it transitions to.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# Indexed by state: the number of turns missing if the conversation ends in that state.
_MISSING_TURNS = (0, 2, 1, 0)


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for a truncated turn that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Route(NamedTuple):
    """The minimum-cost path through a segment between two states, and its resulting turn count."""

    entry: int
    exit: int
    cost: int
    n_turns: int
    audit: str = ""


# Indexed by the suffix's entry state, then its exit state: (cost-to-go, audit).
_Node = list[dict[int, tuple[int, str]]]


class SuffixAutomaton:
    """Solves signatures that arrive sorted by their reversed text, computing each node once.

    In that order, a node not shared with the current signature is never needed again, so only the
    latest signature's path is cached.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._latest = ""
        self._path = [[{state: (0, "")} for state in range(END)]]
        self.n_nodes = 0

    def routes(self, signature: str) -> list[Route]:
        """Return a signature's routes sorted by audit. A complete conversation has exactly one."""
        reversed_signature = signature.removeprefix(OPENS)[::-1]
        n_shared = len(commonprefix([reversed_signature, self._latest]))
        del self._path[n_shared + 1 :]
        for symbol in reversed_signature[n_shared:]:
            self._path.append(self._preceded(self._path[-1], symbol))
            self.n_nodes += 1
        self._latest = reversed_signature
        routes = (
            Route(
                entry_state, exit_state, cost, len(audit) - audit.count(DELETE), audit
            )
            for entry_state in ([START] if signature.startswith(OPENS) else range(END))
            for exit_state, (cost, audit) in self._path[-1][entry_state].items()
        )
        return sorted(routes, key=lambda route: route.audit)

    def _preceded(self, node: _Node, symbol: str) -> _Node:
        costs = self._costs
        if symbol == CLOSES:
            return [
                {END: (count * costs.insert, count * INSERT)}
                for count in _MISSING_TURNS
            ]
        penalty = costs.truncated * symbol.isupper()
        no_insert = []
        for state in range(END):
            edits = [(DELETE, costs.delete, node[state])]
            if symbol != MUST_GO:
                role_matches = symbol.lower() == _EXPECTED_ROLE[state][0]
                edit, cost = (KEEP, 0) if role_matches else (REROLE, costs.rerole)
                edits.append((edit, cost + penalty, node[_STATE_AFTER_EXPECTED[state]]))
            if symbol.lower() == "s" and state == START:
                edits.append((KEEP, penalty, node[AFTER_SYSTEM]))
            no_insert.append(_min_cost_edits(edits))
        # A second consecutive insert would only lead back to the same expected role.
        return [
            _min_cost_edits(
                [
                    ("", 0, no_insert[state]),
                    (INSERT, costs.insert, no_insert[_STATE_AFTER_EXPECTED[state]]),
                ]
            )
            for state in range(END)
        ]


def _min_cost_edits(
    edits: Sequence[tuple[str, int, dict]],
) -> dict[int, tuple[int, str]]:
    best = {}
    for edit, cost, suffix_best in edits:
        for exit_state, (suffix_cost, audit) in suffix_best.items():
            candidate = (cost + suffix_cost, edit + audit)
            best[exit_state] = min(candidate, best.get(exit_state, candidate))
    return best


def choose_routes(segments: Sequence[Sequence[Route]]) -> Iterator[int]:
    """Yield the index of the optimal route for each of a conversation's ordered segments.

    A segment's audits end with its last turn, so none is a prefix of another. Choosing the first
    minimum-cost route therefore also gives the lexicographically smallest full audit.
    """
    choices = [{END: (0, 0)}]
    for routes in reversed(segments):
        suffix_best, best = choices[-1], {}
        for route_idx, route in enumerate(routes):
            if route.exit in suffix_best:
                candidate = (route.cost + suffix_best[route.exit][0], route_idx)
                best[route.entry] = min(candidate, best.get(route.entry, candidate))
        choices.append(best)
    state = START
    for routes, best in zip(segments, reversed(choices)):
        yield (route_idx := best[state][1])
        state = routes[route_idx].exit


def apply_audit(
    signature: str, state: int, audit: str
) -> Iterator[tuple[int, str, str | None]]:
    """Yield (source position in the segment, edit, new role or None) for each repaired turn.

    An inserted turn takes the position of the turn that it precedes.
    """
    position = 0
    symbols = signature.removeprefix(OPENS)
    for edit in audit:
        if edit != DELETE:
            yield position, edit, None if edit == KEEP else _EXPECTED_ROLE[state]
            is_system = edit == KEEP and symbols[position] in "sS"
            state = AFTER_SYSTEM if is_system else _STATE_AFTER_EXPECTED[state]
        position += edit != INSERT
