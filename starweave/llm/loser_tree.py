"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, using one comparison per item per tree level.

    Only the head of each run is held in memory. Items must not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    if not heads:
        return

    def precedes(run: int, other: int) -> bool:
        return (
            heads[other] is None or heads[run] is not None and heads[run] < heads[other]
        )

    # Run r maps to leaf len(runs) + r. Each internal node stores the run that lost its comparison.
    winners = [0] * len(runs) + list(range(len(runs)))
    losers = [0] * len(runs)
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (len(runs) + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
