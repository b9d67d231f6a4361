"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Iterable[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted ``runs`` into one sorted stream, buffering one item per run. Items must not be None.

    Each internal node stores the run that lost its comparison. The winning run's next item is compared only with
    the losers on its path to the root, which takes one comparison per level where a heap needs two.
    """
    cursors = [iter(run) for run in runs]
    heads = [next(cursor, None) for cursor in cursors]
    n_runs = len(cursors)

    def has_smaller_head(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
    winner = winners[1] if n_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
