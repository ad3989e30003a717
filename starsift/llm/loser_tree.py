"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Yield all lines of the sorted ``runs`` in order. A run advances only after its current line is yielded.

    Each internal node stores the run that lost the comparison there, so the winner's next line needs only one
    comparison per level, against the stored loser.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    heads = [next(run, None) for run in runs]

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    # Node n has children 2n and 2n + 1, and run r is leaf n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
