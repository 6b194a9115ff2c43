"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator


def merge_sorted(runs: Iterable[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs, buffering one line per run. Ties are resolved in run order.

    Each internal node stores the loser of its comparison. When the winning run advances, its next
    line only needs to be compared with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)
    if not num_runs:
        return

    def next_entry(run_index: int) -> tuple[bool, str, int]:
        line = next(iterators[run_index], None)
        return line is None, line or "", run_index

    winners = [None] * num_runs + [
        next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    is_exhausted, line, run_index = winners[1]
    while not is_exhausted:
        yield line
        winner = next_entry(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, line, run_index = winner
