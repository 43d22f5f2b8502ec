"""Sorted runs of strings, front-coded, and their merge.

In a run, each string is stored as the length of the prefix it shares with the
string before it, and the rest.  The merge keeps those lengths: players of a
loser tree know how many bytes they share with the last string put out, so two
of them are compared only from there on, and often not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_prefixes(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bytes that each row of a zero-padded matrix shares with the row above; 0 for the first."""
    shared = np.zeros(len(strings), np.int64)
    different = strings[1:] != strings[:-1]
    shared[1:] = np.where(different.any(axis=1), different.argmax(axis=1), strings.shape[1])
    shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    return shared


def read_run(shared: bytes, lengths: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a run, each with what it shares with the one before."""
    at, last = 0, b""
    for common, length in zip(shared, lengths):
        end = at + length - common
        last = last[:common] + rest[at:end]
        at = end
        yield common, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """All strings in order: number of the run, bytes shared with the string before, string."""
    size = len(runs)
    # A player is (shared with the last output, string, run); used-up runs have no string.
    tree: list = [None] * size

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; what the loser shares is then counted against the winner."""
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y, common = a[1], b[1], a[0]
        end = min(len(x), len(y))
        while common < end and x[common] == y[common]:
            common += 1
        if len(x) > common and (len(y) == common or x[common] > y[common]):
            a, b = b, a
        return a, (common, b[1], b[2])

    for i, run in enumerate(runs):
        player, node = (*next(run, (0, None)), i), i + size
        while node > 1:
            node //= 2
            if tree[node] is None:
                tree[node] = player
                break
            player, tree[node] = play(player, tree[node])
        else:
            tree[0] = player
    while size and tree[0][1] is not None:
        common, string, i = tree[0]
        yield i, common, string
        player, node = (*next(runs[i], (0, None)), i), i + size
        while node > 1:
            node //= 2
            player, tree[node] = play(player, tree[node])
        tree[0] = player
