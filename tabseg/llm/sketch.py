"""Count-min sketches of 64-bit keys, filled by Spark tasks.

A sketch has one or more rows of cells.  Every key adds to one cell in each row,
so a key's smallest cell is never below its true count.  Tasks count in a space
that is wide enough for all keys and send only cells that they used.  What comes
back is one bit a cell: whether it reached the count that was asked for.  The
bits have a fixed largest size; with more keys than they suit, more keys pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tabseg.llm.hashing import mixed

#: Base-2 logarithm of the most bits in a row: 32 MB.
MOST_BITS = 28
#: Keys that a task gathers before it counts them.
TOGETHER = 1 << 21
#: Keys whose cells are added up in one task, about.
SLICE_KEYS = 1 << 20


def _cells(keys: np.ndarray, row: int) -> np.ndarray:
    return mixed(keys ^ np.uint64(0x9E3779B97F4A7C15 * (row + 1) % (1 << 64)))


def frequent_keys(
    rows: DataFrame, keys_of: Callable[[pd.DataFrame], Iterable[np.ndarray]], least: int, expected: int, depth: int = 2,
    most_bits: int = MOST_BITS,
) -> Broadcast:
    """Count the keys that ``keys_of`` gives for batches of ``rows``; bits for :func:`may_reach`.

    ``expected`` is about the number of keys, repeated ones included.  An empty
    table gives a sketch that no key passes.
    """
    spread = min(max(expected // SLICE_KEYS, 1).bit_length() + 1, 16)
    size = max(spread + 3, min(most_bits, max(expected * 16, 1).bit_length()))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0
        for keys in chain.from_iterable(map(keys_of, batches)):
            waiting.append(keys)
            n += len(keys)
            if n >= TOGETHER:
                yield parts(np.concatenate(waiting))
                waiting, n = [], 0
        if n:
            yield parts(np.concatenate(waiting))

    def parts(keys: np.ndarray) -> pd.DataFrame:
        found = []
        for row in range(depth):
            cells, counts = np.unique(_cells(keys, row) >> np.uint64(32 - spread), return_counts=True)
            ends = np.searchsorted(cells, np.arange(1, (1 << spread) + 1, dtype=np.uint64) << np.uint64(32))
            cells, counts = cells.astype(np.uint32), np.minimum(counts, least).astype(np.uint16)
            low = 0
            for part, high in enumerate(ends.tolist()):
                if high > low:
                    found.append((row, part, cells[low:high].tobytes(), counts[low:high].tobytes()))
                low = high
        return pd.DataFrame(found, columns=["row", "part", "cells", "counts"])

    def reached(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cells = np.frombuffer(b"".join(group["cells"]), np.uint32)
        counts = np.frombuffer(b"".join(group["counts"]), np.uint16)
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        enough = cells[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= least]
        bits = np.zeros(1 << (size - spread), np.uint8)
        bits[enough >> np.uint32(32 - size + spread)] = 1
        return pd.DataFrame([(*key, np.packbits(bits, bitorder="little").tobytes())], columns=["row", "part", "bits"])

    used = rows.mapInPandas(counted, "row int, part int, cells binary, counts binary")
    bitmaps = np.zeros((depth, 1 << spread, 1 << (size - spread - 3)), np.uint8)
    # At most 2 ** most_bits bits for each row of the sketch.
    for row, part, bits in used.groupBy("row", "part").applyInPandas(reached, "row int, part int, bits binary").collect():
        bitmaps[row, part] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bitmaps.reshape(depth, -1))


def may_reach(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been counted often enough; false is certain."""
    size = sketch.shape[1].bit_length() + 2
    out = np.ones(len(keys), bool)
    for row, bits in enumerate(sketch):
        at = _cells(keys, row) >> np.uint64(64 - size)
        out &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out
