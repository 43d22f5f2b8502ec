"""Hashes of substrings and word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
ODD = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Substrings:
    """Hashes of any substrings of ``data`` (bytes), from one pass over it."""

    def __init__(self, data: np.ndarray):
        bits = max(16, len(data).bit_length())
        self._back = _powers(bits, pow(_BASE, -1, 1 << 64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers(bits, _BASE)[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    with fewer words is one shingle, a text without words has none.
    """
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = Substrings(_LOWER[data])(starts, ends)
    first = np.searchsorted(starts, np.cumsum([1, *(len(r) + 1 for r in raw)]))
    shingles = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        shingles += words[i:i + len(shingles)] * ODD[i]
    shingles = mixed(shingles)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            out.append(np.unique(shingles[low:high - width + 1]))
        else:
            whole = (words[low:high] * ODD[width:width + high - low]).sum(dtype=np.uint64)
            out.append(mixed(np.array([whole], np.uint64))[:high - low])
    return out


def min_hashes(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """For each coordinate the smallest hash of a non-empty set, as 32 bits."""
    out = np.full(coordinates, np.iinfo(np.uint64).max)
    for low in range(0, len(shingles), 1 << 14):
        np.minimum(out, (shingles[low:low + (1 << 14), None] * ODD[None, :coordinates]).min(axis=0), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)
