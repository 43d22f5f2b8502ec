"""Tokenizing with a memory of words.

Byte-pair tokenizers treat every run of white space with the word after it on
its own, so a text's tokens are its words' tokens in a row.  Words repeat; each
worker process tokenizes a word once and looks it up afterwards, also for later tasks.  Word boundaries, distinct
words and the tokens of a text are found for whole arrays of characters.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa

#: Words each worker process remembers; further new words are tokenized every time.
MEMORY_WORDS = 500_000

#: Characters that are split into words at a time.
_TOGETHER = 1 << 21

#: Characters with Unicode's White_Space property, which tokenizers' \s matches.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Punctuation that always begins a new token after a letter or digit.  The characters
#: of <|...|> tokens are not among it, because those tokens must stay in one piece.
_PUNCTUATION = "!-/:;=?@\\[-`{}~"
_LETTER = "A-Za-z0-9À-ÖØ-öø-ÿ"
_OTHER, _IS_SPACE, _IS_LETTER, _IS_PUNCTUATION = range(4)


def _kinds() -> np.ndarray:
    """The kind of every character up to U+3000; those after it are of no kind."""
    characters = "".join(map(chr, range(0x3002)))
    out = np.full(len(characters), _OTHER, np.uint8)
    for kind, members in ((_IS_SPACE, _SPACE), (_IS_LETTER, _LETTER), (_IS_PUNCTUATION, _PUNCTUATION)):
        out[[m.start() for m in re.finditer(f"[{members}]", characters)]] = kind
    return out


_KIND = _kinds()


def words_of(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """All words of ``texts`` in order, and which one begins each text; one more entry ends the last.

    A word is a run of white space with the characters after it, up to the next
    white space or, if it begins with letters only, up to the punctuation after them.
    """
    data = "".join(texts).encode("utf-8")
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    kind = _KIND[np.minimum(points, len(_KIND) - 1)]
    bounds = np.cumsum([0, *map(len, texts)])
    begins = np.zeros(len(points) + 1, bool)
    begins[bounds] = True
    space = kind == _IS_SPACE
    after_space = np.append(True, space)[:-1] if len(space) else space
    runs = np.flatnonzero(~space & (after_space | begins[:-1]))  # where characters follow white space
    begins[:-1] |= space & ~after_space
    letters_end = np.flatnonzero(np.append((kind != _IS_LETTER) | begins[:-1], True))
    ends = letters_end[np.searchsorted(letters_end, runs + (kind[runs] == _IS_LETTER))]
    split = ends[(ends > runs) & (ends < len(points))]
    begins[split[kind[split] == _IS_PUNCTUATION]] = True
    at = np.flatnonzero(begins)
    octets = np.concatenate([[0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), dtype=np.int32)])
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(octets[at].astype(np.int32)), pa.py_buffer(data))
    return words, np.searchsorted(at, bounds)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    The content travels with the job, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(content: str) -> Any:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordMemory:
    """Values of words, of Arrow type ``kind``; ``compute`` gives them for a list of new words."""

    def __init__(self, compute: Callable[[list[str]], list], kind: pa.DataType):
        self._compute, self._kind = compute, kind
        self._known: dict[str, Any] = {}

    def values(self, texts: list[str | None]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For a few texts at a time, the values of all their words and where each text begins among them."""
        group, size = [], 0
        for i, text in enumerate(texts, 1):
            group.append(text or "")
            size += len(group[-1])
            if size >= _TOGETHER or i == len(texts):
                words, first = words_of(group)
                words = words.dictionary_encode()
                yield self._lookup(words.dictionary.to_numpy(zero_copy_only=False).tolist()).take(words.indices), first
                group, size = [], 0

    def _lookup(self, words: list[str]) -> pa.Array:
        known = self._known
        new = [w for w in words if w not in known]
        fresh = dict(zip(new, self._compute(new))) if new else {}
        if len(known) + len(fresh) <= MEMORY_WORDS:
            known.update(fresh)
            return pa.array(list(map(known.__getitem__, words)), self._kind)
        return pa.array([fresh[w] if w in fresh else known[w] for w in words], self._kind)


@lru_cache(maxsize=1)
def id_memory(content: str) -> WordMemory:
    """A memory of words' token ids, as little-endian unsigned 32-bit integers."""
    tokenizer = load_tokenizer(content)

    def ids(words: list[str]) -> list[bytes]:
        encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in encoded]

    return WordMemory(ids, pa.binary())


def encode_texts(memory: WordMemory, texts: list[str | None], end_id: int) -> list[bytes]:
    """Each text's token ids and ``end_id``, from an :func:`id_memory`."""
    end, out = end_id.to_bytes(4, "little"), []
    for ids, first in memory.values(texts):
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int32)[ids.offset:][first].tolist() if len(ids) else [0] * len(first)
        data = data.to_pybytes() if data else b""
        out += [data[low:high] + end for low, high in zip(at, at[1:])]
    return out
