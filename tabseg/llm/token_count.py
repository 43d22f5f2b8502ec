"""Token counts by byte-pair merging, without producing token ids.

A word starts as a linked list of symbols, with every adjacent pair that has a
merge rank in a heap.  The lowest-ranked pair, leftmost first, is merged until
none is left; the word then has as many tokens as it had symbols, less the
merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabseg.llm.tokens import MEMORY_WORDS, WordMemory, load_tokenizer


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all ranked merges."""
    last = len(symbols) - 1
    after = list(range(1, last + 2))
    before = list(range(-1, last))
    symbols = list(symbols)
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j > last or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        after[i] = k = after[j]
        if k <= last:
            before[k] = i
            if (right := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (right, i))
        h = before[i]
        if h >= 0 and (left := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (left, h))
    return last + 1 - merges


def _word_counter(content: str) -> Callable[[str], int]:
    settings = json.loads(content)
    model = settings["model"]
    if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        raise ValueError("only plain byte-pair vocabularies are supported")
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
    suffix = model.get("end_of_word_suffix") or ""
    added = [re.escape(t["content"]) for t in settings["added_tokens"]]
    split = re.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)").split
    tokenizer = load_tokenizer(content)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str
    merged = lru_cache(MEMORY_WORDS)(lambda piece: count_merged([*piece[:-1], piece[-1] + suffix], ranks))

    def count(word: str) -> int:
        parts = split(word)
        total = len(parts) - 1  # each added token is one token
        for part in filter(None, parts):
            total += sum(merged(piece) for piece, _ in pieces(normalize(part)))
        return total

    return count


@lru_cache(maxsize=1)
def count_memory(content: str) -> WordMemory:
    """A memory of words' token counts."""
    count = _word_counter(content)
    return WordMemory(lambda words: [count(w) for w in words], pa.int64())


def count_texts(memory: WordMemory, texts: list[str | None]) -> list[int]:
    """Each text's number of tokens, from a :func:`count_memory`."""
    out = []
    for counts, first in memory.values(texts):
        out += np.diff(np.concatenate([[0], np.cumsum(counts.to_numpy())])[first]).tolist()
    return out


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every text.

    ``tokenizer`` is the content of a tokenizers file with a byte-pair model.
    Null and empty texts have no tokens; a column named ``out_col`` is replaced.
    """

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = count_memory(tokenizer)
        for texts in batches:
            yield pd.Series(count_texts(memory, texts.tolist()), dtype="int64")

    return docs.withColumn(out_col, n_tokens(F.col(text_col)))
