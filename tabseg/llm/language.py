"""Language identification with character language models.

One interpolated Kneser-Ney model per language is fitted to a bounded sample of
labelled texts.  The n-grams of all languages are kept as sorted arrays of
hashes, one per order, with a column of log probabilities for each language, so
one binary search serves every language.  A text gets the language with the
lowest cross-entropy per character.  It is rejected when even that is above the
language's limit, which is calibrated on labelled texts that the model has not
seen, and on the same texts with their letters in random order.

Only letters count: case is folded, and every run of other characters is one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.llm.stage import staged

ORDER = 4
#: Labelled texts of each language that a model is fitted to, at most.
SAMPLE_TEXTS = 1000
DISCOUNT = 0.75
UNKNOWN = "und"

_SLICE = 1 << 19
_SPACE = 32
_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _folding() -> np.ndarray:
    """Code point to itself for letters, to a space for all others."""
    return np.array([i if chr(i).isalpha() else _SPACE for i in range(0x110000)], np.uint32)


def _stream(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters of all texts, each after ``order`` spaces; starts and lengths of the texts."""
    lowered = [(text or "").lower() for text in texts]
    codes = _folding()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")]
    doc = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    keep = codes != _SPACE
    keep[1:] |= (codes[:-1] != _SPACE) & (doc[1:] == doc[:-1])
    codes, doc = codes[keep], doc[keep]
    lengths = np.bincount(doc, minlength=len(texts))
    out = np.full(len(codes) + order * (len(texts) + 1), _SPACE, np.uint32)
    out[np.arange(len(codes)) + order * (doc + 1)] = codes
    return out, np.cumsum(lengths) - lengths + order * (np.arange(len(texts)) + 1), lengths


def _hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 0..order, the hash of the n characters that end at each position from ``order`` on."""
    wide, out = codes.astype(np.uint64), [np.zeros(len(codes) - order, np.uint64)]
    for n in range(order):
        out.append(out[-1] + wide[order - n:len(wide) - n] * _MULTIPLIERS[n])
    return out


def _stretches(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Where to cut a list of texts so that each stretch has about ``_SLICE`` characters."""
    low, size = 0, 0
    for high, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= _SLICE or high == len(texts):
            yield low, high
            low, size = high, 0


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Scores texts against all fitted languages at once."""

    languages: list[str]
    grams: list[np.ndarray]  # by order, sorted hashes
    log_p: list[np.ndarray]  # by order, a row per gram and a column per language
    back_off: list[np.ndarray]  # the same, of the gram as a context
    limits: np.ndarray | None = None

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability of a character per text and language; characters per text."""
        order = len(self.grams) - 1
        codes, starts, lengths = _stream(texts, order)
        ends = starts + lengths
        total = np.zeros((len(texts), len(self.languages)))
        for low in range(order, len(codes), _SLICE):
            high = min(low + _SLICE, len(codes))
            # Cumulative sums in each slice give every text's share of it.
            sums = np.zeros((high - low + 1, len(self.languages)))
            np.cumsum(self._log_p(codes[low - order:high]), axis=0, out=sums[1:])
            inside = np.flatnonzero((starts < high) & (ends > low))
            total[inside] += sums[np.minimum(ends[inside], high) - low] - sums[np.maximum(starts[inside], low) - low]
        return -total / np.maximum(lengths, 1)[:, None], lengths

    def _log_p(self, codes: np.ndarray) -> np.ndarray:
        order = len(self.grams) - 1
        ending = _hashes(codes, order)
        before = _hashes(np.concatenate([[np.uint32(_SPACE)], codes[:-1]]), order)
        out = np.zeros((len(codes) - order, len(self.languages)), np.float32)
        left = np.arange(len(out))
        for n in range(order, -1, -1):
            at, found = _find(self.grams[n], ending[n][left])
            out[left[found]] += self.log_p[n][at[found]]
            left = left[~found]
            if not len(left):
                break
            at, found = _find(self.grams[n - 1], before[n - 1][left])
            out[left[found]] += self.back_off[n - 1][at[found]]
        return out

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """Columns language, score (0 to 1) and accepted for each text."""
        if not self.languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        entropy, lengths = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        # Long texts would all score 1; twenty characters' worth of evidence keeps the score telling.
        weight = np.exp((lowest[:, None] - entropy) * np.minimum(lengths, 20)[:, None])
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
        return pd.DataFrame({
            "language": np.where(lettered, np.array(self.languages, object)[best], UNKNOWN),
            "score": np.where(lettered, 1 / weight.sum(axis=1), 0.0),
            "accepted": lettered & (lowest <= self.limits[best] + 3 / np.sqrt(np.maximum(lengths, 1))),
        })


def _count_grams(texts: list[str], order: int) -> pd.DataFrame:
    """Distinct n-grams of one language with their Kneser-Ney counts.

    The highest order has occurrences; an n-gram below it, the number of
    different characters seen before it.  Texts are read a stretch at a time, so
    memory grows with the distinct n-grams and not with the texts.
    """
    found = [[] for _ in range(order + 1)]
    for low, high in _stretches(texts):
        codes, _, _ = _stream(texts[low:high], order)
        ending = _hashes(codes, order)
        before = _hashes(np.concatenate([[np.uint32(_SPACE)], codes[:-1]]), order)
        for n in range(1, order + 1):
            grams, first, count = np.unique(ending[n], return_index=True, return_counts=True)
            found[n].append((grams, before[n - 1][first], ending[n - 1][first], count))
    out = []
    for n in range(order, 0, -1):
        grams, context, suffix, count = map(np.concatenate, zip(*found.pop()))
        grams, first, at = np.unique(grams, return_index=True, return_inverse=True)
        if n < order:
            _, count = np.unique(out[-1]["suffix"], return_counts=True)
        else:
            count = np.bincount(at, count).astype(np.int64)
        out.append(pd.DataFrame({"n": n, "gram": grams, "context": context[first], "suffix": suffix[first], "count": count}))
    return pd.concat(out)


def _estimate(counts: pd.DataFrame, order: int) -> LanguageModels:
    """Interpolated Kneser-Ney probabilities of every language for the n-grams of all."""
    languages = sorted(counts["language"].unique())
    size = len(languages)
    characters = counts.loc[counts["n"] == 1, "gram"].nunique() + 1
    grams, p = [np.zeros(1, np.uint64)], [np.full((1, size), 1 / characters)]
    back_off = []
    for n in range(1, order + 1):
        level = counts[counts["n"] == n]
        table, first = np.unique(level["gram"].to_numpy(), return_index=True)
        count = np.zeros((len(table), size))
        count[np.searchsorted(table, level["gram"]), np.searchsorted(languages, level["language"])] = level["count"]
        context, _ = _find(grams[-1], level["context"].to_numpy()[first])
        suffix, _ = _find(grams[-1], level["suffix"].to_numpy()[first])
        total, kinds = np.zeros((len(grams[-1]), size)), np.zeros((len(grams[-1]), size))
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        back_off.append(np.log(share).astype(np.float32))
        seen = np.maximum(count - DISCOUNT, 0) / np.maximum(total[context], 1)
        p.append(seen + share[context] * p[-1][suffix])
        grams.append(table)
    back_off.append(np.zeros((len(grams[-1]), size), np.float32))
    return LanguageModels(languages, grams, [np.log(x).astype(np.float32) for x in p], back_off)


def _limits(models: LanguageModels, texts: pd.DataFrame) -> np.ndarray:
    """Half way between unseen texts of a language and the same texts with shuffled letters."""
    order = np.random.default_rng(7)
    limits = np.full(len(models.languages), np.inf)
    for i, language in enumerate(models.languages):
        own = texts.loc[texts["language"] == language, "text"].tolist()
        if own:
            noise = ["".join(order.permutation(list(text))) for text in own]
            limits[i] = np.median(models.cross_entropy(own)[0][:, i]) / 2 + np.median(models.cross_entropy(noise)[0][:, i]) / 2
    return limits


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(W.partitionBy("language").orderBy(*order)))


def fit_language_models(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                        order: int = ORDER, sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Fit one model per language to at most ``sample_texts`` different whole texts each.

    The sample has the texts with the smallest hashes, so it does not depend on
    the order of rows, and copies of a text count once.  Rows without text or
    language are left out; without any labelled row the models know no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    rows = rows.where("text IS NOT NULL AND language IS NOT NULL").withColumn("place", F.xxhash64("text"))
    # Hashes are ranked first, so only the texts of the sample are shuffled.
    smallest = _ranked(rows.select("language", "place").distinct(), "place").where(F.col("rank") <= sample_texts)
    texts = rows.join(F.broadcast(smallest.drop("rank")), ["language", "place"], "left_semi").distinct()
    sample = staged(_ranked(texts, "place", "text").where(F.col("rank") <= sample_texts), "language-sample")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        seen = group.loc[group["rank"] % 10 != 0, "text"].tolist()
        grams = _count_grams(seen, order)
        signed = {c: grams[c].to_numpy().view(np.int64) for c in ("gram", "context", "suffix")}
        return grams.assign(language=group["language"].iloc[0], **signed)[names]

    names = ["language", "n", "gram", "context", "suffix", "count"]
    counts = sample.groupBy("language").applyInPandas(
        count, "language string, n int, gram long, context long, suffix long, count long"
    ).toPandas()
    if counts.empty:
        return LanguageModels([], [], [], [])
    for name in ("gram", "context", "suffix"):
        counts[name] = counts[name].to_numpy(np.int64).view(np.uint64)
    models = _estimate(counts, order)
    models.limits = _limits(models, sample.where("rank % 10 = 0").select("language", "text").toPandas())
    return models


def identified_language(models: LanguageModels, text: Column) -> Column:
    """A struct of language, score and accepted for each text.

    Null texts and texts without a letter are ``und``, score 0 and are not accepted.
    """

    @F.pandas_udf("language string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [models.identify(texts[low:high]) for low, high in _stretches(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else models.identify([])

    return identify(text)
