"""Collocations against counts in memory.  All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabseg.llm import collocations as c


def expected(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 2 * n >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, n in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts():
    pick = random.Random(2)
    words = ["The", "the", "of", "Ärger", "ärger", "a\xa0b", "x", "new", "york", "city", " ", "z-1"]
    rows = []
    for i in range(300):
        parts = [" ".join(pick.choices(words, weights=range(1, 13), k=pick.randint(0, 6))) for _ in range(8)]
        parts[pick.randrange(8)] = "in New York City"
        rows.append((pick.choice([". ", "\t", "\r\n", " ! ", "\x0b"]).join(parts), pick.choice(["en", "en", "de", None])))
    return [*rows, (None, "en"), ("", "fr"), (" \t.", None), ("word " * 3000, "de"), rows[0], rows[0]]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (3, 10, 4), (4, 3, 2000), (2, 1, 9999)])
def test_matches_counts_in_memory(spark, longest, least, top):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, "x", i) for i, r in enumerate(rows)], "text string, lang string, n int, phrase string, w1 int")
    found = c.collocations(docs.repartition(5), longest, least, top).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, longest, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**14 - 1, 10**14, 10**14 + 1), (999_999_999_999, 10**12, 999_999_999_999), (10, 10, 10)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", c.cut_score(F.col("a"), F.col("l"), F.col("r")))
    assert {tuple(r) for r in found.collect()} == {(a, l, r, 10**6 * a * a // (l * r)) for a, l, r in rows}


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_memory_of_earlier_texts_is_given_back(monkeypatch):
    released = []
    monkeypatch.setattr(c.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    windows, _ = c._windows([c.Part("en", "One two. three", "", True)], ["w1", "w2"])
    assert windows["w1"].to_pylist() == ["one", "two", "three"]
    assert released
