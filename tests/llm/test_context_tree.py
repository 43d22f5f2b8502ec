"""Context-tree weighting against a direct computation.  All texts are made up for the test."""

import random
import re
import tracemalloc
from collections import Counter
from math import exp, isclose, lgamma, log, log10, pi

from pyspark.sql import functions as F

from tabseg.llm.context_tree import DEPTH, WORDS, _Block, score_texts


def decisions(text):
    """(context bytes, nearest first; bits before; bit) for every bit of a text."""
    data = bytes(DEPTH) + (text or "").encode()
    for i in range(DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        for b in range(8):
            yield data[i - DEPTH:i][::-1], bits[:b], int(bits[b])


def direct_scores(rows):
    counts = {}
    for text, training in rows:
        for context, bits, bit in decisions(text) if training else ():
            for d in range(DEPTH + 1):
                counts.setdefault((context[:d], bits), [0, 0])[bit] += 1
    own = {k: lgamma(a + .5) + lgamma(b + .5) - lgamma(a + b + 1) - log(pi) for k, (a, b) in counts.items()}
    longer, seen = Counter(), {}
    for k in sorted(counts, key=lambda k: -len(k[0])):
        if len(k[0]) == DEPTH:
            seen[k] = own[k]
        else:
            high = max(own[k], longer[k])
            seen[k] = high + log(exp(own[k] - high) + exp(longer[k] - high)) - log(2)
        if k[0]:
            longer[k[0][:-1], k[1]] += seen[k]
    out = []
    for text, _ in rows:
        total = 0
        for context, bits, bit in decisions(text):
            chance = None
            for d in range(DEPTH, -1, -1):
                k = context[:d], bits
                if k in counts:
                    p = (counts[k][bit] + .5) / (sum(counts[k]) + 1)
                    ratio = exp(min(own[k] - longer[k], 600))
                    chance = p if chance is None or d == DEPTH else (ratio * p + chance) / (ratio + 1)
            total += log10(0.5 if chance is None else chance)
        out.append(total)
    return out


def tokens(text):
    return re.findall("[^\t-\r ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def check(spark, rows):
    docs = spark.createDataFrame([(i, *r, 1.5) for i, r in enumerate(rows)], "doc_id long, text string, train boolean, score double")
    found = sorted(score_texts(docs.repartition(3), F.col("train")).collect())
    counts = Counter(t for text, training in rows if training for t in tokens(text))
    n = sum(counts.values())
    assert [r.doc_id for r in found] == list(range(len(rows)))
    for r, (text, training), score in zip(found, rows, direct_scores(rows)):
        words = tokens(text)
        base = sum(log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.training, r.n_bytes, r.n_tokens, r.n_known, r.train_tokens) == (
            bool(training), len((text or "").encode()), len(words), sum(counts[w] > 0 for w in words), n)
        assert isclose(r.score, score, rel_tol=1e-6) and isclose(r.base_score, base, rel_tol=1e-6)
    return found


def test_scores_match_a_direct_computation(spark):
    pick = random.Random(4)
    words = ["the", "The", "then", "there", "on", "Öl", "ölig", "x\xa0y", "\t", "\n", "ab" * 9]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 30))), pick.random() < 0.7) for _ in range(60)]
    check(spark, [*rows, (None, True), ("", False), ("never seen", None), rows[0], rows[0], ("on " * 400, True)])


def test_without_training_texts(spark):
    found = check(spark, [("abc", False), (None, False)])
    assert isclose(found[0].score, 24 * log10(0.5), rel_tol=1e-6)


def test_empty_table_and_held_out_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).collect() == []
    pick = random.Random(1)
    text = lambda: " ".join(pick.choices(["thation", "ingere", "onthe", "edtion", "haere"], k=50))
    rows = [(i, text() if i else "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=400))) for i in range(60)]
    found = {r.doc_id: r.score / r.n_bytes for r in score_texts(spark.createDataFrame(rows, docs.schema), F.col("doc_id") % 10 != 0).collect()}
    assert found[0] < 5 * found[10] and all(found[i] > -0.25 for i in (10, 20, 30, 40, 50))


def test_words_of_a_block_are_hashed_in_little_memory():
    text = b" ".join(b"Word%d" % (i % 5_000) for i in range(300_000))
    tracemalloc.start()
    block = _Block([(b"", text, True)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 55 * len(text)
    words, _ = block.asked[WORDS]
    assert len(words) == 300_001 and len(set(words.tolist())) == 5_001
    assert (words[:5_000] == words[5_000:10_000]).all()
