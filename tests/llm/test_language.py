"""Language models: probabilities that sum to one, held-out accuracy and odd texts."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabseg.llm import language
from tabseg.llm.language import (
    LanguageModels, _count_grams, _estimate, _stream, fit_language_models, identified_language,
)
from tabseg.llm.queries import identified_languages

ODD = [None, "", "123 !!! ###", "\n\t", "🎉🎉", "a", "x" * 300_000, "\x00the\x00 and퟿ of"]


def test_characters_after_any_context_have_total_probability_one():
    one, two = ["banana bandana", "an apple and a pear"], ["el pan y la manzana"]
    counts = [_count_grams(texts, 3).assign(language=name) for name, texts in (("one", one), ("two", two))]
    import pandas as pd

    models = _estimate(pd.concat(counts), 3)
    alphabet = sorted({c for text in one + two for c in text} - {" "}) + [" "]
    for context in ("ban", "zzz", "an ", "a p"):
        scores = np.exp([models._log_p(np.array([ord(x) for x in context + c], np.uint32))[0] for c in alphabet])
        unseen = np.exp(models._log_p(np.array([ord(x) for x in context + "q"], np.uint32))[0])
        assert scores.sum(axis=0) + unseen == pytest.approx(1, abs=1e-4)


def test_stream_folds_case_and_other_characters():
    codes, starts, lengths = _stream(["A1b  C", None, "?é"], 2)
    assert ["".join(map(chr, codes[s:s + n])) for s, n in zip(starts, lengths)] == ["a b c", "", "é"]


def test_scores_do_not_depend_on_neighbouring_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    models = fit_language_models(docs)
    texts = [r["text"] for r in docs.limit(20).collect()] + ODD
    together, _ = models.cross_entropy(texts)
    alone = np.concatenate([models.cross_entropy([t])[0] for t in texts])
    assert together == pytest.approx(alone, abs=1e-3)


def test_held_out_accuracy(spark, sf01):
    found = identified_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))
    ).first()
    assert held_out[0] > 0.97 and held_out[1] > 0.99


def test_copies_count_once_in_the_sample(spark):
    texts = [f"{a}{b} went along" for a in "abcdefgh" for b in "abcde"]
    schema = "text string, lang string"
    once = spark.createDataFrame([(t, "en") for t in texts], schema)
    copied = spark.createDataFrame([(t, "en") for i, t in enumerate(texts) for _ in range(1 + i % 7 * 10)], schema)
    want, got = (fit_language_models(docs, sample_texts=30) for docs in (once, copied))
    assert [x.tolist() for x in got.grams] == [x.tolist() for x in want.grams]
    assert got.limits.tolist() == want.limits.tolist()


def test_odd_texts(spark, sf001):
    models = fit_language_models(spark.read.parquet(f"{sf001}/documents.parquet"))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(ODD)], "doc_id long, text string, score double")
    got = [r["found"] for r in docs.select("doc_id", identified_language(models, F.col("text")).alias("found")).orderBy("doc_id").collect()]
    assert [g["language"] == "und" for g in got] == [True] * 5 + [False] * 3
    assert [g["accepted"] for g in got[:7]] == [False] * 5 + [True, False]
    assert all(0 <= g["score"] <= 1 for g in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    models = fit_language_models(docs)
    assert models.languages == [] and isinstance(models, LanguageModels)
    got = docs.select(identified_language(models, F.col("text")).alias("f")).collect()
    assert [tuple(r["f"]) for r in got] == [("und", 0.0, False)] * 2


def test_counting_needs_little_memory_and_no_text_boundary_matters():
    pick = np.random.default_rng(4)
    words = ["".join(pick.choice(list("abcdefgh"), 5)) for _ in range(300)]
    texts = [" ".join(pick.choice(words, 50_000)) for _ in range(10)] + ["", "ab"]
    language._folding()  # is kept, so it does not count
    tracemalloc.start()
    found = _count_grams(texts, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "_SLICE", 1 << 40)
        assert found.equals(_count_grams(texts, 3))
