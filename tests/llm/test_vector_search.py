"""Best inner products against all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabseg.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, k):
    usable = {}
    for key, vector in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = [math.floor(1024 * float(np.float32(x))) for x in vector]
    out = set()
    for q in (key for key in usable if key % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), key) for key, v in usable.items()
                        if key != q and len(v) == len(usable[q]))
        out |= {(q, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("size", [5, 1500])
def test_best_match_all_pairs(spark, size):
    values = np.random.default_rng(2).normal(size=(size, 6)).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(values.tolist())]
    rows += [(size + i, rows[3][1]) for i in range(15)]  # many ties
    rows += [(5000, None), (5010, [1.0, None]), (5020, [float("nan")] * 6), (5030, [float("inf")] * 6), (None, [1.0] * 6),
             (5040, [1.0, -2.0]), (5041, [0.5, 0.25]), (5050, []), (10, rows[0][1]) if size < 10 else (size + 3, rows[3][1])]
    docs = spark.createDataFrame([(k, v, "x") for k, v in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in top_inner_products(docs, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 10)


def test_large_values_stay_exact(spark):
    rows = [(i, [1e6 + i, 9e5 - i]) for i in range(30)]
    docs = spark.createDataFrame([(k, v, "x") for k, v in rows], SCHEMA)
    assert {tuple(r) for r in top_inner_products(docs, F.col("vec_id") % 10 == 0).collect()} == expected(rows, 10)


def test_empty_table(spark):
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
