import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tabseg.operators import profile
from tabseg.operators.exact import exact_sums
from tabseg.operators.features import fit_feature_state


def test_sums_equal_fractions(spark):
    draw = random.Random(5)
    wide = [draw.choice([-1, 1]) * draw.random() * 2.0 ** draw.randint(-900, 1000) for _ in range(400)]
    columns = {
        "wide": wide,
        "alike": [draw.gauss(1e6, 1e-3) for _ in range(400)],
        "powers": [2.0 ** (n % 200 - 100) * (-1) ** (n // 200) for n in range(400)],
        "odd": [None, math.nan, 0.0, -0.0, 1.5] * 80,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    for found, values in zip(exact_sums(df, [F.col(c) for c in columns]), columns.values()):
        present = [v for v in values if v is not None and not math.isnan(v)]
        assert found.finite == sum(map(Fraction, present))
        assert (found.rows, found.present, found.infinite) == (400, len(present), None)


def test_infinite_values_and_empty_tables(spark):
    df = spark.createDataFrame([(math.inf, math.inf), (1.0, -math.inf), (2.0, None)], "a double, b double")
    a, b = exact_sums(df, [F.col("a"), F.col("b")])
    assert a.over(3) == math.inf and a.finite == 3 and math.isnan(b.over(2))
    n, moments = profile.numeric_moments(df, ["a"])
    assert n == 3 and moments["a"].mean == math.inf and math.isnan(moments["a"].var_present)
    n, moments = profile.numeric_moments(df.limit(0), ["a"])
    assert n == 0 and moments["a"].all_missing


def test_features_do_not_depend_on_storage(spark, tmp_dir):
    draw = random.Random(8)
    rows = [(i, draw.lognormvariate(0, 9), draw.gauss(1e5, 1), draw.randint(0, 99), "abc"[i % 3]) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, n int, c string")
    found = []
    for files in (1, 50):
        df.orderBy(F.xxhash64("id", F.lit(files))).repartition(files).write.parquet(f"{tmp_dir}/{files}")
        stored = spark.read.parquet(f"{tmp_dir}/{files}")
        found.append({r["id"]: r["features"] for r in fit_feature_state(stored).transform(stored).collect()})
    assert found[0] == found[1]


def test_long_levels_are_counted_by_digest(spark):
    long = ["x" * 5000 + str(i % 7) for i in range(100)]
    short = [None, "", "unknown", "é" * 7, "é" * 8, "a" * 15, "a" * 16, "a" * 17, "A", "a "] * 10
    df = spark.createDataFrame(list(zip(long, short)), "long string, short string")
    digests = profile.distinct_levels(df, ["long", "short"])
    assert digests.agg(F.max(F.octet_length("digest"))).first()[0] == 16
    counts = {r["column_name"]: r["n_levels"] for r in profile.cardinality(digests, 100).collect()}
    assert counts == {"long": 7, "short": 9}


def test_large_vocabulary_is_ranked_by_several_tasks(spark):
    counts = spark.range(20000).select(
        F.when(F.col("id") % 10 == 0, "few").otherwise("many").alias("column_name"),
        F.sha1(F.col("id").cast("string")).alias("level"), (F.col("id") % 5).alias("n"),
    )
    expected = {}
    for row in sorted(counts.collect(), key=lambda r: (r["column_name"], -r["n"], r["level"])):
        expected.setdefault(row["column_name"], []).append(row["level"])
    ranked = profile.ranked_levels(counts).collect()
    assert len(ranked) == 20000
    assert all(expected[r["column_name"]][r["rank"]] == r["level"] for r in ranked)
