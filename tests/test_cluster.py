import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabseg.operators import cluster
from tabseg.operators.assign import mixture_membership, nearest_centre
from tabseg.operators.features import FeatureState, NumericFeature
from tabseg.operators.layout import stable_layout
from tabseg.operators.mixture import Blocks, MixtureParams, given_slots, log_joint
from tabseg.plans import jobs

from fixtures import blobs


def renumbered(rows, key, pred):
    """Cluster ids renamed by the smallest key in each cluster, in key order."""
    first = {}
    for r in sorted(rows, key=lambda r: r[key]):
        first.setdefault(r[pred], len(first))
    return {r[key]: first[r[pred]] for r in rows}


def test_parameters_checked_before_work(spark, tmp_dir):
    df = blobs(spark)
    with pytest.raises(cluster.ParameterError):
        jobs.cluster_table(df, "gmm", 3, 3, "g", tmp_dir)
    with pytest.raises(cluster.ParameterError):
        jobs.cluster_table(df, "KMeans", 1, 3, "g", tmp_dir)
    with pytest.raises(cluster.ParameterError):
        jobs.cluster_table(df, "KMeans", 3, 3, "G", tmp_dir)
    assert os.listdir(tmp_dir) == []  # nothing written


def test_kmeans_recovers_planted_groups(spark, tmp_dir):
    df = stable_layout(blobs(spark), "c_custkey", 4)
    result = jobs.cluster_table(df, "KMeans", 3, 3, "g", tmp_dir, keys=["c_custkey"])
    rows = result.collect()
    got = renumbered(rows, "c_custkey", "prediction")
    assert all(got[r["c_custkey"]] == int(r["g"]) for r in rows)
    assert result.columns == ["c_custkey", "x", "y", "g", "prediction"]


def test_kmeans_in_blocks_finds_the_clusters_of_single_rows(spark, tmp_dir):
    rows = [(i, "abcdefgh"[i * i % 7], float(i % 3 * 10 + i % 5), float(i % 3)) for i in range(200)]
    ft = jobs.prepare_features(spark.createDataFrame(rows, "id bigint, kind string, x double, y double"), None, tmp_dir)
    data = cluster.with_vector(ft.frame, jobs.ENCODED).select(cluster.VECTOR_COL).coalesce(1).persist()
    estimator = cluster.kmeans_estimator(3, 3)
    assert estimator.getSolver() == "block"
    blocks, single = (sorted(map(list, e.fit(data).clusterCenters())) for e in (estimator, estimator.copy().setSolver("row")))
    data.unpersist()
    assert np.allclose(blocks, single, atol=1e-9)


def test_gmm_best_of_seeds_recovers_groups(spark, tmp_dir):
    df = stable_layout(blobs(spark), "c_custkey", 4)
    ft = jobs.prepare_features(df, "g", tmp_dir)
    best, scores = cluster.fit_best_of_seeds(ft.frame, 3, [3, 4, 5, 6, 7])
    assert best.log_likelihood == max(s for _, s in scores)
    scored = best.transform(ft.frame).select(ft.column("c_custkey").alias("k"), ft.column("g").alias("g"), "prediction")
    rows = scored.collect()
    got = renumbered(rows, "k", "prediction")
    assert all(got[r["k"]] == r["g"] for r in rows)
    probs = best.transform(ft.frame).select("probability").collect()
    assert all(abs(sum(r[0]) - 1) < 1e-9 for r in probs)


def test_kmeans_rows_are_nearest_their_centre(spark, tmp_dir):
    df = blobs(spark, 150)
    ft = jobs.prepare_features(df, "g", tmp_dir)
    fitted = cluster.fit_clusters(ft.frame, "KMeans", 3, 3)
    centres = np.array(fitted.centres())
    for r in fitted.transform(ft.frame).select("features", "prediction").collect():
        d = ((centres - np.array(r["features"])) ** 2).sum(axis=1)
        assert d[r["prediction"]] == pytest.approx(d.min())
    summary = cluster.cluster_summary(fitted.transform(ft.frame), fitted.centres()).collect()
    assert sum(r["size"] for r in summary) == 150
    assert sum(r["share"] for r in summary) == pytest.approx(1.0)


def test_collapse_is_detected(spark):
    scored = spark.createDataFrame([([1 / 3] * 3,), ([1 / 3 + 1e-7, 1 / 3, 1 / 3 - 1e-7],)], "probability array<double>")
    row = cluster.collapse_profile(scored, 3).first()
    assert row["n_uniform"] == 2 and row["collapsed"]
    with pytest.raises(cluster.CollapsedMixtureError):
        cluster.assert_not_collapsed(scored, 3)
    fine = spark.createDataFrame([([0.9, 0.05, 0.05],), ([1 / 3] * 3,)], "probability array<double>")
    assert not cluster.collapse_profile(fine, 3).first()["collapsed"]


CENTRES = [[5.0, 3.4, 1.5, 0.2], [6.0, 2.8, 4.4, 1.4], [6.5, 3.0, 5.5, 2.0]]
VARS = [[0.12, 0.14, 0.03, 0.01], [0.27, 0.10, 0.22, 0.04], [0.40, 0.10, 0.30, 0.08]]
WEIGHTS = [0.3, 0.3, 0.4]
COLS = ["a", "b", "c", "d"]


def measure_frame(spark):
    # Made-up specimens: typical, far away (millimetres), missing values and a tie.
    rows = [
        (1, 5.1, 3.5, 1.4, 0.2), (2, 6.1, 2.9, 4.5, 1.4), (3, 65.0, 30.0, 55.0, 20.0),
        (4, None, 3.0, 1.0, 1.0), (5, math.nan, 3.0, 1.0, 1.0), (6, 5.5, 3.1, 2.95, 0.8),
    ]
    return spark.createDataFrame(rows, "id bigint, a double, b double, c double, d double")


def test_nearest_centre_brute_force(spark):
    got = {r["id"]: r for r in nearest_centre(measure_frame(spark), COLS, CENTRES).collect()}
    c = np.array(CENTRES)
    for r in measure_frame(spark).collect():
        x = [r[k] for k in COLS]
        if any(v is None or math.isnan(v) for v in x):
            assert got[r["id"]]["cluster"] is None and got[r["id"]]["distance"] is None
            continue
        d = np.sqrt(((c - np.array(x)) ** 2).sum(axis=1))
        assert got[r["id"]]["cluster"] == int(np.argmin(d))
        assert got[r["id"]]["distance"] == pytest.approx(d.min())


def test_mixture_membership_log_space(spark):
    got = {r["id"]: r for r in mixture_membership(measure_frame(spark), COLS, WEIGHTS, CENTRES, VARS).collect()}
    for r in measure_frame(spark).collect():
        x = np.array([r[k] if r[k] is not None else np.nan for k in COLS])
        if np.isnan(x).any():
            assert got[r["id"]]["probability"] is None and got[r["id"]]["prediction"] is None
            continue
        logs = np.array([
            math.log(w) - 0.5 * np.sum(np.log(2 * math.pi * np.array(v)) + (x - np.array(m)) ** 2 / np.array(v))
            for w, m, v in zip(WEIGHTS, CENTRES, VARS)
        ])
        p = np.exp(logs - logs.max())
        p /= p.sum()
        assert got[r["id"]]["probability"] == pytest.approx(list(p), abs=1e-12)
        assert sum(got[r["id"]]["probability"]) == pytest.approx(1.0)
        assert got[r["id"]]["prediction"] == int(np.argmax(logs))


def test_stable_layout_repeats(spark):
    df = blobs(spark).union(blobs(spark).limit(10))
    a = stable_layout(df, "c_custkey", 10, "part").select("c_custkey", "part").collect()
    b = stable_layout(df.repartition(7), "c_custkey", 10, "part").select("c_custkey", "part").collect()
    assert sorted(a) == sorted(b)
    parts = {}
    for k, p in a:
        assert 0 <= p < 10
        assert parts.setdefault(k, p) == p
    within = stable_layout(df, "c_custkey", 10).withColumn("p", F.spark_partition_id()).collect()
    by_part = {}
    for r in within:
        by_part.setdefault(r["p"], []).append(r["c_custkey"])
    assert all(v == sorted(v) for v in by_part.values())


def test_mixture_leaves_out_components_without_a_share():
    order, (n, m, k) = np.random.default_rng(5), (60, 200, 3)
    centres, own = 20 * order.normal(size=(k, m)), np.arange(n) % k
    x = centres[own] + order.normal(size=(n, m))
    x[0] = centres[:2].mean(axis=0)  # lies between two components, so both have a share
    centres[1] = centres[0] + 0.1
    spread = np.array([np.diag(order.uniform(0.5, 2.0, m)) for _ in range(k)])
    params = MixtureParams(Blocks(()), np.full(k, 1 / k), np.ones((k, 1)), centres, np.zeros((k, 1, m)), spread, 1e-6)
    found = log_joint(np.zeros(n, np.int32), x, *params.factors())
    variances = np.array([np.diag(s) for s in spread])
    apart = ((x[:, None] - centres) ** 2 / variances).sum(axis=2)
    whole = np.log(1 / k) - 0.5 * (apart + np.log(2 * np.pi * variances).sum(axis=1))
    left_out = np.isneginf(found)
    assert left_out.any() and not left_out.all(axis=1).any()
    np.testing.assert_allclose(found[~left_out], whole[~left_out])
    assert (np.exp(whole - whole.max(axis=1, keepdims=True))[left_out] == 0).all()


def test_large_feature_tables_are_split_more_finely_than_asked():
    numerics = [NumericFeature(f"px{i}", "int", 1.0, 1.0) for i in range(784)]
    state = FeatureState(None, "unknown", 0.15, 360_000, [], numerics, [])
    seen = {}
    table = jobs.FeatureTable("", "", state, None)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tabseg.operators.cluster.fit_clusters", lambda *args, **options: seen.update(options))
        table.fit("GMM", 10, 3, partitions=2)
    assert seen["partitions"] == 360_000 * 784 // jobs.PARTITION_NUMBERS


def test_rows_with_the_same_categories_share_their_part_of_the_density():
    order, blocks, n, k = np.random.default_rng(9), Blocks((2, 3)), 400, 2
    levels = np.stack([order.integers(0, 3, n), order.integers(0, 4, n)], axis=1).astype(np.int32)
    numbers = order.normal(size=(n, 2)) + levels
    whole = np.hstack([np.eye(3)[levels[:, 0], :2], np.eye(4)[levels[:, 1], :3], numbers])
    level, others = blocks.split(levels, numbers)
    hot, weights = np.eye(4)[level], [0.5, 0.5]
    means, shares = np.array([others.mean(axis=0), others.mean(axis=0) + 0.1]), np.tile(hot.mean(axis=0), (k, 1))
    across = np.tile(hot.T @ others / n - np.outer(hot.mean(axis=0), others.mean(axis=0)), (k, 1, 1))
    params = MixtureParams(blocks, np.array(weights), shares, means, across, np.tile(np.cov(others.T, bias=True) + 1e-6 * np.eye(4), (k, 1, 1)), 1e-6)
    rows = blocks.sort(levels)
    _, stretch, level, slots = blocks.alike(levels[rows])
    factors = given_slots(level, slots, *params.factors())
    assert factors[1].shape == (k, 12, 2)  # one row for each of the 12 pairs of levels, and numbers only
    found = log_joint(stretch, numbers[rows], *factors)
    for j in range(k):
        apart, covariance = whole[rows] - params.means[j], params.covariances[j]
        exponent = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(covariance), apart)
        want = np.log(0.5) - 0.5 * (exponent + np.linalg.slogdet(2 * np.pi * covariance)[1])
        np.testing.assert_allclose(found[:, j], want, rtol=1e-6)
