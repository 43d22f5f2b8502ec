"""Clustering jobs keep every source value, and fits do not depend on storage or machine."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabseg.operators import cluster
from tabseg.operators.features import MANIFEST_SCHEMA, FeatureError
from tabseg.operators.mixture import fit_mixture, load_mixture
from tabseg.plans import jobs
from tabseg.plans import queries as q
from tabseg.sources.parquet import read_table

from fixtures import blobs

JOBS = [
    (q.cluster_flowers_gmm, "flowers", 3), (q.cluster_flowers_kmeans, "flowers", 3), (q.segment_shoppers_gmm, "shoppers", 6),
    (q.segment_shoppers_kmeans, "shoppers", 6), (q.cluster_from_feature_table_shoppers, "shoppers", 6),
    (q.cluster_passengers_gmm, "passengers", 3), (q.cluster_passengers_kmeans, "passengers", 3),
    (q.resume_staged_run, "shoppers", 6), (q.cluster_digits_kmeans, "digits", 10), (q.cluster_digits_gmm, "digits", 10),
]


def told_apart(value, kind):
    """A value as the result must have it: numbers as double, missing strings filled, NaN not NULL."""
    if kind == "string":
        return "unknown" if value is None else value
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return float(value) if value is not None and kind in ("int", "double") else value


@pytest.mark.parametrize("job, table, k", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_every_source_value_is_kept(spark, sf001, job, table, k):
    source = read_table(spark, sf001, table)
    result = job(spark, sf001)
    names = [c for c in result.columns if c != "prediction"]
    kinds = dict(source.dtypes)
    want = sorted((repr([told_apart(r[c], kinds[c]) for c in names]) for r in source.select(*names).collect()))
    rows = result.collect()
    assert sorted(repr([told_apart(r[c], kinds[c]) for c in names]) for r in rows) == want
    assert {r["prediction"] for r in rows} <= set(range(k))


@pytest.mark.parametrize("algorithm", ["KMeans", "GMM"])
def test_same_clusters_however_the_rows_are_stored(spark, algorithm):
    pick = np.random.default_rng(4)
    rows = [(i, (pick.normal(size=3) + 2 * (i % 4)).tolist()) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    fits = [cluster.fit_clusters(d, algorithm, 4, 3) for d in (df.repartition(1), df.orderBy(F.rand(2)).repartition(7))]
    first, second = ({r["id"]: r["prediction"] for r in f.transform(df).collect()} for f in fits)
    assert first == second and len(set(first.values())) == 4


def test_mixture_of_a_large_mean_and_a_small_deviation(spark, tmp_dir):
    pick = np.random.default_rng(6)
    rows = [([1.7e9 + 100 * pick.normal() + 2000 * (i % 2), pick.normal()],) for i in range(3000)]
    df = spark.createDataFrame(rows, "features array<double>")
    fit = fit_mixture(df, 2, 3, partitions=20)  # more than are added up in one place
    assert sorted(fit.params.means[:, 0] - 1.7e9) == pytest.approx([0, 2000], abs=15)
    assert np.sqrt(fit.params.covariances[:, 0, 0]) == pytest.approx([100, 100], rel=0.1)
    fit.save(f"{tmp_dir}/mixture")
    again = load_mixture(spark, f"{tmp_dir}/mixture")
    assert again.transform(df).collect() == fit.transform(df).collect()


def log_likelihood(x, params):
    total = np.zeros(len(x))
    for weight, mean, covariance in zip(params.weights, params.means, params.covariances):
        apart = x - mean
        exponent = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(covariance), apart)
        total += weight * np.exp(-exponent / 2) / np.sqrt(np.linalg.det(2 * np.pi * covariance))
    return np.log(total).sum()


def test_log_likelihood_belongs_to_the_returned_mixture(spark):
    pick = np.random.default_rng(8)
    x = np.concatenate([pick.normal(size=(200, 2)), pick.normal(size=(200, 2)) + 1.5])
    df = spark.createDataFrame([(r.tolist(),) for r in x], "features array<double>")
    for iterations in (1, 3, 100):
        fit = fit_mixture(df, 2, 3, max_iter=iterations)
        assert fit.log_likelihood == pytest.approx(log_likelihood(x, fit.params), abs=1e-6)


def test_manifest_with_another_column_name_is_refused(spark, tmp_dir):
    jobs.prepare_features(blobs(spark, 60), "g", tmp_dir)
    path = f"{tmp_dir}/feature_state/manifest"
    manifest = spark.read.parquet(path).replace("x", "not_there", "column_name").collect()
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).write.mode("overwrite").parquet(path)
    with pytest.raises(FeatureError):
        jobs.open_feature_table(spark, tmp_dir)


def test_streams_read_tables_of_several_files(spark, sf001, tmp_dir):
    for name in ("run_log", "shoppers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert q.stream_append_run_history(spark, tmp_dir).count() == spark.read.parquet(f"{sf001}/run_log.parquet").count()
    score = lambda job: sorted((r["shopper_id"], r["prediction"]) for r in job(spark, tmp_dir).collect())
    assert score(q.stream_score_shoppers) == score(q.assign_new_shoppers)


def test_date_bound_reaches_the_scan(spark, sf001):
    rows = q.shopper_new_rows(read_table(spark, sf001, "shoppers"))
    assert "GreaterThanOrEqual(updated_at" in rows._jdf.queryExecution().toString()


def test_export_in_several_files(spark, tmp_dir):
    df = blobs(spark, 200).repartition(3)
    jobs.cluster_table(df, "KMeans", 3, 3, "g", tmp_dir, keys=["c_custkey"], one_file=False)
    assert spark.read.option("header", True).csv(f"{tmp_dir}/result_csv").count() == 200


def test_every_job_describes_the_exported_segments(spark, sf001):
    exported = q.segment_shoppers_kmeans(spark, sf001).groupBy("prediction").count().collect()
    described = q.cluster_size_summary_shoppers(spark, sf001).select("prediction", "size").collect()
    assert {tuple(r) for r in described} == {tuple(r) for r in exported}
