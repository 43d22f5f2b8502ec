"""Features in short form: the same vectors and fits, without room for every slot of a vocabulary."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabseg.operators import cluster
from tabseg.operators.mixture import fit_mixture, load_mixture
from tabseg.plans import jobs


def visits(spark, levels):
    """Two groups of made-up visits with a category of ``levels`` levels and a small one."""
    pick = np.random.default_rng(5)
    rows = [(i, float(pick.normal() + 6 * (i % 2)), float(pick.normal()), f"p{pick.integers(levels)}", "abc"[i % 3]) for i in range(levels * 10)]
    return spark.createDataFrame(rows, "id long, x double, y double, place string, kind string")


def test_stored_rows_do_not_grow_with_the_vocabulary(spark, tmp_dir):
    ft = jobs.prepare_features(visits(spark, 300), None, tmp_dir)
    stored = spark.read.parquet(ft.table_path).select("encoded.*").first()
    assert (len(stored["levels"]), len(stored["numbers"])) == (2, 2)
    direct = {r["id"]: r["features"] for r in ft.state.transform(visits(spark, 300)).collect()}
    assert {r["id"]: r["features"] for r in jobs.features_output(ft, ["id"]).collect()} == direct
    assert len(direct[0]) == 299 + 2 + 2


def test_mixture_is_the_same_on_written_out_vectors(spark, tmp_dir):
    ft = jobs.prepare_features(visits(spark, 30), None, tmp_dir)
    short, whole = (fit_mixture(ft.frame, 2, 3, c, max_iter=5, layout=["_c1"]) for c in ("encoded", "features"))
    assert short.log_likelihood == pytest.approx(whole.log_likelihood, rel=1e-7)
    assert np.allclose(short.params.means, whole.params.means, atol=1e-5)
    assert np.allclose(short.params.covariances, whole.params.covariances, atol=1e-5)
    short.save(f"{tmp_dir}/mixture")
    both = load_mixture(spark, f"{tmp_dir}/mixture").transform(ft.frame, "encoded").withColumnRenamed("probability", "p").drop("prediction")
    for r in whole.transform(both, "features").select("p", "probability").collect():
        assert r["p"] == pytest.approx(r["probability"], abs=1e-4)


def test_kmeans_errors_are_the_same_on_written_out_vectors(spark, tmp_dir):
    ft = jobs.prepare_features(visits(spark, 30), None, tmp_dir)
    fitted = ft.fit("KMeans", 3, 3)
    scored = fitted.transform(ft.frame, "encoded")
    short, whole = (
        {r["prediction"]: r["sse"] for r in cluster.cluster_summary(scored, fitted.centres(), c).collect()} for c in ("encoded", "features")
    )
    assert short == pytest.approx(whole)
    assert scored.where(F.col("prediction").isNull()).count() == 0
