"""Laws of the named jobs on the smallest tables and on the odd copy."""

import math

import numpy as np
import pytest

from tabseg.operators.features import load_feature_state
from tabseg.plans import queries as q
from tabseg.sources.parquet import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def count(spark, base, table):
    return read_table(spark, base, table).count()


def test_auto_features_rows_and_width(spark, base):
    out = q.auto_features_passengers(spark, base)
    rows = out.collect()
    assert len(rows) == count(spark, base, "passengers")
    widths = {len(r["features"]) for r in rows}
    layout = q.feature_vector_layout_passengers(spark, base).collect()
    assert widths == {len(layout)}
    assert sorted(r["position"] for r in layout) == list(range(len(layout)))
    assert dict(out.dtypes)["survived"] == "double"


def test_fitted_state_reproduces_features(spark, base):
    state_rows = q.fitted_feature_state_passengers(spark, base).collect()
    stats = {(r["column_name"], r["statistic"], r["level"]): r["value"] for r in state_rows}
    assert ("age", "mean", None) in stats and ("age", "stddev", None) in stats
    assert any(k[0] == "sex" and k[1] == "level" for k in stats)
    from tabseg.operators.features import fit_feature_state
    from tabseg.session import run_dir

    df = read_table(spark, base, "passengers")
    path = run_dir(spark, "test_state")
    fit_feature_state(df, "survived").save(path)
    loaded = load_feature_state(spark, path).transform(df).select("passenger_id", "features").collect()
    direct = q.auto_features_passengers(spark, base).select("passenger_id", "features").collect()
    assert sorted(map(tuple, loaded)) == sorted(map(tuple, direct))


def test_equal_vectors_share_prediction(spark, base):
    feats = {r["shopper_id"]: tuple(r["features"]) for r in q.auto_features_shoppers(spark, base).collect()}
    result = q.segment_shoppers_kmeans(spark, base).select("shopper_id", "prediction").collect()
    by_vec = {}
    for r in result:
        by_vec.setdefault(feats[r["shopper_id"]], set()).add(r["prediction"])
    assert all(len(v) == 1 for v in by_vec.values())


def test_new_shoppers_batch_and_stream_agree(spark, base):
    batch = q.assign_new_shoppers(spark, base).collect()
    stream = q.stream_score_shoppers(spark, base).collect()
    scored = q.score_new_shoppers(spark, base).collect()
    assert len(batch) == len(stream) == len(scored)
    def key(r):
        return r["shopper_id"], tuple(r["features"])

    assert sorted(map(key, batch)) == sorted(map(key, stream)) == sorted(map(key, scored))


def test_approx_profile_within_tolerance(spark, base):
    exact = {r["column_name"]: r for r in q.cardinality_filter_shoppers(spark, base).collect()}
    approx = {r["column_name"]: r for r in q.approx_cardinality_profile_shoppers(spark, base).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert abs(a["n_levels_estimate"] - e["n_levels"]) <= 0.05 * e["n_levels"]
        assert a["n_rows"] == e["n_rows"]


def test_export_result_csv(spark, base):
    out = q.export_result_csv(spark, base).collect()
    src = read_table(spark, base, "passengers").collect()
    assert len(out) == len(src)
    trimmed = sorted((r["passenger_id"], r["sex"].strip() if r["sex"] and r["sex"].strip() else None) for r in src)
    assert sorted((r["passenger_id"], r["sex"]) for r in out) == trimmed


def test_skip_unseen_and_layout(spark, base):
    later = read_table(spark, base, "passengers").where("sailed_on >= DATE'2026-01-01'").count()
    kept = q.skip_unseen_levels_passengers(spark, base).count()
    assert 0 <= kept <= later
    layout = q.stable_layout_passengers(spark, base).collect()
    assert len(layout) == count(spark, base, "passengers")
    assert {r["part"] for r in layout} <= set(range(10))


def test_gmm_jobs(spark, base):
    flowers = q.cluster_flowers_gmm(spark, base).collect()
    assert len(flowers) == count(spark, base, "flowers")
    assert all(0 <= r["prediction"] < 3 for r in flowers)
    best = q.gmm_best_of_restarts_passengers(spark, base).collect()
    assert len({r["best_seed"] for r in best}) == 1 and best[0]["best_seed"] in range(3, 8)
    membership = q.gmm_membership_flowers(spark, base).collect()
    for r in membership:
        if r["probability"] is not None:
            assert sum(r["probability"]) == pytest.approx(1.0)
            assert r["prediction"] == int(np.argmax(r["probability"]))
    collapse = q.mixture_collapse_check_digits(spark, base).first()
    assert collapse["n_rows"] == count(spark, base, "digits")
    assert collapse["collapsed"] == (collapse["n_uniform"] == collapse["n_rows"])


def test_manifest_and_slots(spark, base):
    manifest = {r["column_name"]: r for r in q.feature_manifest_shoppers(spark, base).collect()}
    assert manifest["responded"]["role"] == "target" and manifest["shopper_id"]["role"] == "ignored"
    slots = q.one_hot_slots_shoppers(spark, base).collect()
    for r in slots:
        m = manifest[r["column_name"]]
        if r["slot"] is not None:
            assert r["position"] == m["first_slot"] + r["slot"]
    assert not any(math.isnan(r["imputed"]) for r in q.mean_impute_shoppers(spark, base).collect())
