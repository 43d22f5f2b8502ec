import math

import pytest
from pyspark.sql import functions as F

from tabseg.operators.features import FeatureError, LevelLimitError, fit_feature_state, load_feature_state
from tabseg.operators.roles import column_roles
from tabseg.plans import jobs

from fixtures import EDGE40_EXPECTED, EDGE40_SCHEMA, edge40, edge40_rows


def vectors(df, key="id", col="features"):
    return {r[key]: r[col] for r in df.select(key, col).collect()}


def test_roles_follow_schema_types(spark):
    roles = {r.name: r for r in column_roles(edge40(spark).schema, "label")}
    assert roles["id"].role == "ignored"
    assert roles["flag"].role == "ignored"
    assert roles["label"].role == "target"
    # doubles first, then ints
    assert [roles[c].role_order for c in ["x", "flat", "n"]] == [0, 1, 2]
    assert [roles[c].role_order for c in ["colour", "five", "six"]] == [0, 1, 2]


def test_edge40_vectors(spark):
    df = edge40(spark)
    state = fit_feature_state(df, "label")
    assert state.width == 9
    got = vectors(state.transform(df))
    for key, expected in EDGE40_EXPECTED.items():
        assert got[key] == pytest.approx(expected, abs=1e-6)
    assert df.count() == 40


def test_edge40_state(spark):
    state = fit_feature_state(edge40(spark), "label")
    nums = {n.name: n for n in state.numerics}
    assert nums["n"].mean == pytest.approx(1.714286, abs=1e-6)
    assert nums["n"].stddev == pytest.approx(0.975900, abs=1e-6)
    assert nums["x"].mean == pytest.approx(20.5)
    assert nums["x"].stddev == pytest.approx(10.337882, abs=1e-6)
    assert nums["flat"].stddev == 0.0
    cats = {c.name: c for c in state.categoricals}
    assert cats["colour"].levels == ["red", "blue", "unknown"]
    assert cats["five"].levels == ["v0", "v1", "v2", "v3", "v4"]
    assert not cats["six"].kept and cats["six"].n_levels == 6


def test_filled_stddev_matches_direct_computation(spark):
    df = edge40(spark)
    state = fit_feature_state(df, "label")
    mean = {n.name: n.mean for n in state.numerics}
    direct = df.select(
        F.stddev_samp(F.coalesce(F.nanvl(F.col("x"), F.lit(mean["x"])), F.lit(mean["x"]))).alias("x"),
        F.stddev_samp(F.coalesce(F.col("n").cast("double"), F.lit(mean["n"]))).alias("n"),
    ).first()
    nums = {n.name: n for n in state.numerics}
    assert nums["x"].stddev == pytest.approx(direct["x"], rel=1e-12)
    assert nums["n"].stddev == pytest.approx(direct["n"], rel=1e-12)


def test_all_null_double_is_left_out(spark):
    rows = [r + (None,) for r in edge40_rows()]
    df = spark.createDataFrame(rows, EDGE40_SCHEMA + ", empty double")
    state = fit_feature_state(df, "label")
    assert state.width == 9
    manifest = {r[0]: r for r in state.manifest_rows()}
    assert manifest["empty"][3] is False and manifest["empty"][5] == 0


def test_single_level_column_gets_no_slots(spark):
    rows = [r + ("same",) for r in edge40_rows()]
    df = spark.createDataFrame(rows, EDGE40_SCHEMA + ", one string")
    state = fit_feature_state(df, "label")
    one = [c for c in state.categoricals if c.name == "one"][0]
    assert one.kept and one.slots == 0
    assert state.width == 9


def test_only_numerics_and_only_strings(spark):
    df = edge40(spark)
    nums = fit_feature_state(df.select("x", "n", "label"), "label")
    assert nums.width == 2
    strs = fit_feature_state(df.select("colour", "five"), None)
    assert strs.width == 6
    out = strs.transform(df.select("colour", "five"))
    assert out.count() == 40


def test_no_usable_column_and_no_rows(spark):
    df = edge40(spark)
    with pytest.raises(FeatureError):
        fit_feature_state(df.select("id", "flag", "six"), None).transform(df)
    with pytest.raises(FeatureError):
        fit_feature_state(df.where("id < 0"), "label")
    with pytest.raises(FeatureError):
        fit_feature_state(df, "no_such_column")


def test_unseen_level_is_skipped(spark):
    df = edge40(spark)
    state = fit_feature_state(df, "label")
    new = spark.createDataFrame(
        [(100, 1, 3.0, 5.0, "green", "v1", "v1", True, 0), (101, 1, 3.0, 5.0, None, "v1", "v1", True, 0)],
        EDGE40_SCHEMA,
    )
    kept = [r["id"] for r in state.transform(new).collect()]
    assert kept == [101]  # NULL is the seen level 'unknown'; 'green' was never seen


def test_level_limit_raises_before_indexing(spark):
    with pytest.raises(LevelLimitError, match="five"):
        fit_feature_state(edge40(spark), "label", max_levels=4)


def test_saved_state_reproduces_features(spark, tmp_dir):
    df = edge40(spark)
    state = fit_feature_state(df, "label")
    state.save(f"{tmp_dir}/state")
    loaded = load_feature_state(spark, f"{tmp_dir}/state")
    a, b = vectors(state.transform(df)), vectors(loaded.transform(df))
    assert a == b


def test_large_vocabulary_uses_join_path(spark, monkeypatch):
    import tabseg.operators.features as features

    df = edge40(spark)
    expected = vectors(fit_feature_state(df, "label").transform(df))
    monkeypatch.setattr(features, "INLINE_LEVELS", 2)
    state = features.fit_feature_state(df, "label")
    assert not [c for c in state.kept_categoricals if c.name == "five"][0].inline
    got = vectors(state.transform(df))
    assert got == expected


def test_dotted_and_clashing_names(spark, tmp_dir):
    df = edge40(spark).withColumnRenamed("x", "x.value").withColumnRenamed("colour", "features")
    df = df.withColumnRenamed("five", "category")
    ft = jobs.prepare_features(df, "label", tmp_dir)
    manifest = [r["column_name"] for r in spark.read.parquet(f"{ft.state_path}/manifest").collect()]
    assert {"x.value", "features", "category"} <= set(manifest)
    got = vectors(jobs.features_output(ft, ["id"]))
    for key, expected in EDGE40_EXPECTED.items():
        assert got[key] == pytest.approx(expected, abs=1e-6)


def test_feature_table_reopens_and_rejects_bad_manifest(spark, tmp_dir):
    ft = jobs.prepare_features(edge40(spark), "label", tmp_dir)
    again = jobs.open_feature_table(spark, tmp_dir)
    assert again.state.width == ft.state.width
    with pytest.raises(FeatureError):
        jobs.open_feature_table(spark, tmp_dir + "/nowhere")


def test_nan_and_null_both_take_the_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, math.nan), (4, 3.0)], "id bigint, v double")
    state = fit_feature_state(df, None)
    v = state.numerics[0]
    assert v.mean == 2.0
    got = vectors(state.transform(df))
    assert got[2] == got[3] == [2.0 / v.stddev]
