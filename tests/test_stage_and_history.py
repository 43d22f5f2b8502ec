import os

import pytest
from pyspark.sql import functions as F

from tabseg.plans.staged import staged_cluster_run
from tabseg.streaming.jobs import append_stream

from fixtures import blobs


def test_staged_run_reuses_and_recomputes(spark, tmp_dir):
    df = blobs(spark, 120)
    stage_dir = f"{tmp_dir}/stages"
    log = []
    first = staged_cluster_run(df, stage_dir, "KMeans", 3, 3, "g", ["c_custkey"], log=log)
    assert [r for _, r in log] == [False, False, False, False]
    n = first.count()

    log = []
    again = staged_cluster_run(df, stage_dir, "KMeans", 3, 3, "g", ["c_custkey"], log=log)
    assert [r for _, r in log] == [True, True, True, True]
    assert sorted(again.collect()) == sorted(first.collect())

    log = []
    changed = staged_cluster_run(df, stage_dir, "KMeans", 2, 3, "g", ["c_custkey"], log=log)
    assert log == [("ingest", True), ("features", True), ("cluster", False), ("export", False)]
    assert changed.count() == n
    assert changed.agg(F.max("prediction")).first()[0] < 2


def test_cut_off_write_is_not_reused(spark, tmp_dir):
    df = blobs(spark, 60)
    stage_dir = f"{tmp_dir}/stages"
    staged_cluster_run(df, stage_dir, "KMeans", 3, 3, "g", ["c_custkey"])
    # A later input change leaves an attempt folder without a completion marker.
    other = blobs(spark, 61)
    from tabseg.sources.stage import content_fingerprint, fingerprint

    fp = fingerprint("ingest", content_fingerprint(other))
    other.write.parquet(f"{stage_dir}/ingest/{fp}-cutoff")  # written, never marked done
    log = []
    staged_cluster_run(other, stage_dir, "KMeans", 3, 3, "g", ["c_custkey"], log=log)
    assert log[0] == ("ingest", False)
