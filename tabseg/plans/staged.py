"""The clustering job as resumable stages: ingest, features, cluster, export.

Each stage writes a table recorded with a fingerprint of its input and of
every parameter that shapes it (see :mod:`tabseg.sources.stage`).  A rerun
reads every stage that completed with the same fingerprint and recomputes the
rest, so a run stopped half-way resumes, and changing ``k`` recomputes only
the clustering and export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabseg.operators import cluster
from tabseg.plans import jobs
from tabseg.sources.csv import write_single_csv
from tabseg.sources.parquet import write_parquet
from tabseg.sources.stage import content_fingerprint, fingerprint, run_stage


def staged_cluster_run(
    source: DataFrame,
    stage_dir: str,
    algorithm: str,
    k: int,
    seed: int,
    target: str | None,
    keys: list[str],
    max_ratio: float = 0.15,
    log: list | None = None,
) -> DataFrame:
    """Run or resume the four stages under ``stage_dir``; return the clustered rows.

    ``log`` (optional) receives ``(stage, reused)`` pairs.
    """
    cluster.check_parameters(algorithm, k, target, source.columns)
    spark = source.sparkSession
    events = log if log is not None else []

    fp_ingest = fingerprint("ingest", content_fingerprint(source))
    ingest_path, reused = run_stage(spark, stage_dir, "ingest", fp_ingest, lambda p: write_parquet(source, p))
    events.append(("ingest", reused))

    fp_features = fingerprint("features", fp_ingest, target, max_ratio)
    features_path, reused = run_stage(
        spark,
        stage_dir,
        "features",
        fp_features,
        lambda p: jobs.prepare_features(spark.read.parquet(ingest_path), target, p, max_ratio=max_ratio),
    )
    events.append(("features", reused))

    fp_cluster = fingerprint("cluster", fp_features, algorithm, k, seed, list(keys))

    def build_cluster(path: str) -> None:
        ft = jobs.open_feature_table(spark, features_path)
        result, _ = jobs.cluster_feature_table(ft, algorithm, k, seed, list(keys), None)
        write_parquet(result, path)

    cluster_path, reused = run_stage(spark, stage_dir, "cluster", fp_cluster, build_cluster)
    events.append(("cluster", reused))
    result = spark.read.parquet(cluster_path)

    fp_export = fingerprint("export", fp_cluster)
    _, reused = run_stage(spark, stage_dir, "export", fp_export, lambda p: write_single_csv(result, p))
    events.append(("export", reused))
    return result
