"""Shared-storage working folders for jobs.

Jobs write stage tables (feature tables, manifests, fitted state, exports) to
the shared folder the cluster names in ``spark.checkpoint.dir``.  Every run
takes a fresh sub-folder, so concurrent runs never touch each other's files
and nothing a run did not create is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stage tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only when neither is set does this fall back to a
    sub-folder of the session's warehouse directory, and it then also
    registers that folder as the checkpoint directory so that
    ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    base = f"{warehouse}/_tabseg_work"
    sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tabseg/{job}-{uuid.uuid4().hex[:12]}"
