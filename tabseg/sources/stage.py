"""Fingerprinted stage tables: reuse completed work, recompute everything else.

Every attempt to build a stage writes to a fresh folder
``<stage_dir>/<stage>/<fingerprint>-<attempt>``.  Only after that write has
committed does the attempt record a marker table
``<stage_dir>/<stage>/done-<fingerprint>-<attempt>`` naming it.  A stage is
reused when a marker with the same fingerprint exists; an attempt cut off
mid-write has no marker and is ignored, and a changed parameter changes the
fingerprint.  Nothing is ever overwritten or deleted, so no plan can read a
table that is being replaced.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.functions.missing import qcol


def fingerprint(*parts) -> str:
    """A stable digest of JSON-serialisable parts."""
    blob = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def content_fingerprint(df: DataFrame) -> str:
    """Digest of a table's files, row count and an order-free sum of row hashes.

    One aggregation pass; repeated rows count every time.
    """
    columns = [qcol(c) for c in df.columns]
    # The hash skips NULLs, so where they are is hashed too.
    h = F.pmod(F.xxhash64(*columns, *[c.isNull() for c in columns]), F.lit(2_147_483_647))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")).first()
    return fingerprint(sorted(df.inputFiles()), df.schema.simpleString(), int(row["n"]), str(row["h"]))


def find_done(spark: SparkSession, stage_dir: str, stage: str, fp: str) -> str | None:
    """Folder of the latest completed attempt of ``stage`` with fingerprint ``fp``."""
    try:
        markers = spark.read.parquet(f"{stage_dir}/{stage}/done-{fp}-*").collect()
    except AnalysisException:
        return None
    if not markers:
        return None
    return max(markers, key=lambda r: r["written_at"])["path"]


def mark_done(spark: SparkSession, stage_dir: str, stage: str, fp: str, attempt: str, path: str) -> None:
    spark.createDataFrame(
        [(fp, path, time.time())], "fingerprint string, path string, written_at double"
    ).coalesce(1).write.mode("errorifexists").parquet(f"{stage_dir}/{stage}/done-{fp}-{attempt}")


def run_stage(
    spark: SparkSession,
    stage_dir: str,
    stage: str,
    fp: str,
    build: Callable[[str], None],
) -> tuple[str, bool]:
    """Return the folder of a completed ``stage`` with fingerprint ``fp``.

    Reuses a completed attempt when there is one; otherwise calls
    ``build(folder)`` on a fresh folder and records it as done.  The second
    value tells whether the stage was reused.
    """
    done = find_done(spark, stage_dir, stage, fp)
    if done is not None:
        return done, True
    attempt = uuid.uuid4().hex[:12]
    path = f"{stage_dir}/{stage}/{fp}-{attempt}"
    build(path)
    mark_done(spark, stage_dir, stage, fp, attempt, path)
    return path, False
