"""Intermediate tables of the corpus operators.

A table that later steps read more than once, or whose lineage should end, is
written once to the cluster's shared folder, so a lost executor costs only the
tasks it was running.
"""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tabseg
from tabseg.session import run_dir


def ship_package(spark: SparkSession) -> None:
    """Send this library along with the session's jobs, so executors need not have it installed."""
    _ship(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship(context: SparkContext) -> None:
    package = Path(tabseg.__file__).parent
    name = f"{tempfile.mkdtemp(prefix='tabseg-')}/tabseg"
    context.addPyFile(shutil.make_archive(name, "zip", package.parent, package.name))


def staged(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
