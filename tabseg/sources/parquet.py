"""Parquet and table I/O with protection against overwriting the input."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


class OverlapError(ValueError):
    """The destination overlaps a file that the plan being written reads."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _norm(path: str) -> str:
    p = re.sub(r"^file:", "", path)
    p = re.sub(r"/+", "/", p)
    return p.rstrip("/")


def check_no_overlap(df: DataFrame, destination: str) -> None:
    """Refuse a destination that is, contains or lies inside a file ``df`` reads.

    Overwriting such a path would delete the input before the plan reads it.
    """
    dest = _norm(destination)
    for f in df.inputFiles():
        src = _norm(f)
        if src == dest or src.startswith(dest + "/") or dest.startswith(src + "/"):
            raise OverlapError(f"destination {destination!r} overlaps input file {f!r}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing the destination."""
    check_no_overlap(df, path)
    df.write.mode("overwrite").parquet(path)


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a stage table at ``path`` and read it back."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)
