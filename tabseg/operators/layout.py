"""Stable data layout.

Fits of k-means and Gaussian mixtures depend on how rows are split into
partitions as well as on the seed.  Hash-partitioning by a key into a fixed
number of partitions and sorting within each gives every rerun the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabseg.functions.missing import qcol


def stable_layout(df: DataFrame, key: str, partitions: int = 10, part_col: str | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``key`` into ``partitions`` and sort by ``key`` within each.

    The partition of a row is a fixed function of its key (Spark's Murmur3
    hash modulo ``partitions``), so equal keys share a partition and two runs
    agree.  With ``part_col`` the partition index is added as a column.
    """
    out = df.repartition(partitions, qcol(key)).sortWithinPartitions(qcol(key))
    if part_col:
        out = out.withColumn(part_col, F.spark_partition_id())
    return out


PLACE = "__place"


def with_place(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Only the columns ``keep``, and ``__place``: a hash of a row's values in ``columns``."""
    return df.select(*map(qcol, keep), F.xxhash64(*map(qcol, columns)).alias(PLACE))


def by_value(df: DataFrame, columns: list[str], partitions: int, keep: list[str]) -> DataFrame:
    """Lay out the columns ``keep`` by the values of ``columns`` alone: the same rows always lie alike.

    Neither the order of the rows, nor the files they come from, nor the
    cluster's size makes a difference to a fit on the result.  Only ``keep`` and
    one hash a row are moved.  Rows from :func:`with_place` use the hash they have.
    """
    placed = df if PLACE in df.columns else with_place(df, columns, keep)
    return placed.repartition(partitions, PLACE).sortWithinPartitions(PLACE).select(*map(qcol, keep))
