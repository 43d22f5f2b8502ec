"""Row numbers and running totals within groups of any size.

A window function needs all rows of a group in one task.  Here rows are sorted
into stretches first, by range partitioning, and a group may lie in several of
them.  Each stretch adds up its own rows, and starts from what the stretches
before it hold of the same group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.functions.missing import qcol
from tabseg.session import run_dir

STRETCH = "_stretch"


def in_stretches(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``rows`` sorted by ``group`` and ``order`` into stretches, numbered in column ``_stretch``.

    They are written once, so that every later step sees the same stretches.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "stretches")
    ranged = rows.repartitionByRange(*map(qcol, group), *order).withColumn(STRETCH, F.spark_partition_id())
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


class Total(NamedTuple):
    """What to add up: ``aggregate`` also adds up its own results, and ``plus`` adds two of them."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    plus: Callable[[Column, Column], Column] = Column.__add__


def with_running(rows: DataFrame, group: list[str], order: list[Column], totals: dict[str, Total]) -> DataFrame:
    """Add a column for each of ``totals``: the total up to each row of its group.

    ``rows`` come from :func:`in_stretches` with the same ``group`` and ``order``.
    Rows that are equal in ``order`` may change places.
    """
    keys = [qcol(c) for c in group]
    within = W.partitionBy(STRETCH, *keys).orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    earlier = W.partitionBy(*keys).orderBy(STRETCH).rowsBetween(W.unboundedPreceding, -1)
    names = [f"_group_{i}" for i in range(len(group))]
    carried = (
        rows.groupBy(STRETCH, *keys).agg(*[t.aggregate(t.value).alias(f"_own_{c}") for c, t in totals.items()])
        .select(F.col(STRETCH).alias("_at"), *[k.alias(n) for k, n in zip(keys, names)], F.count("*").over(earlier).alias("_earlier"),
                *[t.aggregate(qcol(f"_own_{c}")).over(earlier).alias(f"_carried_{c}") for c, t in totals.items()])
        .where("_earlier > 0")
    )
    same = reduce(Column.__and__, [k.eqNullSafe(F.col(n)) for k, n in zip(keys, names)], F.col(STRETCH) == F.col("_at"))
    local = rows.select("*", *[t.aggregate(t.value).over(within).alias(c) for c, t in totals.items()])
    # Only the first group of a stretch can have begun before it: one row per stretch at most.
    found = local.join(F.broadcast(carried), same, "left").withColumns({
        c: F.when(F.col("_earlier").isNull(), qcol(c)).otherwise(t.plus(qcol(c), qcol(f"_carried_{c}"))) for c, t in totals.items()
    })
    return found.select(*map(qcol, [*rows.columns, *totals]))


def numbered(rows: DataFrame, group: list[str], order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the place of each row in its group, from 1."""
    return with_running(in_stretches(rows, group, order), group, order, {out: Total(F.lit(1).cast("long"))}).drop(STRETCH)
