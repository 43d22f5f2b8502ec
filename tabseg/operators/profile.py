"""Table profiles: row counts, numeric moments, level frequencies, cardinality.

All statistics are computed in a fixed number of passes whatever the number
of columns: one aggregation for every numeric column at once, and one
grouped count of (column, level) pairs for every string column at once.
Only one small row (or a table with one row per level) comes back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabseg.functions.missing import FILL_VALUE, filled_level, qcol
from tabseg.operators.exact import exact_sums
from tabseg.operators.running import numbered

DEFAULT_MAX_RATIO = 0.15


@dataclass(frozen=True)
class NumericMoments:
    name: str
    n_rows: int
    n_present: int  # values neither NULL nor NaN
    n_null: int
    n_nan: int
    mean: float | None  # mean of present values
    var_present: float | None  # sample variance of present values

    @property
    def all_missing(self) -> bool:
        return self.n_present == 0

    @property
    def filled_stddev(self) -> float | None:
        """Sample standard deviation of the column after missing values take the mean.

        Filling with the mean adds values with zero deviation, so the sum of
        squared deviations is that of the present values and only the divisor
        changes: ``sqrt((m - 1) * var_present / (n - 1))``.
        """
        if self.n_present == 0 or self.n_rows < 2:
            return None
        if self.n_present < 2:
            return 0.0
        return math.sqrt(max(self.var_present, 0.0) * (self.n_present - 1) / (self.n_rows - 1))


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(i, x)``: every numeric value as double with its column index.

    One ``posexplode`` of an array replaces thousands of aggregate expressions
    on wide tables; the grouped aggregation by ``i`` then combines map-side
    into one partial row per column and task.
    """
    return df.select(F.posexplode(F.array(*[qcol(c).cast("double") for c in columns])).alias("i", "x"))


def numeric_moments(df: DataFrame, columns: list[str]) -> tuple[int, dict[str, NumericMoments]]:
    """Row count and per-column moments of the present values, in two passes.

    Sums are exact, so the result is the same to the last bit however the rows
    are stored.  The second pass adds up squared distances from the mean.
    """
    if not columns:
        return int(df.count()), {}
    values = [qcol(c).cast("double") for c in columns]
    sums = exact_sums(df, values)
    means = [s.over(s.present) if s.present else None for s in sums]
    distances = [x - F.lit(mean) for x, mean in zip(values, means)]
    squares = exact_sums(df, [d * d for d in distances]) if sums[0].rows > 1 else sums
    out = {}
    for name, s, mean, square in zip(columns, sums, means, squares):
        variance = None
        if s.present > 1:
            variance = math.nan if s.infinite is not None else square.over(s.present - 1)
        out[name] = NumericMoments(name, s.rows, s.present, s.nulls, s.nans, mean, variance)
    return sums[0].rows, out


def level_pairs(df: DataFrame, columns: list[str], fill_value: str = FILL_VALUE) -> DataFrame:
    """Long form ``(column_name, level)``: one row per input row and string column."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), filled_level(qcol(name), fill_value).alias("level"))
            for name in columns
        ]
    )
    return df.select(F.inline(pairs))


def level_counts(df: DataFrame, columns: list[str], fill_value: str = FILL_VALUE) -> DataFrame:
    """``(column_name, level, n)``: rows per level of every string column.

    The grouped count combines map-side, so a level held by a large share of
    the rows costs one row per map task in the shuffle, not one per input row.
    """
    return level_pairs(df, columns, fill_value).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def level_digest(level: Column) -> Column:
    """A short stand-in for a level: its 128-bit digest from 16 bytes on, else its own bytes."""
    return F.when(F.octet_length(level) < 16, level.cast("binary")).otherwise(F.unhex(F.md5(level)))


def distinct_levels(df: DataFrame, columns: list[str], fill_value: str = FILL_VALUE) -> DataFrame:
    """``(column_name, digest)``: one row per level of every string column, to be counted.

    Levels are represented by :func:`level_digest`, so long texts are not moved to be counted.
    """
    return level_pairs(df, columns, fill_value).select("column_name", level_digest(F.col("level")).alias("digest")).distinct()


def ranked_levels(counts: DataFrame) -> DataFrame:
    """Add ``rank``: 0 for the most frequent level, ties by ascending code point.

    String comparison in Spark is on UTF-8 bytes, which orders like code points.
    A large vocabulary is sorted and numbered by several tasks.
    """
    ranked = numbered(counts, ["column_name"], [F.col("n").desc(), F.col("level").asc()], "rank")
    return ranked.withColumn("rank", (F.col("rank") - 1).cast("int"))


def cardinality(
    counts: DataFrame, n_rows: int, max_ratio: float = DEFAULT_MAX_RATIO
) -> DataFrame:
    """``(column_name, n_levels, n_rows, kept)`` from a table with one row per level.

    A column is kept when its exact number of levels is strictly below
    ``max_ratio * n_rows``.
    """
    return (
        counts.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_levels"))
        .withColumn("n_rows", F.lit(n_rows).cast("bigint"))
        .withColumn("kept", F.col("n_levels") < F.lit(max_ratio) * F.col("n_rows"))
    )


def approx_cardinality(
    df: DataFrame,
    columns: list[str],
    max_ratio: float = DEFAULT_MAX_RATIO,
    rsd: float = 0.01,
    fill_value: str = FILL_VALUE,
) -> DataFrame:
    """Estimated levels per string column in one pass with HyperLogLog++ sketches.

    No distinct values are shuffled: each task keeps one small sketch per
    column, so the cost does not grow with the number of levels.
    """
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.approx_count_distinct(filled_level(qcol(name), fill_value), rsd).alias(f"d{i}")
        for i, name in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    long = wide.select(
        F.col("n").alias("n_rows"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"d{i}").cast("double").alias("n_levels_estimate"),
                    )
                    for i, name in enumerate(columns)
                ]
            )
        ),
    )
    return long.select(
        "column_name",
        "n_levels_estimate",
        "n_rows",
        (F.col("n_levels_estimate") < F.lit(max_ratio) * F.col("n_rows")).alias("kept_estimate"),
    )


def missing_profile(df: DataFrame, numerics: list[str], categoricals: list[str]) -> DataFrame:
    """``(column_name, n_null, n_nan, n_rows, all_missing)`` for feature columns, one pass."""
    spark = df.sparkSession
    names = numerics + categoricals
    # Strings are reduced to a NULL marker so every column fits one double array.
    marks = [qcol(c).cast("double") for c in numerics] + [
        F.when(qcol(c).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)) for c in categoricals
    ]
    x = F.col("x")
    stats = (
        df.select(F.posexplode(F.array(*marks)).alias("i", "x"))
        .groupBy("i")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(x.isNull()).alias("n_null"),
            F.count_if(F.coalesce(F.isnan(x), F.lit(False))).alias("n_nan"),
        )
    )
    index = spark.createDataFrame(list(enumerate(names)), "i int, column_name string")
    return stats.join(F.broadcast(index), "i").select(
        "column_name",
        "n_null",
        "n_nan",
        "n_rows",
        ((F.col("n_null") + F.col("n_nan")) == F.col("n_rows")).alias("all_missing"),
    )


def column_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, mean, stddev, constant)`` for many numeric columns in one pass.

    ``constant`` holds when every row has the same value (all NULL included).
    """
    x = F.col("x")
    stats = numeric_long(df, columns).groupBy("i").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(x).alias("c"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )
    index = df.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column_name string")
    same = (F.col("c") == 0) | ((F.col("c") == F.col("n")) & (F.col("lo") == F.col("hi")))
    return stats.join(F.broadcast(index), "i").select("column_name", "mean", "stddev", same.alias("constant"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for several tables, one count job per table."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
