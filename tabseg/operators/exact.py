"""Exact sums of doubles, the same whatever the order of the rows.

Adding doubles rounds at every step, so a sum depends on how rows are stored.
Here each value is cut into four whole numbers of at most 22 bits, counted in a
unit that suits its size.  Whole numbers add up without rounding, in the cluster
as longs and at the end as fractions, and only the final result is rounded.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values whose exponents differ by less than this share a unit; bits of one whole number; numbers per value.
_RANGE, _BITS, _DIGITS = 32, 22, 4


@dataclass
class ExactSum:
    rows: int = 0
    nulls: int = 0
    nans: int = 0
    infinite: float | None = None  # sum of the infinite values, if there are any
    finite: Fraction = Fraction(0)

    @property
    def present(self) -> int:
        return self.rows - self.nulls - self.nans

    def over(self, count: int) -> float:
        """The sum divided by ``count``, rounded once."""
        return float(self.finite / count) if self.infinite is None else self.infinite


def exact_sums(df: DataFrame, values: list[Column]) -> list[ExactSum]:
    """Sum each of ``values`` (doubles) over all rows, in one pass.

    NULL and NaN are counted and left out.  Good for 2^41 rows; of values below
    2^-950, bits under 2^-1046 are left out.  A table without rows gives empty sums.
    """
    x, size = F.col("x"), F.abs("x")
    finite = ~F.isnan("x") & (size < float("inf"))
    scale = F.least(F.greatest(F.floor(F.log2(size) / _RANGE), F.lit(1 - _RANGE)), F.lit(_RANGE - 1)).cast("int")
    digits = (
        df.select(F.posexplode(F.array(*values)).alias("i", "x"))
        .select("i", "x", F.when(finite & (size > 0), scale).otherwise(0).alias("scale"))
        .withColumn("rest_0", F.when(finite, x * F.pow(F.lit(2.0), -_BITS // 2 - F.col("scale") * _RANGE)))
    )
    for n in range(_DIGITS):
        rest = F.col(f"rest_{n}")
        digits = digits.withColumn(f"digit_{n}", rest.cast("long"))
        digits = digits.withColumn(f"rest_{n + 1}", (rest - F.col(f"digit_{n}")) * float(1 << _BITS))
    found = digits.groupBy("i", "scale").agg(
        F.count("*").alias("rows"), F.count_if(x.isNull()).alias("nulls"),
        F.count_if(F.coalesce(F.isnan("x"), F.lit(False))).alias("nans"),
        F.sum(F.when(size == float("inf"), x)).alias("infinite"),
        *[F.sum(f"digit_{n}").alias(f"digit_{n}") for n in range(_DIGITS)],
    )
    out = [ExactSum() for _ in values]
    for row in found.collect():  # at most 63 rows for each of ``values``
        own = out[row["i"]]
        own.rows += row["rows"]
        own.nulls += row["nulls"]
        own.nans += row["nans"]
        if row["infinite"] is not None:
            own.infinite = row["infinite"]
        whole = 0
        for n in range(_DIGITS):
            whole = (whole << _BITS) + (row[f"digit_{n}"] or 0)
        own.finite += whole * Fraction(2) ** (row["scale"] * _RANGE + _BITS // 2 - _BITS * (_DIGITS - 1))
    return out
