"""Scoring rows against given cluster parameters, entirely in column expressions.

* :func:`nearest_centre` -- index of the closest centre by Euclidean distance.
* :func:`mixture_membership` -- membership probabilities under a Gaussian
  mixture with diagonal covariances, computed in log space (log-sum-exp), so
  that rows far from every component still get probabilities summing to 1.

Any NULL or NaN input gives NULL outputs.  Ties go to the lower index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabseg.functions.missing import is_missing_number, qcol


def _any_missing(columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | is_missing_number(qcol(c))
    return out


def _first_index_of(values: list[Column], best: Column) -> Column:
    """Lowest index ``j`` with ``values[j] == best``."""
    out = None
    for j in reversed(range(len(values))):
        out = F.when(values[j] == best, F.lit(j)) if out is None else F.when(values[j] == best, F.lit(j)).otherwise(out)
    return out


def nearest_centre(df: DataFrame, columns: list[str], centres: list[list[float]]) -> DataFrame:
    """Add ``cluster`` (int) and ``distance`` (double) for the nearest centre."""
    x = [qcol(c).cast("double") for c in columns]
    sq = [sum(((xi - F.lit(float(ci))) * (xi - F.lit(float(ci))) for xi, ci in zip(x, centre)), F.lit(0.0))
          for centre in centres]
    best = F.least(*sq) if len(sq) > 1 else sq[0]
    missing = _any_missing(columns)
    return df.withColumn("cluster", F.when(~missing, _first_index_of(sq, best)).cast("int")).withColumn(
        "distance", F.when(~missing, F.sqrt(best))
    )


def mixture_log_densities(
    columns: list[str], weights: list[float], means: list[list[float]], variances: list[list[float]]
) -> list[Column]:
    """``log(w_j) + log N(x; mean_j, diag(var_j))`` for every component ``j``."""
    x = [qcol(c).cast("double") for c in columns]
    out = []
    for w, mu, var in zip(weights, means, variances):
        const = math.log(w) - 0.5 * sum(math.log(2 * math.pi * v) for v in var)
        quad = sum(((xi - F.lit(m)) * (xi - F.lit(m)) / F.lit(v) for xi, m, v in zip(x, mu, var)), F.lit(0.0))
        out.append(F.lit(const) - F.lit(0.5) * quad)
    return out


def mixture_membership(
    df: DataFrame,
    columns: list[str],
    weights: list[float],
    means: list[list[float]],
    variances: list[list[float]],
) -> DataFrame:
    """Add ``probability`` (array<double>) and ``prediction`` (most probable component)."""
    logs = mixture_log_densities(columns, weights, means, variances)
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    shifted = [F.exp(lj - top) for lj in logs]
    total = sum(shifted[1:], shifted[0])
    missing = _any_missing(columns)
    probability = F.array(*[s / total for s in shifted])
    return df.withColumn("probability", F.when(~missing, probability)).withColumn(
        "prediction", F.when(~missing, _first_index_of(logs, top)).cast("int")
    )
