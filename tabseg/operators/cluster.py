"""Clustering: k-means (Spark MLlib) and Gaussian mixtures (log-space EM).

k-means is fitted on a feature column, encoded or ``array<double>``, converted to
an MLlib vector inside the JVM (:mod:`tabseg.operators.encoded`).  Gaussian mixtures use
:mod:`tabseg.operators.mixture`, which keeps MLlib's model and defaults but
cannot underflow.  The fitted frame is persisted for the duration of the
iterative fit and released afterwards.

A Gaussian mixture can silently collapse on wide, scaled data: every row gets
uniform membership probabilities and lands in one cluster.
:func:`collapse_profile` measures this and :func:`assert_not_collapsed`
raises instead of letting such a result be exported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabseg.operators.encoded import block_widths, levels_and_numbers, with_ml_vector
from tabseg.operators.layout import by_value, with_place
from tabseg.operators.mixture import FIT_PARTITIONS, GaussianMixtureFit, fit_mixture

ALGORITHMS = ("GMM", "KMeans")
UNIFORM_TOLERANCE = 1e-6
KMEANS_PARTITIONS = 16
VECTOR_COL = "__features_vector"


class ParameterError(ValueError):
    """A clustering job parameter is invalid; raised before any work starts."""


class CollapsedMixtureError(RuntimeError):
    """Every row got uniform membership probabilities from the fitted mixture."""


def check_parameters(algorithm: str, k: int, target: str | None, columns: list[str]) -> None:
    """Reject an unknown algorithm, ``k < 2`` or a missing target."""
    if algorithm not in ALGORITHMS:
        raise ParameterError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")
    if k < 2:
        raise ParameterError(f"k below 2: {k}")
    if target is not None and target not in columns:
        raise ParameterError(f"no such target: {target!r}")


def with_vector(df: DataFrame, features_col: str = "features") -> DataFrame:
    return with_ml_vector(df, features_col, VECTOR_COL)


def kmeans_estimator(k: int, seed: int, max_iter: int | None = None, tol: float | None = None) -> KMeans:
    # In blocks, an iteration multiplies matrices instead of decoding a vector for every row.
    est = KMeans(k=k, seed=seed, featuresCol=VECTOR_COL, predictionCol="prediction", solver="block")
    if max_iter is not None:
        est = est.setMaxIter(max_iter)
    if tol is not None:
        est = est.setTol(tol)
    return est


@contextmanager
def kmeans_rows(df: DataFrame, features_col: str, partitions: int | None = None, layout: list[str] | None = None) -> Iterator[DataFrame]:
    """Features and their vectors, laid out for k-means and persisted while in use; several fits can share them."""
    data = by_value(df, layout or [features_col], partitions or KMEANS_PARTITIONS, [features_col])
    data = with_vector(data, features_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield data
    finally:
        data.unpersist()


@dataclass
class FittedClusters:
    algorithm: str
    k: int
    seed: int
    model: KMeansModel | GaussianMixtureFit

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``prediction`` (int) and, for mixtures, ``probability`` (array<double>)."""
        if self.algorithm == "GMM":
            return self.model.transform(df, features_col)
        scored = self.model.transform(with_vector(df, features_col))
        return scored.withColumn("prediction", F.col("prediction").cast("int")).drop(VECTOR_COL)

    @property
    def log_likelihood(self) -> float | None:
        if self.algorithm == "GMM":
            return float(self.model.log_likelihood)
        return None

    def centres(self) -> list[list[float]]:
        if self.algorithm == "KMeans":
            return [list(map(float, c)) for c in self.model.clusterCenters()]
        return [list(map(float, m)) for m in self.model.params.means]


def fit_clusters(
    df: DataFrame,
    algorithm: str,
    k: int,
    seed: int,
    features_col: str = "features",
    max_iter: int | None = None,
    tol: float | None = None,
    partitions: int | None = None,
    layout: list[str] | None = None,
) -> FittedClusters:
    """Fit k-means or a Gaussian mixture to ``df[features_col]``.

    ``partitions`` sets how finely the rows are split for the fit.  Large tables
    need more than the default; the same number gives the same clusters anywhere.
    They are split by the columns of ``layout``, or else by their features.  Source
    columns are best: features can differ in the last digit from one fit to the next.
    """
    if algorithm == "GMM":
        fit = fit_mixture(df, k, seed, features_col, max_iter or 100, 0.01 if tol is None else tol,
                          partitions=partitions or FIT_PARTITIONS, layout=layout)
        return FittedClusters(algorithm, k, seed, fit)
    if algorithm != "KMeans":
        raise ParameterError(f"unknown algorithm {algorithm!r}")
    with kmeans_rows(df, features_col, partitions, layout) as data:
        return FittedClusters(algorithm, k, seed, kmeans_estimator(k, seed, max_iter, tol).fit(data))


def fit_best_of_seeds(
    df: DataFrame, k: int, seeds: list[int], features_col: str = "features", partitions: int | None = None,
    layout: list[str] | None = None,
) -> tuple[FittedClusters, list[tuple[int, float]]]:
    """Fit one mixture per seed on a single persisted copy; keep the best log-likelihood.

    Ties go to the earlier seed in ``seeds``.
    """
    data = with_place(df, layout or [features_col], [features_col]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [FittedClusters("GMM", k, seed, fit_mixture(data, k, seed, features_col, partitions=partitions or FIT_PARTITIONS))
                for seed in seeds]
    finally:
        data.unpersist()
    scores = [(f.seed, f.log_likelihood) for f in fits]
    best = fits[0]
    for f in fits[1:]:
        if f.log_likelihood > best.log_likelihood:
            best = f
    return best, scores


def uniform_rows(probability: Column, k: int, tolerance: float = UNIFORM_TOLERANCE) -> Column:
    """True where every membership probability lies within ``tolerance`` of ``1/k``."""
    return F.forall(probability, lambda p: F.abs(p - F.lit(1.0 / k)) <= F.lit(tolerance))


def collapse_profile(scored: DataFrame, k: int) -> DataFrame:
    """One row: ``n_rows``, ``n_uniform`` and ``collapsed`` for a scored mixture."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(uniform_rows(F.col("probability"), k)).alias("n_uniform"),
    ).withColumn("collapsed", F.col("n_uniform") == F.col("n_rows"))


def assert_not_collapsed(scored: DataFrame, k: int) -> None:
    row = collapse_profile(scored, k).first()
    if row["collapsed"]:
        raise CollapsedMixtureError(
            f"the Gaussian mixture collapsed: all {row['n_rows']} rows have uniform membership "
            "probabilities; use KMeans or fewer feature columns"
        )


def with_squared_distance(scored: DataFrame, centres: list[list[float]], features_col: str, out: str) -> DataFrame:
    """Add the squared distance of each row to the centre of its cluster."""
    widths = block_widths(scored, features_col) or []
    levels, numbers = levels_and_numbers(scored, features_col)
    first = sum(widths)
    table = scored.sparkSession.createDataFrame(
        [(j, c[:first], c[first:], sum((v * v for v in c[:first]), 0.0)) for j, c in enumerate(centres)],
        "__j int, __slots array<double>, __numbers array<double>, __square double",
    )
    apart = F.aggregate(F.zip_with(numbers, "__numbers", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    blocks = F.col("__square")  # of a block without a 1; a 1 at value c of the centre adds 1 - 2c
    for i, width in enumerate(widths):
        level = F.get(levels, F.lit(i))
        blocks = blocks + F.when(level < width, 1.0 - 2.0 * F.get("__slots", level + sum(widths[:i]))).otherwise(0.0)
    found = scored.join(F.broadcast(table), F.col("prediction") == F.col("__j"))
    return found.withColumn(out, apart + F.greatest(blocks, F.lit(0.0))).drop(*table.columns)


def cluster_summary(scored: DataFrame, centres: list[list[float]], features_col: str = "features") -> DataFrame:
    """``(prediction, size, share, sse)`` for each non-empty cluster."""
    apart = with_squared_distance(scored, centres, features_col, "__apart")
    per = apart.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"), F.sum("__apart").alias("sse"))
    total = F.sum("size").over(Window.partitionBy())  # k rows only
    return per.select("prediction", "size", (F.col("size") / total).alias("share"), "sse")
