"""Gaussian mixtures fitted by EM in log space, distributed over partitions.

MLlib's Gaussian mixture evaluates densities with ``exp`` and floors them at
machine epsilon.  On wide, scaled, one-hot-heavy feature vectors every density
underflows and every row receives uniform membership probabilities: the fit
silently collapses.  This estimator keeps the same model (``k`` components,
full covariances, maximum likelihood, ``maxIter`` 100 and tolerance 0.01 on
the change of the total log-likelihood) but

* evaluates log densities through a Cholesky factor and normalises
  responsibilities with log-sum-exp, so no row underflows;
* adds a small ridge to each covariance diagonal so that constant or
  one-hot directions do not make a covariance singular;
* starts from the k-means solution with the same seed.

One-hot blocks are never written out.  Within the widest block, a component's
covariance is a diagonal less the product of its shares with themselves, so its
inverse and determinant have closed forms, and only the other columns need a
matrix.  Time and memory of a fit grow with the vocabulary of that block, not
with its square.  What one-hot columns add to densities and sums is worked out
once for all rows of a batch that share them.

Each iteration is one pass over the persisted feature rows, packed as numpy
arrays: every partition emits the sufficient statistics (responsibility sums and
weighted sums for each level, and weighted outer products) of each component.
Partials of more than ``FAN_IN`` partitions are first added up on the executors,
so what reaches the driver has the size of the model and does not grow with the
table.  The parameters go to the executors as a broadcast variable.

All sums are taken around the mean of the starting centres.  A column whose
mean is large next to its deviation would otherwise lose its variance to
rounding.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.operators.encoded import block_widths, levels_and_numbers, with_ml_vector
from tabseg.operators.layout import by_value

# The per-partition numpy kernels below travel with each task, so executors
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDGE = 1e-6
#: Partial statistics that are added up in one place.
FAN_IN = 16
#: Partitions of a fit unless the caller says otherwise.  The layout decides in which order
#: sums are taken, so it must not depend on the machine.
FIT_PARTITIONS = 8
#: Columns by which densities are worked out step by step.
COLUMNS_AT_ONCE = 64
#: Feature numbers that a task sorts at once, and rows that it then packs together.
SORTED_NUMBERS, PACKED_ROWS = 2_000_000, 10_000
#: ``exp`` of less than minus this is zero in double precision.
NO_SHARE = 750.0
PACKED_SCHEMA = "start binary, levels binary, numbers binary"
STATS_SCHEMA = "part int, j int, n binary, s binary, q binary, ll double"

MODEL_SCHEMA = (
    "component int, weight double, widths array<int>, shares array<double>, mean array<double>, across array<double>, "
    "within array<double>, ridge double, log_likelihood double, iterations int, features_col string"
)


@dataclass(frozen=True)
class Blocks:
    """Widths of the one-hot blocks at the head of a feature vector."""

    widths: tuple[int, ...]

    @property
    def widest(self) -> int:
        return self.widths.index(max(self.widths)) if self.widths else -1

    @property
    def width(self) -> int:
        return max(self.widths, default=0)

    def split(self, levels: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Levels of the widest block, and all other columns of the vectors."""
        if not self.widths:
            return np.zeros(len(numbers), dtype=np.int32), numbers
        others = [(w, levels[:, i]) for i, w in enumerate(self.widths) if i != self.widest]
        x, at = np.zeros((len(numbers), sum(w for w, _ in others) + numbers.shape[1])), 0
        for w, level in others:
            there = np.flatnonzero(level < w)
            x[there, at + level[there]] = 1.0
            at += w
        x[:, at:] = numbers
        return levels[:, self.widest], x

    def sort(self, levels: np.ndarray) -> np.ndarray:
        """Places of rows in order of their levels, those of the widest block first."""
        return np.lexsort((*levels.T, levels[:, self.widest])) if self.widths else np.arange(len(levels))

    def alike(self, levels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Stretches of sorted rows with the same levels: their first rows, the stretch of every row, and :meth:`split` of each."""
        begin = np.flatnonzero(np.append(True, (levels[1:] != levels[:-1]).any(axis=1)))
        stretch = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(levels)))
        return begin, stretch, *self.split(levels[begin], np.empty((len(begin), 0)))

    def order(self, d: int) -> np.ndarray:
        """Places in a vector of ``d`` values: those of the widest block, then the others."""
        first = sum(self.widths[: max(self.widest, 0)])
        own = np.arange(first, first + self.width)
        return np.concatenate([own, np.setdiff1d(np.arange(d), own)])


@dataclass
class MixtureParams:
    """Components over the levels of the widest block (the last has no slot) and the ``m`` other columns."""

    blocks: Blocks
    weights: np.ndarray  # (k,)
    shares: np.ndarray  # (k, levels), of the levels of the widest block
    others: np.ndarray  # (k, m), means of the other columns
    across: np.ndarray  # (k, levels, m), covariances of levels and other columns
    within: np.ndarray  # (k, m, m), covariances of the other columns, ridge included
    ridge: float

    @property
    def means(self) -> np.ndarray:
        """Means of whole feature vectors: (k, d)."""
        found = np.hstack([self.shares[:, :-1], self.others])
        return found[:, np.argsort(self.blocks.order(found.shape[1]))]

    @property
    def covariances(self) -> np.ndarray:
        """Covariances of whole feature vectors, (k, d, d): only for short vectors."""
        out = []
        for p, across, within in zip(self.shares[:, :-1], self.across[:, :-1], self.within):
            own = np.diag(p + self.ridge) - np.outer(p, p)
            whole = np.block([[own, across], [across.T, within]])
            back = np.argsort(self.blocks.order(len(whole)))
            out.append(whole[np.ix_(back, back)])
        return np.array(out)

    def factors(self) -> tuple[np.ndarray, ...]:
        """What :func:`log_joint` needs of each component.

        Given a row's level in the widest block, its other columns are normal
        around a mean that depends on the level.
        """
        k, levels, m = self.across.shape
        inv, at, apart, const = np.empty((k, m, m)), np.empty((k, levels, m)), np.empty((k, levels)), np.empty(k)
        for j in range(k):
            spread, b = self.shares[j, :-1] + self.ridge, self.across[j, :-1]
            small = self.ridge / spread
            rest = self.shares[j, -1] + (self.shares[j, :-1] * small).sum()
            u = -self.across[j, -1] - small @ b
            left = self.within[j] - (b.T / spread) @ b - np.outer(u, u) / rest
            chol = np.linalg.cholesky(0.5 * (left + left.T))
            inv[j] = np.linalg.inv(chol)
            given = np.vstack([b / spread[:, None] - np.outer(small, u / rest), -u / rest])
            at[j] = (self.others[j] + given) @ inv[j].T
            apart[j] = np.append(1.0 / spread + small**2 / rest, 1.0 / rest) - 1.0
            logdet = np.log(spread).sum() + math.log(rest) + 2.0 * np.log(np.diag(chol)).sum()
            const[j] = math.log(max(self.weights[j], 1e-300)) - 0.5 * ((levels - 1 + m) * math.log(2 * math.pi) + logdet)
        return inv, at, apart, const


def log_joint(level: np.ndarray, x: np.ndarray, inv: np.ndarray, at: np.ndarray, apart: np.ndarray, const: np.ndarray) -> np.ndarray:
    """``log(w_j) + log N(row_i; mean_j, cov_j)`` for rows of a level and ``m`` other columns: shape (n, k).

    The factors are triangular, so the sum over the first columns is an upper
    bound.  A component whose bound shows that its share of a row is zero in
    double precision is not worked out further and gets ``-inf``.
    """
    (n, m), k = x.shape, len(const)
    out = np.stack([const[j] - 0.5 * apart[j][level] for j in range(k)], axis=1)

    def add(j: int, rows: np.ndarray | slice, low: int, high: int) -> None:
        z = x[rows, :high] @ inv[j][low:high, :high].T
        z -= at[j][:, low:high][level[rows]]
        out[rows, j] -= 0.5 * np.einsum("ij,ij->i", z, z)

    ends = [*range(0, m, COLUMNS_AT_ONCE), m] if m else [0]
    first = max(len(ends) // 4, 1)
    for low, high in zip(ends[:first], ends[1:first + 1]):
        for j in range(k):
            add(j, slice(None), low, high)
    rest = list(zip(ends[first:-1], ends[first + 1:]))
    if not rest:
        return out
    likely = out.argmax(axis=1)
    for j in range(k):
        rows = np.flatnonzero(likely == j)
        for low, high in rest:
            add(j, rows, low, high)
    least = out[np.arange(n), likely] - NO_SHARE
    for j in range(k):
        rows = np.flatnonzero(likely != j)
        for low, high in rest:
            near = out[rows, j] >= least[rows]
            out[rows[~near], j] = -np.inf
            rows = rows[near]
            add(j, rows, low, high)
    return out


def given_slots(level: np.ndarray, slots: np.ndarray, inv: np.ndarray, at: np.ndarray, apart: np.ndarray, const: np.ndarray) -> tuple:
    """Factors for the numbers alone, given the one-hot columns: :func:`log_joint` then takes the row of ``slots`` as the level.

    The factors are triangular, so what the one-hot columns add is the same for all rows that share them.
    """
    m = slots.shape[1]
    found, added = np.empty((len(const), len(level), inv.shape[1] - m)), apart[:, level]
    for j in range(len(const)):
        z = slots @ inv[j, :m, :m].T - at[j, level, :m]
        added[j] += np.einsum("ij,ij->i", z, z)
        found[j] = at[j, level, m:] - slots @ inv[j, m:, :m].T
    return inv[:, m:, m:], found, added, const


def _stacked(values: pd.Series, kind: type) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(kind, copy=False)


def _packing(blocks: Blocks):
    def stored(held: list[tuple[np.ndarray, ...]]):
        start, levels, numbers = (np.concatenate(part) for part in zip(*held))
        order = blocks.sort(levels)
        for first in range(0, len(order), PACKED_ROWS):
            rows = order[first : first + PACKED_ROWS]
            yield pd.DataFrame({"start": [start[rows].tobytes()], "levels": [levels[rows].tobytes()], "numbers": [numbers[rows].tobytes()]})

    def packed(batches):
        """Rows as arrays, sorted so that those with the same levels lie together."""
        held, size = [], 0
        for batch in batches:
            if batch.empty:
                continue
            held.append((batch["start"].to_numpy(np.int32), _stacked(batch["levels"], np.int32), _stacked(batch["numbers"], np.float64)))
            size += held[-1][2].size + len(batch)
            if size >= SORTED_NUMBERS:
                yield from stored(held)
                held, size = [], 0
        if held:
            yield from stored(held)

    return packed


def _added(group: pd.DataFrame) -> pd.DataFrame:
    """One row for all partial statistics of a component."""
    first = group.iloc[:1].copy()
    for name in ("n", "s", "q"):
        first[name] = [sum(np.frombuffer(v) for v in group[name]).tobytes()]
    first["ll"] = [sum(group["ll"])]
    return first


def _sufficient_statistics(data: DataFrame, partitions: int, k: int, blocks: Blocks, shift: np.ndarray, model) -> tuple:
    """Per component, sums of responsibilities and values for each level, and of outer products; and the log-likelihood.

    ``model`` broadcasts mixture factors, or nothing: then rows belong to the cluster they start in.
    """
    levels, m = blocks.width + 1, len(shift)
    ones = sum(blocks.widths) - blocks.width  # one-hot columns beside the widest block
    upper = np.triu_indices(m)  # the outer products are symmetric

    def partials(batches):
        n, s, q, ll = np.zeros((k, levels)), np.zeros((k, levels, m)), np.zeros((k, m, m)), np.zeros(k)
        for batch in batches:
            for start, codes, numbers in zip(batch["start"], batch["levels"], batch["numbers"]):
                start = np.frombuffer(start, np.int32)
                codes = np.frombuffer(codes, np.int32).reshape(len(start), len(blocks.widths))
                x = np.frombuffer(numbers).reshape(len(start), m - ones) - shift[ones:]
                begin, stretch, level, slots = blocks.alike(codes)
                slots = slots - shift[:ones]
                if not model.value:
                    r = np.zeros((len(start), k))
                    r[np.arange(len(start)), start] = 1.0
                else:
                    lj = log_joint(stretch, x, *given_slots(level, slots, *model.value))
                    top = lj.max(axis=1, keepdims=True)
                    lse = top[:, 0] + np.log(np.exp(lj - top).sum(axis=1))
                    r = np.exp(lj - lse[:, None])
                    ll[0] += float(lse.sum())
                share = np.add.reduceat(r, begin)
                begin = np.flatnonzero(np.diff(level, prepend=-1))
                n[:, level[begin]] += np.add.reduceat(share, begin).T
                for j in range(k):
                    own = np.flatnonzero(r[:, j])
                    if not len(own):
                        continue
                    root, of = np.sqrt(r[own, j])[:, None], stretch[own]
                    weighted, begin = x[own] * root, np.flatnonzero(np.diff(of, prepend=-1))
                    q[j, ones:, ones:] += weighted.T @ weighted
                    weighted *= root
                    of = of[begin]
                    sums = np.add.reduceat(np.ascontiguousarray(weighted.T), begin, axis=1).T  # along rows in memory, which is faster
                    sums = np.hstack([slots[of] * share[of, j, None], sums])
                    q[j, :ones] += slots[of].T @ sums
                    begin = np.flatnonzero(np.diff(level[of], prepend=-1))
                    s[j, level[of[begin]]] += np.add.reduceat(sums, begin)
        packed = {name: [v.tobytes() for v in values] for name, values in (("n", n), ("s", s), ("q", (v[upper] for v in q)))}
        yield pd.DataFrame({"part": np.int32(TaskContext.get().partitionId()), "j": np.arange(k, dtype=np.int32), **packed, "ll": ll})

    parts, left = data.mapInPandas(partials, STATS_SCHEMA), partitions
    while left > FAN_IN:
        parts = parts.withColumn("part", (F.col("part") / FAN_IN).cast("int")).groupBy("part", "j").applyInPandas(_added, STATS_SCHEMA)
        left = -(-left // FAN_IN)
    n, s, half, ll = np.zeros((k, levels)), np.zeros((k, levels, m)), np.zeros((k, len(upper[0]))), 0.0
    for r in sorted(parts.collect(), key=lambda r: r["part"]):
        for total, name in ((n, "n"), (s, "s"), (half, "q")):
            total[r["j"]] += np.frombuffer(r[name]).reshape(total.shape[1:])
        ll += r["ll"]
    q = np.zeros((k, m, m))
    q[:, upper[0], upper[1]] = q[:, upper[1], upper[0]] = half
    return n, s, q, ll


def _m_step(n, s, q, previous: MixtureParams | None, blocks: Blocks, ridge: float) -> MixtureParams:
    k, levels, m = s.shape
    size = n.sum(axis=1)
    out = MixtureParams(blocks, size / size.sum(), np.full((k, levels), 1.0 / levels), np.zeros((k, m)), np.zeros((k, levels, m)),
                        np.tile(np.eye(m), (k, 1, 1)), ridge)
    for j in range(k):
        if size[j] <= 1e-12:
            if previous is not None:
                for name in ("shares", "others", "across", "within"):
                    getattr(out, name)[j] = getattr(previous, name)[j]
            continue
        out.shares[j] = n[j] / size[j]
        mean = out.others[j] = s[j].sum(axis=0) / size[j]
        out.across[j] = s[j] / size[j] - np.outer(out.shares[j], mean)
        within = q[j] / size[j] - np.outer(mean, mean)
        out.within[j] = 0.5 * (within + within.T) + ridge * np.eye(m)
    return out


@dataclass
class GaussianMixtureFit:
    """A fitted mixture; ``transform`` adds ``prediction`` and ``probability``."""

    params: MixtureParams
    log_likelihood: float
    iterations: int
    features_col: str = "features"

    def transform(self, df: DataFrame, features_col: str | None = None) -> DataFrame:
        """Add both columns; only the features go through Python, so all others stay as they are."""
        blocks = self.params.blocks
        # Scored around the mean of the components, like the fit.
        shift = self.params.others.mean(axis=0)
        model = df.sparkSession.sparkContext.broadcast(replace(self.params, others=self.params.others - shift).factors())

        def score(levels: pd.Series, numbers: pd.Series) -> pd.DataFrame:
            if numbers.empty:
                return pd.DataFrame({"prediction": pd.Series(dtype="int32"), "probability": pd.Series(dtype=object)})
            codes, x = _stacked(levels, np.int32), _stacked(numbers, np.float64)
            order, ones = blocks.sort(codes), len(shift) - x.shape[1]
            _, stretch, level, slots = blocks.alike(codes[order])
            lj = np.empty((len(x), len(model.value[-1])))
            lj[order] = log_joint(stretch, x[order] - shift[ones:], *given_slots(level, slots - shift[:ones], *model.value))
            p = np.exp(lj - lj.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            return pd.DataFrame({"prediction": lj.argmax(axis=1).astype(np.int32), "probability": list(p)})

        scored = F.pandas_udf(score, "prediction int, probability array<double>")
        out = df.withColumn("__scored", scored(*levels_and_numbers(df, features_col or self.features_col)))
        return out.withColumns({c: F.col(f"__scored.{c}") for c in ("prediction", "probability")}).drop("__scored")

    def save(self, path: str) -> None:
        """Write the mixture to a new folder, one row per component."""
        p, spark = self.params, SparkSession.builder.getOrCreate()
        rows = [
            (j, float(p.weights[j]), list(p.blocks.widths), p.shares[j].tolist(), p.others[j].tolist(), p.across[j].ravel().tolist(),
             p.within[j].ravel().tolist(), p.ridge, float(self.log_likelihood), self.iterations, self.features_col)
            for j in range(len(p.weights))
        ]
        spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_mixture(spark: SparkSession, path: str) -> GaussianMixtureFit:
    """Read a mixture written by :meth:`GaussianMixtureFit.save`."""
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["component"])
    weights, shares, others, across, within = (np.array([r[c] for r in rows]) for c in ("weight", "shares", "mean", "across", "within"))
    (k, levels), m = shares.shape, others.shape[1]
    params = MixtureParams(Blocks(tuple(rows[0]["widths"])), weights, shares, others, across.reshape(k, levels, m),
                           within.reshape(k, m, m), rows[0]["ridge"])
    return GaussianMixtureFit(params, rows[0]["log_likelihood"], rows[0]["iterations"], rows[0]["features_col"])


def fit_mixture(
    df: DataFrame,
    k: int,
    seed: int,
    features_col: str = "features",
    max_iter: int = 100,
    tol: float = 0.01,
    ridge: float = RIDGE,
    partitions: int = FIT_PARTITIONS,
    layout: list[str] | None = None,
) -> GaussianMixtureFit:
    """Fit a ``k``-component full-covariance Gaussian mixture by EM.

    Rows are laid out by their values in the columns of ``layout``, or else by
    their features, in ``partitions`` partitions.  So the fit does not depend on
    how the table is stored or on the number of cores.
    """
    spark = df.sparkSession
    blocks = Blocks(tuple(block_widths(df, features_col) or ()))
    data = with_ml_vector(by_value(df, layout or [features_col], partitions, [features_col]), features_col, "__v")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    packed = None
    try:
        km = KMeans(k=k, seed=seed, featuresCol="__v", predictionCol="start", solver="block").fit(data.select("__v"))
        centres = np.array([np.asarray(c) for c in km.clusterCenters()])
        shift = centres.mean(axis=0)[blocks.order(centres.shape[1])[blocks.width :]]
        levels, numbers = levels_and_numbers(data, features_col)
        packed = km.transform(data).select(
            "start", levels.alias("levels"), numbers.alias("numbers")
        ).mapInPandas(_packing(blocks), PACKED_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)

        def statistics(*model: np.ndarray) -> tuple:
            sent = spark.sparkContext.broadcast(model)
            try:
                return _sufficient_statistics(packed, partitions, k, blocks, shift, sent)
            finally:
                sent.destroy()  # the driver's copy too

        params = _m_step(*statistics()[:3], None, blocks, ridge)
        data.unpersist()
        previous_ll, it = -math.inf, 0
        while True:
            n, s, q, ll = statistics(*params.factors())
            if abs(ll - previous_ll) <= tol or it == max_iter:
                break  # ll belongs to these parameters
            previous_ll, it = ll, it + 1
            params = _m_step(n, s, q, params, blocks, ridge)
        return GaussianMixtureFit(replace(params, others=params.others + shift), ll, it, features_col)
    finally:
        data.unpersist()
        if packed is not None:
            packed.unpersist()
