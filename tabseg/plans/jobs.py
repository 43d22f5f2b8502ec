"""Whole jobs: prepare features, cluster end to end, export.

Each job takes DataFrames and folder paths; it creates no session.  Stage
tables are written as Parquet and read back, which cuts lineage before the
iterative model fit and lets any later job start from them.

Layout of a job folder::

    <out>/feature_table/     input columns under positional names + encoded features
    <out>/feature_state/     manifest, fitted statistics and settings
    <out>/result_csv/        the exported result, one CSV file with a header
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.functions.missing import filled_level, qcol
from tabseg.operators import cluster
from tabseg.operators.encoded import written_out
from tabseg.operators.features import FeatureError, FeatureState, fit_feature_state, load_feature_state
from tabseg.operators.roles import CATEGORICAL, NUMERIC, NUMERIC_TYPES, TARGET
from tabseg.sources.csv import write_csv, write_single_csv
from tabseg.sources.parquet import write_parquet

FEATURES = "features"
#: The features in short form, as they are stored; ``features`` is written out from them when read.
ENCODED = "encoded"
#: Feature numbers per partition of a fit; larger tables are split more finely than the default.
PARTITION_NUMBERS = 5_000_000
ORIGINAL_NAME = "original_name"


def positional(position: int) -> str:
    """Stage-table name of the input column at 1-based ``position``."""
    return f"_c{position}"


@dataclass
class FeatureTable:
    """A written feature table, its fitted state, and the table read back."""

    table_path: str
    state_path: str
    state: FeatureState
    frame: DataFrame

    @property
    def source_names(self) -> dict[str, str]:
        return {r.name: positional(r.position) for r in self.state.roles}

    def column(self, name: str) -> Column:
        """An input column of the table under its original name."""
        return qcol(self.source_names[name])

    def fit(self, algorithm: str, k: int, seed: int, partitions: int | None = None, restarts: int = 1) -> cluster.FittedClusters:
        """Fit clusters to the features, laid out by the source columns.

        Every fit of the same table and settings gives the same clusters, in any job.
        Of a mixture's ``restarts``, with consecutive seeds, the one with the best
        log-likelihood counts.  ``partitions`` is the least number of them; large
        tables are split more finely.
        """
        layout = list(self.source_names.values())
        partitions = self._partitions(partitions or (cluster.FIT_PARTITIONS if algorithm == "GMM" else cluster.KMEANS_PARTITIONS))
        if algorithm == "GMM" and restarts > 1:
            return cluster.fit_best_of_seeds(self.frame, k, [*range(seed, seed + restarts)], ENCODED, partitions, layout)[0]
        return cluster.fit_clusters(self.frame, algorithm, k, seed, ENCODED, partitions=partitions, layout=layout)

    def fit_each(self, counts: Iterable[int], seed: int) -> Iterator[tuple[cluster.FittedClusters, DataFrame]]:
        """k-means with each of ``counts`` clusters, as :meth:`fit` finds them, and the rows with their vectors and clusters.

        All fits share one copy of the rows, which lasts until the next one is asked for.
        """
        layout = list(self.source_names.values())
        with cluster.kmeans_rows(self.frame, ENCODED, self._partitions(cluster.KMEANS_PARTITIONS), layout) as rows:
            for k in counts:
                model = cluster.kmeans_estimator(k, seed).fit(rows)
                yield cluster.FittedClusters("KMeans", k, seed, model), model.transform(rows)

    def _partitions(self, least: int) -> int:
        """From the table's size alone, so that a fit is the same on any machine."""
        return max(least, self.state.n_rows * max(len(self.state.kept_numerics), 1) // PARTITION_NUMBERS)


def to_positional(df: DataFrame, state: FeatureState) -> DataFrame:
    """Input columns under positional names; each keeps its original name as metadata."""
    return df.select(*[
        qcol(r.name).alias(positional(r.position), metadata={ORIGINAL_NAME: r.name}) for r in state.roles
    ])


def prepare_features(
    df: DataFrame,
    target: str | None,
    out_dir: str,
    max_ratio: float = 0.15,
    max_levels: int | None = None,
    numeric_types: tuple[str, ...] = NUMERIC_TYPES,
    keys: tuple[str, ...] = (),
) -> FeatureTable:
    """Fit the feature state on ``df``, then write the feature table and its manifest.

    The table keeps every input column (under positional names, so that names
    with dots or names such as ``features`` cannot clash) and adds the
    features in short form.  Read back, it also has the ``features`` vector as
    ``array<double>``, made when it is used.
    """
    state = fit_feature_state(
        df, target, max_ratio=max_ratio, max_levels=max_levels, numeric_types=numeric_types, keys=tuple(keys)
    )
    if state.width == 0:
        raise FeatureError("no usable column: no numeric or kept categorical feature remains")
    state_path, table_path = f"{out_dir}/feature_state", f"{out_dir}/feature_table"
    state.save(state_path)
    names = {r.name: positional(r.position) for r in state.roles}
    table = state.transform(to_positional(df, state), ENCODED, skip_unseen=True, source_names=names, encoded=True)
    write_parquet(table, table_path)
    return FeatureTable(table_path, state_path, state, _with_features(df.sparkSession.read.parquet(table_path)))


def _with_features(table: DataFrame) -> DataFrame:
    return table.withColumn(FEATURES, written_out(table, ENCODED))


def open_feature_table(spark: SparkSession, out_dir: str) -> FeatureTable:
    """Read a feature table and its manifest written by :func:`prepare_features`.

    Fails before any fit when the manifest is missing or names a column the
    table lacks.
    """
    state_path, table_path = f"{out_dir}/feature_state", f"{out_dir}/feature_table"
    try:
        state = load_feature_state(spark, state_path)
    except Exception as exc:  # missing or unreadable manifest
        raise FeatureError(f"no readable feature manifest at {state_path}: {exc}") from exc
    frame = spark.read.parquet(table_path)
    stored = {f.name: f.metadata.get(ORIGINAL_NAME) for f in frame.schema}
    missing = [r.name for r in state.roles if stored.get(positional(r.position)) != r.name]
    if ENCODED not in frame.columns:
        missing.append(ENCODED)
    if missing:
        raise FeatureError(f"the feature table lacks columns named in the manifest: {missing}")
    return FeatureTable(table_path, state_path, state, _with_features(frame))


def features_output(ft: FeatureTable, keys: list[str]) -> DataFrame:
    """``keys..., target (as double when numeric), features`` from a feature table."""
    return ft.frame.select(*[ft.column(k).alias(k) for k in keys], *_target(ft), F.col(FEATURES))


def _target(ft: FeatureTable) -> list[Column]:
    target = [r for r in ft.state.roles if r.role == TARGET]
    if not target:
        return []
    r = target[0]
    c = ft.column(r.name)
    if r.data_type in ("int", "double"):
        c = c.cast("double")
    return [c.alias(r.name)]


def result_columns(ft: FeatureTable, keys: list[str]) -> list[Column]:
    """Keys, numerics (original values as double), filled categoricals, target."""
    roles = ft.state.roles
    numerics = sorted((r for r in roles if r.role == NUMERIC), key=lambda r: r.role_order)
    cats = sorted((r for r in roles if r.role == CATEGORICAL), key=lambda r: r.role_order)
    return (
        [ft.column(k).alias(k) for k in keys]
        + [ft.column(r.name).cast("double").alias(r.name) for r in numerics]
        + [filled_level(ft.column(r.name), ft.state.fill_value).alias(r.name) for r in cats]
        + _target(ft)
    )


def cluster_feature_table(
    ft: FeatureTable,
    algorithm: str,
    k: int,
    seed: int,
    keys: list[str],
    out_dir: str | None,
    partitions: int | None = None,
    one_file: bool = True,
    restarts: int = 1,
) -> tuple[DataFrame, cluster.FittedClusters]:
    """Fit, assign, check for a collapsed mixture, project and export as CSV.

    With an ``out_dir``, rows are scored once: the scored table is written there,
    and the check, the export and the result read it.  The export is one file
    unless ``one_file`` is false.  Of a mixture's ``restarts``, with consecutive
    seeds, the one with the best log-likelihood counts.
    """
    cluster.check_parameters(algorithm, k, None, [])
    fitted = ft.fit(algorithm, k, seed, partitions, restarts)
    # Score only the columns the result needs (mixtures score in Python workers).
    wanted = set(keys) | {r.name for r in ft.state.roles if r.role in (NUMERIC, CATEGORICAL, TARGET)}
    narrow = ft.frame.select(*[ft.source_names[n] for n in ft.source_names if n in wanted], ENCODED)
    scored = fitted.transform(narrow, ENCODED)
    if out_dir is not None:
        write_parquet(scored.drop(ENCODED), f"{out_dir}/scored")
        scored = ft.frame.sparkSession.read.parquet(f"{out_dir}/scored")
    if algorithm == "GMM":
        cluster.assert_not_collapsed(scored, k)
    result = scored.select(*result_columns(ft, keys), F.col("prediction"))
    if out_dir is not None:
        export = write_single_csv if one_file else write_csv
        export(result, f"{out_dir}/result_csv")
    return result, fitted


def cluster_table(
    df: DataFrame,
    algorithm: str,
    k: int,
    seed: int,
    target: str | None,
    out_dir: str,
    keys: list[str] = (),
    max_ratio: float = 0.15,
    max_levels: int | None = None,
    partitions: int | None = None,
    one_file: bool = True,
    restarts: int = 1,
    numeric_types: tuple[str, ...] = NUMERIC_TYPES,
) -> DataFrame:
    """Cluster the rows of ``df`` end to end and export them with their cluster.

    ``max_levels`` stops the job before it indexes a column with more levels.
    The fit splits the table into at least ``partitions``.  Large tables need an
    export in several files (``one_file=False``).  Columns of ``numeric_types``
    are numeric features, but for the keys.

    Parameters are checked before any job starts.  Returns the keys, the
    numerics with their original values as double, every categorical
    candidate with NULL filled, the target and ``prediction``.
    """
    cluster.check_parameters(algorithm, k, target, df.columns)
    ft = prepare_features(df, target, out_dir, max_ratio, max_levels, numeric_types, tuple(keys))
    result, _ = cluster_feature_table(ft, algorithm, k, seed, list(keys), out_dir, partitions, one_file, restarts)
    return result
