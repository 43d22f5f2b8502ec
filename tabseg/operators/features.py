"""Automatic feature preparation: fit a feature state, then build vectors.

Rules (applied to any table, given an optional target column):

* Numerics (doubles, then 32-bit integers, schema order, target excluded) are
  cast to double; NULL and NaN take the mean of the present values; the
  filled column is divided by its sample standard deviation without centring
  (0.0 when that deviation is 0 or undefined).  A numeric with no present
  value is left out of the vector.
* Categoricals (string columns, target excluded) have NULL replaced by
  ``"unknown"``.  A column is encoded only when its exact number of levels is
  strictly below ``max_ratio`` (0.15) times the row count.  Levels are ranked
  by descending frequency, ties by ascending code point; ``m`` levels give
  ``m - 1`` one-hot slots and the last-ranked level encodes as all zeros.
* The vector is the categorical blocks in schema order, then the numerics.

Fitting takes four scans whatever the number of columns: two exact aggregations
for all means and deviations, one distinct count for all cardinalities, and one
grouped count of the kept columns' levels.  The fitted state is a handful of numbers
per column plus the vocabularies of kept columns; it is saved as Parquet and
reloaded without refitting.  Applying it is a single projection of built-in
column expressions (plus a join for any very large vocabulary), so scoring
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.functions.missing import FILL_VALUE, filled_level, qcol
from tabseg.operators import profile
from tabseg.operators.encoded import one_hot, with_encoded
from tabseg.operators.roles import (
    CATEGORICAL,
    IGNORED,
    NUMERIC,
    NUMERIC_TYPES,
    TARGET,
    ColumnRole,
    column_roles,
    categorical_columns,
    numeric_columns,
)

# Vocabularies up to this many levels are held as literal maps in the plan;
# larger ones stay in a table and are joined to the rows.
INLINE_LEVELS = 1024
# Those up to this many levels are small enough to be sent to every executor.
BROADCAST_LEVELS = 1_000_000


class FeatureError(ValueError):
    """The table cannot be turned into features under the rules."""


class LevelLimitError(FeatureError):
    """A kept categorical has more levels than the configured limit."""


@dataclass
class NumericFeature:
    name: str
    data_type: str
    mean: float | None
    stddev: float | None  # filled-column sample deviation; None when undefined

    @property
    def kept(self) -> bool:
        return self.mean is not None

    def scaled(self, source: Column) -> Column:
        if not self.stddev:
            return F.lit(0.0)
        d = source.cast("double")
        filled = F.coalesce(F.nanvl(d, F.lit(self.mean)), F.lit(self.mean))
        return filled / F.lit(self.stddev)


@dataclass
class CategoricalFeature:
    name: str
    data_type: str
    n_levels: int
    kept: bool
    levels: list[str] | None = None  # rank order; held only for inline vocabularies

    @property
    def slots(self) -> int:
        return max(self.n_levels - 1, 0) if self.kept else 0

    @property
    def inline(self) -> bool:
        return self.levels is not None


@dataclass
class FeatureState:
    """Everything needed to turn rows into feature vectors, without refitting."""

    target: str | None
    fill_value: str
    max_ratio: float
    n_rows: int
    roles: list[ColumnRole]
    numerics: list[NumericFeature]
    categoricals: list[CategoricalFeature]
    level_table: DataFrame | None = field(default=None, repr=False)  # column_name, level, n, rank

    # ---- layout -----------------------------------------------------------------

    @property
    def kept_numerics(self) -> list[NumericFeature]:
        return [n for n in self.numerics if n.kept]

    @property
    def kept_categoricals(self) -> list[CategoricalFeature]:
        return [c for c in self.categoricals if c.kept]

    @property
    def width(self) -> int:
        return sum(c.slots for c in self.kept_categoricals) + len(self.kept_numerics)

    def first_slots(self) -> dict[str, int]:
        out, pos = {}, 0
        for c in self.kept_categoricals:
            if c.slots:
                out[c.name] = pos
            pos += c.slots
        for n in self.kept_numerics:
            out[n.name] = pos
            pos += 1
        return out

    def manifest_rows(self) -> list[tuple]:
        nums = {n.name: n for n in self.numerics}
        cats = {c.name: c for c in self.categoricals}
        first = self.first_slots()
        rows = []
        for r in self.roles:
            if r.role == NUMERIC:
                kept = nums[r.name].kept
                n_levels, slots = None, 1 if kept else 0
            elif r.role == CATEGORICAL:
                c = cats[r.name]
                kept, n_levels, slots = c.kept, c.n_levels, c.slots
            else:
                kept, n_levels, slots = False, None, 0
            rows.append(
                (r.name, r.data_type, r.role, kept, n_levels, slots, first.get(r.name), r.position, r.role_order)
            )
        return rows

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row per input column: role, kept state and vector slots."""
        return spark.createDataFrame(self.manifest_rows(), MANIFEST_SCHEMA)

    def layout(self, spark: SparkSession) -> DataFrame:
        """``(position, column_name, level, kind)`` for every slot of the vector."""
        first = self.first_slots()
        onehot = self.levels_frame(spark).join(
            spark.createDataFrame(
                [(c.name, first[c.name], c.n_levels) for c in self.kept_categoricals if c.slots],
                "column_name string, first_slot int, n_levels bigint",
            ),
            "column_name",
        )
        onehot = onehot.where(F.col("rank") < F.col("n_levels") - 1).select(
            (F.col("first_slot") + F.col("rank")).cast("int").alias("position"),
            "column_name",
            "level",
            F.lit("onehot").alias("kind"),
        )
        numeric = spark.createDataFrame(
            [(first[n.name], n.name, None, "numeric") for n in self.kept_numerics],
            "position int, column_name string, level string, kind string",
        )
        return onehot.unionByName(numeric)

    # ---- vocabularies ---------------------------------------------------------

    def levels_frame(self, spark: SparkSession) -> DataFrame:
        """``(column_name, level, rank)`` for every level of every kept categorical."""
        inline_rows = [
            (c.name, lvl, i) for c in self.kept_categoricals if c.inline for i, lvl in enumerate(c.levels)
        ]
        out = spark.createDataFrame(inline_rows, "column_name string, level string, rank int")
        big = [c.name for c in self.kept_categoricals if not c.inline]
        if big:
            out = out.unionByName(
                self.level_table.where(F.col("column_name").isin(big)).select("column_name", "level", "rank")
            )
        return out

    def state_frame(self, spark: SparkSession) -> DataFrame:
        """The fitted statistics in long form: ``(column_name, statistic, level, value)``."""
        num_rows = []
        for n in self.kept_numerics:
            num_rows.append((n.name, "mean", None, n.mean))
            num_rows.append((n.name, "stddev", None, n.stddev))
        nums = spark.createDataFrame(num_rows, "column_name string, statistic string, level string, value double")
        levels = self.levels_frame(spark).select(
            "column_name", F.lit("level").alias("statistic"), "level", F.col("rank").cast("double").alias("value")
        )
        return nums.unionByName(levels)

    # ---- applying -------------------------------------------------------------

    def _rank_column(self, c: CategoricalFeature, source: Column) -> Column:
        level = filled_level(source, self.fill_value)
        if not c.levels:
            return F.lit(None).cast("int")
        pairs = []
        for i, lvl in enumerate(c.levels):
            pairs += [F.lit(lvl), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), level)

    def transform(
        self,
        df: DataFrame,
        features_col: str = "features",
        skip_unseen: bool = True,
        source_names: dict[str, str] | None = None,
        blocks_only: bool = False,
        encoded: bool = False,
    ) -> DataFrame:
        """Add the feature vector as ``array<double>``, or in short form if ``encoded``.

        ``skip_unseen`` drops rows holding a level of a kept categorical that
        was not seen at fit time (NULL counts as the fill level).
        ``source_names`` maps a column's original name to the name it has in
        ``df`` (for stage tables that store columns under positional names).
        ``blocks_only`` builds only the categorical one-hot blocks.
        """
        if self.width == 0 and not blocks_only:
            raise FeatureError("no usable column: no numeric or kept categorical feature remains")
        src = source_names or {}

        def source(name: str) -> Column:
            return qcol(src.get(name, name))

        spark = df.sparkSession
        out = df
        rank_cols: dict[str, Column] = {}
        tmp = []
        for i, c in enumerate(self.kept_categoricals):
            if c.inline:
                rank_cols[c.name] = self._rank_column(c, source(c.name))
                continue
            key, rank = f"__level_key_{i}", f"__level_rank_{i}"
            vocab = self.level_table.where(F.col("column_name") == c.name).select(
                profile.level_digest(F.col("level")).alias(key), F.col("rank").alias(rank)
            )
            out = out.join(
                F.broadcast(vocab) if c.n_levels <= BROADCAST_LEVELS else vocab,
                profile.level_digest(filled_level(source(c.name), self.fill_value)) == F.col(key),
                "inner" if skip_unseen else "left",
            )
            rank_cols[c.name] = F.col(rank)
            tmp += [key, rank]

        if skip_unseen:
            inline_ranks = [rank_cols[c.name] for c in self.kept_categoricals if c.inline]
            if inline_ranks:
                seen = inline_ranks[0].isNotNull()
                for r in inline_ranks[1:]:
                    seen = seen & r.isNotNull()
                out = out.where(seen)
        numbers = [] if blocks_only else [n.scaled(source(n.name)) for n in self.kept_numerics]
        ranks = [(c.slots, rank_cols[c.name]) for c in self.kept_categoricals]
        if encoded:
            out = with_encoded(out, features_col, ranks, numbers)
        else:
            blocks = [one_hot(slots, rank) for slots, rank in ranks]
            out = out.withColumn(features_col, F.concat(*blocks, F.array(*numbers).cast("array<double>")))
        return out.drop(*tmp) if tmp else out

    # ---- persistence ----------------------------------------------------------

    def save(self, path: str) -> None:
        """Write manifest, statistics and settings as Parquet under ``path``."""
        spark = SparkSession.builder.getOrCreate()
        self.manifest(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")
        self.state_frame(spark).write.mode("overwrite").parquet(f"{path}/state")
        spark.createDataFrame(
            [(self.target, self.fill_value, self.max_ratio, self.n_rows)],
            "target string, fill_value string, max_ratio double, n_rows bigint",
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/settings")


MANIFEST_SCHEMA = (
    "column_name string, data_type string, role string, kept boolean, n_levels bigint, "
    "slots int, first_slot int, position int, role_order int"
)


def fit_feature_state(
    df: DataFrame,
    target: str | None = None,
    max_ratio: float = profile.DEFAULT_MAX_RATIO,
    fill_value: str = FILL_VALUE,
    max_levels: int | None = None,
    numeric_types: tuple[str, ...] = NUMERIC_TYPES,
    keys: tuple[str, ...] = (),
) -> FeatureState:
    """Fit means, deviations, cardinality decisions and level ranks on ``df``.

    Raises :class:`LevelLimitError` before building any vocabulary when a
    column that passes the ratio rule has more than ``max_levels`` levels.
    """
    if target is not None and target not in df.columns:
        raise FeatureError(f"no such target: {target!r}")
    roles = column_roles(df.schema, target, numeric_types, keys)
    num_names = numeric_columns(roles)
    cat_names = categorical_columns(roles)
    n_rows, moments = profile.numeric_moments(df, num_names)
    if n_rows == 0:
        raise FeatureError("the table has no rows")
    types = {r.name: r.data_type for r in roles}
    numerics = [
        NumericFeature(name, types[name], moments[name].mean, moments[name].filled_stddev)
        for name in num_names
    ]

    categoricals: list[CategoricalFeature] = []
    level_table = None
    if cat_names:
        decisions = {
            r["column_name"]: (int(r["n_levels"]), bool(r["kept"]))
            for r in profile.cardinality(profile.distinct_levels(df, cat_names, fill_value), n_rows, max_ratio).collect()
        }
        for name in cat_names:
            n_levels, kept = decisions[name]
            if kept and max_levels is not None and n_levels > max_levels:
                raise LevelLimitError(
                    f"column {name!r} has {n_levels} levels, more than the limit of {max_levels}"
                )
            categoricals.append(CategoricalFeature(name, types[name], n_levels, kept))
        kept_names = [c.name for c in categoricals if c.kept]
        if kept_names:
            level_table = profile.ranked_levels(profile.level_counts(df, kept_names, fill_value))
            small = [c.name for c in categoricals if c.kept and c.n_levels <= INLINE_LEVELS]
            if small:
                collected: dict[str, list[tuple[int, str]]] = {n: [] for n in small}
                for r in level_table.where(F.col("column_name").isin(small)).collect():
                    collected[r["column_name"]].append((r["rank"], r["level"]))
                for c in categoricals:
                    if c.name in collected:
                        c.levels = [lvl for _, lvl in sorted(collected[c.name])]
    return FeatureState(target, fill_value, max_ratio, n_rows, roles, numerics, categoricals, level_table)


def load_feature_state(spark: SparkSession, path: str) -> FeatureState:
    """Reload a state written by :meth:`FeatureState.save`; nothing is refitted."""
    settings = spark.read.parquet(f"{path}/settings").first()
    manifest = sorted(spark.read.parquet(f"{path}/manifest").collect(), key=lambda r: r["position"])
    state = spark.read.parquet(f"{path}/state")
    roles = [
        ColumnRole(r["position"], r["column_name"], r["data_type"], r["role"], r["role_order"]) for r in manifest
    ]
    stats = {
        (r["column_name"], r["statistic"]): r["value"]
        for r in state.where(F.col("statistic") != "level").collect()
    }
    numerics = []
    for r in sorted((r for r in manifest if r["role"] == NUMERIC), key=lambda r: r["role_order"]):
        if r["kept"]:
            numerics.append(
                NumericFeature(r["column_name"], r["data_type"], stats[(r["column_name"], "mean")],
                               stats[(r["column_name"], "stddev")])
            )
        else:
            numerics.append(NumericFeature(r["column_name"], r["data_type"], None, None))
    categoricals = []
    small = []
    for r in sorted((r for r in manifest if r["role"] == CATEGORICAL), key=lambda r: r["role_order"]):
        c = CategoricalFeature(r["column_name"], r["data_type"], int(r["n_levels"]), bool(r["kept"]))
        categoricals.append(c)
        if c.kept and c.n_levels <= INLINE_LEVELS:
            small.append(c.name)
    level_table = state.where(F.col("statistic") == "level").select(
        "column_name", "level", F.col("value").cast("int").alias("rank")
    )
    if small:
        collected: dict[str, list[tuple[int, str]]] = {n: [] for n in small}
        for r in level_table.where(F.col("column_name").isin(small)).collect():
            collected[r["column_name"]].append((r["rank"], r["level"]))
        for c in categoricals:
            if c.name in collected:
                c.levels = [lvl for _, lvl in sorted(collected[c.name])]
    return FeatureState(
        settings["target"], settings["fill_value"], settings["max_ratio"], int(settings["n_rows"]),
        roles, numerics, categoricals, level_table,
    )


def load_manifest(spark: SparkSession, path: str) -> list:
    """Manifest rows of a saved state, in schema order."""
    return sorted(spark.read.parquet(f"{path}/manifest").collect(), key=lambda r: r["position"])


__all__ = [
    "CATEGORICAL",
    "IGNORED",
    "NUMERIC",
    "TARGET",
    "CategoricalFeature",
    "FeatureError",
    "FeatureState",
    "LevelLimitError",
    "NumericFeature",
    "fit_feature_state",
    "load_feature_state",
    "load_manifest",
]
