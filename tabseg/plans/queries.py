"""Named jobs over the clustering project's tables, each a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``:
``shoppers`` (marketing export, target ``responded``), ``passengers``
(voyage manifests, target ``survived``), ``flowers`` (specimen measurements,
target ``species``), ``digits`` (28 x 28 images, target ``label``),
``run_log`` (run history) and ``csv_lines`` (uploaded CSV text, one row per
line).  Jobs that write stage tables or exports use a fresh folder under the
cluster's shared checkpoint folder (see :mod:`tabseg.session`).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.functions.missing import filled_level, qcol
from tabseg.operators import cluster, profile
from tabseg.operators.assign import mixture_membership, nearest_centre
from tabseg.operators.encoded import written_out
from tabseg.operators.features import fit_feature_state, load_feature_state
from tabseg.operators.layout import stable_layout
from tabseg.operators.roles import categorical_columns, column_roles, numeric_columns, roles_frame
from tabseg.plans import jobs, staged
from tabseg.session import run_dir, shared_dir
from tabseg.sources import csv as csv_io
from tabseg.sources.parquet import read_table, round_trip
from tabseg.streaming import jobs as streams

SHOPPER_KEY, SHOPPER_TARGET = "shopper_id", "responded"
PASSENGER_KEY, PASSENGER_TARGET = "passenger_id", "survived"
FLOWER_KEY, FLOWER_TARGET = "specimen_id", "species"
DIGIT_KEY, DIGIT_TARGET = "image_id", "label"
# Every partition of a mixture fit sends on 10 matrices of 784 x 784 numbers, so few are best for a small table.
DIGIT_PARTITIONS = 2
FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Rows exported before this instant (2026-01-01 00:00:00 UTC, in epoch
# seconds) fit the feature state; later rows are scored with it.
SHOPPER_FIT_BEFORE = 1_767_225_600
# Passenger sailings before this date fit the encoding; later ones are scored.
PASSENGER_FIT_BEFORE = "2026-01-01"

# Three reference centres over (sepal_length, sepal_width, petal_length, petal_width).
FLOWER_CENTRES = [[5.0, 3.4, 1.5, 0.2], [6.0, 2.8, 4.4, 1.4], [6.5, 3.0, 5.5, 2.0]]
# A reference three-component mixture with diagonal covariances over the same measurements.
FLOWER_MIXTURE_WEIGHTS = [0.3, 0.3, 0.4]
FLOWER_MIXTURE_VARIANCES = [[0.12, 0.14, 0.03, 0.01], [0.27, 0.10, 0.22, 0.04], [0.40, 0.10, 0.30, 0.08]]

PROJECT_TABLES = ["shoppers", "passengers", "flowers", "digits", "run_log", "csv_lines"]


def shopper_fit_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("updated_at") < F.timestamp_seconds(F.lit(SHOPPER_FIT_BEFORE)))


def shopper_new_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("updated_at") >= F.timestamp_seconds(F.lit(SHOPPER_FIT_BEFORE)))


# ---- profiles -------------------------------------------------------------------


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every input table, repeats included."""
    return profile.row_counts({t: read_table(spark, base_dir, t) for t in PROJECT_TABLES})


def column_roles_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role of every passenger column from the schema alone (target ``survived``)."""
    df = read_table(spark, base_dir, "passengers")
    return roles_frame(spark, column_roles(df.schema, PASSENGER_TARGET))


def cast_integers_to_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 32-bit integer passenger column, the target included, as double."""
    df = read_table(spark, base_dir, "passengers")
    ints = [f.name for f in df.schema.fields if f.dataType.simpleString() == "int"]
    return df.select(PASSENGER_KEY, *[qcol(c).cast("double").alias(c) for c in ints])


def fill_missing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shopper string column with NULL replaced by the level ``unknown``."""
    df = read_table(spark, base_dir, "shoppers")
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(SHOPPER_KEY, *[filled_level(qcol(c)).alias(c) for c in strings])


def _cardinality(df: DataFrame, target: str | None) -> DataFrame:
    cats = categorical_columns(column_roles(df.schema, target))
    return profile.cardinality(profile.distinct_levels(df, cats), df.count()).select(
        "column_name", "n_levels", "n_rows", "kept"
    )


def cardinality_filter_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which shopper string columns are encoded under the 15% distinct-level rule."""
    return _cardinality(read_table(spark, base_dir, "shoppers"), SHOPPER_TARGET)


def cardinality_filter_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which passenger string columns are encoded under the 15% distinct-level rule."""
    return _cardinality(read_table(spark, base_dir, "passengers"), PASSENGER_TARGET)


def approx_cardinality_profile_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based level estimates per shopper string column and the decision they imply."""
    df = read_table(spark, base_dir, "shoppers")
    cats = categorical_columns(column_roles(df.schema, SHOPPER_TARGET))
    return profile.approx_cardinality(df, cats)


def level_count_guard_passengers(spark: SparkSession, base_dir: str, max_levels: int = 100) -> DataFrame:
    """Levels of each passenger column passing the 15% rule, against a level limit."""
    card = _cardinality(read_table(spark, base_dir, "passengers"), PASSENGER_TARGET)
    return card.where("kept").select(
        "column_name", "n_levels", (F.col("n_levels") <= F.lit(max_levels)).alias("within_limit")
    )


def missing_value_profile_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and NaN counts of every shopper feature column."""
    df = read_table(spark, base_dir, "shoppers")
    roles = column_roles(df.schema, SHOPPER_TARGET)
    return profile.missing_profile(df, numeric_columns(roles), categorical_columns(roles))


def constant_columns_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample deviation and constancy of every pixel column."""
    df = read_table(spark, base_dir, "digits")
    pixels = [c for c in df.columns if c.startswith("px")]
    return profile.column_moments(df, pixels)


def string_index_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of each encoded shopper column ranked by frequency."""
    df = read_table(spark, base_dir, "shoppers")
    state = fit_feature_state(df, SHOPPER_TARGET)
    kept = [c.name for c in state.kept_categoricals]
    return profile.ranked_levels(profile.level_counts(df, kept)).select("column_name", "level", "n", "rank")


def one_hot_slots_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot and vector position of every level of each encoded shopper column."""
    state = fit_feature_state(read_table(spark, base_dir, "shoppers"), SHOPPER_TARGET)
    first = state.first_slots()
    info = spark.createDataFrame(
        [(c.name, c.n_levels, first.get(c.name)) for c in state.kept_categoricals],
        "column_name string, n_levels bigint, first_slot int",
    )
    slot = F.when(F.col("rank") < F.col("n_levels") - 1, F.col("rank"))
    return state.levels_frame(spark).join(F.broadcast(info), "column_name").select(
        "column_name", "level", slot.cast("int").alias("slot"), (F.col("first_slot") + slot).cast("int").alias("position")
    )


# ---- numeric and categorical blocks ------------------------------------------------


def _numeric_long(df: DataFrame, key: str, target: str, scaled: bool, out_col: str) -> DataFrame:
    state = fit_feature_state(df, target)
    entries = []
    for n in state.kept_numerics:
        src = qcol(n.name).cast("double")
        value = n.scaled(src) if scaled else F.coalesce(F.nanvl(src, F.lit(n.mean)), F.lit(n.mean))
        entries.append(F.struct(F.lit(n.name).alias("column_name"), value.alias(out_col)))
    return df.select(qcol(key).alias(key), F.inline(F.array(*entries)))


def mean_impute_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper numerics with NULL and NaN replaced by the column mean, long form."""
    return _numeric_long(read_table(spark, base_dir, "shoppers"), SHOPPER_KEY, SHOPPER_TARGET, False, "imputed")


def scale_by_stddev_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed passenger numerics divided by their sample deviation, long form."""
    return _numeric_long(
        read_table(spark, base_dir, "passengers"), PASSENGER_KEY, PASSENGER_TARGET, True, "scaled"
    )


def numeric_block_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The imputed and scaled numeric block of each specimen's vector."""
    df = read_table(spark, base_dir, "flowers")
    state = fit_feature_state(df, FLOWER_TARGET)
    return df.select(FLOWER_KEY, F.array(*[n.scaled(qcol(n.name)) for n in state.kept_numerics]).alias("numeric"))


def categorical_block_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-hot categorical block of each passenger's vector."""
    df = read_table(spark, base_dir, "passengers")
    state = fit_feature_state(df, PASSENGER_TARGET)
    return state.transform(df, "category", skip_unseen=False, blocks_only=True).select(PASSENGER_KEY, "category")


def feature_vector_layout_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source column, level and kind of every slot of the passenger vector."""
    state = fit_feature_state(read_table(spark, base_dir, "passengers"), PASSENGER_TARGET)
    return state.layout(spark)


def fitted_feature_state_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted passenger feature state and return it as reloaded from storage."""
    df = read_table(spark, base_dir, "passengers")
    path = run_dir(spark, "fitted_feature_state_passengers") + "/feature_state"
    fit_feature_state(df, PASSENGER_TARGET).save(path)
    return spark.read.parquet(f"{path}/state")


def skip_unseen_levels_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later sailings whose category levels were all seen when the encoding was fitted."""
    df = read_table(spark, base_dir, "passengers")
    before = F.col("sailed_on") < F.to_date(F.lit(PASSENGER_FIT_BEFORE))
    state = fit_feature_state(df.where(before), PASSENGER_TARGET)
    return state.transform(df.where(~before), skip_unseen=True).select(PASSENGER_KEY, "sailed_on")


def stable_layout_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger rows in ten key-hashed partitions, sorted by key within each."""
    df = read_table(spark, base_dir, "passengers")
    return stable_layout(df, PASSENGER_KEY, 10, "part").select(PASSENGER_KEY, PASSENGER_TARGET, "name", "part")


# ---- feature tables ----------------------------------------------------------------


def _auto_features(spark, base_dir, table, key, target) -> DataFrame:
    df = read_table(spark, base_dir, table)
    ft = jobs.prepare_features(df, target, run_dir(spark, f"auto_features_{table}"))
    return jobs.features_output(ft, [key])


def auto_features_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of every shopper row, target ``responded``."""
    return _auto_features(spark, base_dir, "shoppers", SHOPPER_KEY, SHOPPER_TARGET)


def auto_features_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of every passenger row, target ``survived``."""
    return _auto_features(spark, base_dir, "passengers", PASSENGER_KEY, PASSENGER_TARGET)


def auto_features_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of every specimen, target ``species``."""
    return _auto_features(spark, base_dir, "flowers", FLOWER_KEY, FLOWER_TARGET)


def auto_features_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of every digit image, target ``label``."""
    return _auto_features(spark, base_dir, "digits", DIGIT_KEY, DIGIT_TARGET)


def feature_manifest_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest stored beside the shopper feature table."""
    df = read_table(spark, base_dir, "shoppers")
    ft = jobs.prepare_features(df, SHOPPER_TARGET, run_dir(spark, "feature_manifest_shoppers"))
    return spark.read.parquet(f"{ft.state_path}/manifest").select(
        "column_name", "data_type", "role", "kept", "n_levels", "slots", "first_slot"
    )


def parquet_round_trip_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shopper table written as a stage table and read back."""
    df = read_table(spark, base_dir, "shoppers")
    return round_trip(df, run_dir(spark, "parquet_round_trip_shoppers") + "/shoppers")


# ---- scoring with saved state ------------------------------------------------------


def _fit_shopper_state(spark: SparkSession, df: DataFrame, out: str) -> str:
    path = f"{out}/feature_state"
    fit_feature_state(shopper_fit_rows(df), SHOPPER_TARGET).save(path)
    return path


def score_new_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newer shopper rows turned into features with state fitted on older rows."""
    df = read_table(spark, base_dir, "shoppers")
    path = _fit_shopper_state(spark, df, run_dir(spark, "score_new_shoppers"))
    state = load_feature_state(spark, path)  # the scoring job refits nothing
    return state.transform(shopper_new_rows(df), skip_unseen=True).select(SHOPPER_KEY, "features")


def fit_shopper_segments(spark: SparkSession, df: DataFrame, out: str) -> tuple[str, str]:
    """Fit feature state and k-means on older shoppers; save both."""
    ft = jobs.prepare_features(shopper_fit_rows(df), SHOPPER_TARGET, out)
    fitted = ft.fit("KMeans", 6, 3)
    model_path = f"{out}/kmeans_model"
    fitted.model.write().overwrite().save(model_path)
    return ft.state_path, model_path


def assign_new_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newer shoppers assigned to segments by a saved feature state and k-means model."""
    df = read_table(spark, base_dir, "shoppers")
    state_path, model_path = fit_shopper_segments(spark, df, run_dir(spark, "assign_new_shoppers"))
    state = load_feature_state(spark, state_path)
    fitted = cluster.FittedClusters("KMeans", 6, 3, KMeansModel.load(model_path))
    feats = state.transform(shopper_new_rows(df), jobs.ENCODED, skip_unseen=True, encoded=True)
    return fitted.transform(feats, jobs.ENCODED).select(SHOPPER_KEY, written_out(feats, jobs.ENCODED).alias("features"), "prediction")


def stream_score_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper rows scored as a stream with the saved state and model, exactly once."""
    df = read_table(spark, base_dir, "shoppers")
    out = run_dir(spark, "stream_score_shoppers")
    state_path, model_path = fit_shopper_segments(spark, df, out)
    return streams.score_stream(
        spark,
        base_dir,
        "shoppers.parquet",
        F.col("updated_at") >= F.timestamp_seconds(F.lit(SHOPPER_FIT_BEFORE)),
        load_feature_state(spark, state_path),
        KMeansModel.load(model_path),
        [SHOPPER_KEY],
        f"{out}/scored",
        f"{out}/scored_checkpoint",
    )


def stream_append_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run records read as a stream and appended to an empty history table."""
    out = run_dir(spark, "stream_append_run_history")
    return streams.append_stream(
        spark, base_dir, "run_log.parquet", f"{out}/history", f"{out}/history_checkpoint"
    )


# ---- clustering ---------------------------------------------------------------------


def _cluster(spark, base_dir, table, key, target, algorithm, k, keys=None, partitions=None) -> DataFrame:
    df = read_table(spark, base_dir, table)
    out = run_dir(spark, f"cluster_{table}_{algorithm.lower()}")
    return jobs.cluster_table(df, algorithm, k, 3, target, out, keys or [key], partitions=partitions)


def segment_shoppers_gmm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers clustered with a 6-component Gaussian mixture, seed 3."""
    return _cluster(spark, base_dir, "shoppers", SHOPPER_KEY, SHOPPER_TARGET, "GMM", 6)


def segment_shoppers_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers clustered with k-means, k=6, seed 3."""
    return _cluster(spark, base_dir, "shoppers", SHOPPER_KEY, SHOPPER_TARGET, "KMeans", 6)


def cluster_passengers_gmm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers clustered with a 3-component Gaussian mixture, seed 3."""
    return _cluster(spark, base_dir, "passengers", PASSENGER_KEY, PASSENGER_TARGET, "GMM", 3)


def cluster_passengers_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers clustered with k-means, k=3, seed 3."""
    return _cluster(spark, base_dir, "passengers", PASSENGER_KEY, PASSENGER_TARGET, "KMeans", 3)


def cluster_flowers_gmm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specimens clustered with a 3-component Gaussian mixture, seed 3."""
    return _cluster(spark, base_dir, "flowers", FLOWER_KEY, FLOWER_TARGET, "GMM", 3)


def cluster_flowers_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specimens clustered with k-means, k=3, seed 3."""
    return _cluster(spark, base_dir, "flowers", FLOWER_KEY, FLOWER_TARGET, "KMeans", 3)


def cluster_digits_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digit images clustered with k-means, k=10, seed 3."""
    result = _cluster(spark, base_dir, "digits", DIGIT_KEY, DIGIT_TARGET, "KMeans", 10)
    return result.select(DIGIT_KEY, DIGIT_TARGET, "prediction")


def cluster_digits_gmm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digit images clustered with a 10-component Gaussian mixture, seed 3."""
    result = _cluster(spark, base_dir, "digits", DIGIT_KEY, DIGIT_TARGET, "GMM", 10, partitions=DIGIT_PARTITIONS)
    return result.select(DIGIT_KEY, DIGIT_TARGET, "prediction")


def cluster_from_feature_table_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clustering stage alone, started from the saved shopper feature table and manifest."""
    df = read_table(spark, base_dir, "shoppers")
    out = run_dir(spark, "cluster_from_feature_table_shoppers")
    jobs.prepare_features(df, SHOPPER_TARGET, out)
    return clustering_stage(spark, out, "GMM", 6, 3, [SHOPPER_KEY])


def clustering_stage(spark: SparkSession, out_dir: str, algorithm: str, k: int, seed: int, keys: list[str]) -> DataFrame:
    """Run only the clustering stage from a feature table and manifest under ``out_dir``."""
    cluster.check_parameters(algorithm, k, None, [])
    ft = jobs.open_feature_table(spark, out_dir)
    result, _ = jobs.cluster_feature_table(ft, algorithm, k, seed, keys, out_dir)
    return result


def kmeans_centres_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means centres, sizes and costs for the specimen feature vectors."""
    df = read_table(spark, base_dir, "flowers")
    ft = jobs.prepare_features(df, FLOWER_TARGET, run_dir(spark, "kmeans_centres_flowers"))
    fitted = ft.fit("KMeans", 3, 3)
    centres = fitted.centres()
    summary = cluster.cluster_summary(fitted.transform(ft.frame, jobs.ENCODED), centres, jobs.ENCODED)
    table = spark.createDataFrame(list(enumerate(centres)), "prediction int, centre array<double>")
    return summary.join(F.broadcast(table), "prediction").select("prediction", "size", "centre", F.col("sse").alias("cost"))


def cluster_size_summary_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share and within-cluster squared error of each k-means shopper segment."""
    df = read_table(spark, base_dir, "shoppers")
    ft = jobs.prepare_features(df, SHOPPER_TARGET, run_dir(spark, "cluster_size_summary_shoppers"))
    fitted = ft.fit("KMeans", 6, 3)
    return cluster.cluster_summary(fitted.transform(ft.frame, jobs.ENCODED), fitted.centres(), jobs.ENCODED)


def mixture_collapse_check_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a 10-component mixture fitted to the scaled digit features collapsed."""
    df = read_table(spark, base_dir, "digits")
    ft = jobs.prepare_features(df, DIGIT_TARGET, run_dir(spark, "mixture_collapse_check_digits"))
    fitted = ft.fit("GMM", 10, 3, partitions=DIGIT_PARTITIONS)
    return cluster.collapse_profile(fitted.transform(ft.frame, jobs.ENCODED), 10)


def gmm_best_of_restarts_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The passenger mixture with the best log-likelihood over seeds 3 to 7."""
    df = read_table(spark, base_dir, "passengers")
    ft = jobs.prepare_features(df, PASSENGER_TARGET, run_dir(spark, "gmm_best_of_restarts_passengers"))
    best = ft.fit("GMM", 3, 3, restarts=5)
    scored = best.transform(ft.frame, jobs.ENCODED)
    return scored.select(
        ft.column(PASSENGER_KEY).alias(PASSENGER_KEY),
        ft.column(PASSENGER_TARGET).cast("double").alias(PASSENGER_TARGET),
        "prediction",
        F.lit(best.seed).alias("best_seed"),
        F.lit(best.log_likelihood).alias("log_likelihood"),
    )


def assign_nearest_centre_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each specimen's nearest reference centre on the raw measurements."""
    df = read_table(spark, base_dir, "flowers")
    return nearest_centre(df, FLOWER_MEASURES, FLOWER_CENTRES).select(FLOWER_KEY, "cluster", "distance")


def gmm_membership_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership probabilities of each specimen under the reference mixture."""
    df = read_table(spark, base_dir, "flowers")
    return mixture_membership(
        df, FLOWER_MEASURES, FLOWER_MIXTURE_WEIGHTS, FLOWER_CENTRES, FLOWER_MIXTURE_VARIANCES
    ).select(FLOWER_KEY, "prediction", "probability")


# ---- reports over clustering results -----------------------------------------------


# ---- run history ------------------------------------------------------------------


# ---- CSV ------------------------------------------------------------------------------


def infer_csv_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names and inferred types of every uploaded CSV file."""
    return csv_io.infer_uploaded_schema(read_table(spark, base_dir, "csv_lines"))


def ingest_uploaded_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded CSV file written as a typed table; row and column counts."""
    lines = read_table(spark, base_dir, "csv_lines")
    return csv_io.ingest_uploaded(lines, run_dir(spark, "ingest_uploaded_csv"))


def quarantine_malformed_csv_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded CSV lines that do not parse into the header's columns, with the reason."""
    lines = read_table(spark, base_dir, "csv_lines")
    out = run_dir(spark, "quarantine_malformed_csv_rows")
    csv_io.ingest_uploaded(lines, out, quarantine=True)
    return spark.read.parquet(f"{out}/_quarantine")


def export_result_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger result columns exported as one CSV file and read back."""
    df = read_table(spark, base_dir, "passengers")
    path = run_dir(spark, "export_result_csv") + "/result_csv"
    cols = [PASSENGER_KEY, "name", "sex", "age", "fare", "embarked"]
    csv_io.write_single_csv(df.select(*cols), path)
    back = csv_io.read_csv(spark, path)
    return back.select(
        F.col(PASSENGER_KEY).cast("bigint"),
        F.col("name").cast("string"),
        F.col("sex").cast("string"),
        F.col("age").cast("double"),
        F.col("fare").cast("double"),
        F.col("embarked").cast("string"),
    )


def csv_column_profile(table: DataFrame, n_rows: int) -> DataFrame:
    """``(position, column_name, data_type, n_rows, n_null)`` of a freshly ingested table."""
    spark = table.sparkSession
    names = table.columns
    counts = table.agg(*[F.count_if(qcol(c).isNull()).alias(f"z{i}") for i, c in enumerate(names)]).first()
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), n_rows, int(counts[f"z{i}"]))
        for i, f in enumerate(table.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, n_rows bigint, n_null bigint")


# ---- staged runs ------------------------------------------------------------------------


def resume_staged_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged shopper k-means job, reusing stages completed with the same inputs and parameters."""
    df = read_table(spark, base_dir, "shoppers")
    stage_dir = f"{shared_dir(spark)}/tabseg/staged_shoppers"
    result = staged.staged_cluster_run(df, stage_dir, "KMeans", 6, 3, SHOPPER_TARGET, [SHOPPER_KEY])
    return result.select(SHOPPER_KEY, SHOPPER_TARGET, "prediction")

