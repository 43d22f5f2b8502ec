"""Structured Streaming jobs: score arriving rows and append run records.

Both jobs read a Parquet location as a file stream and write to a Parquet
file sink with a checkpoint.  The file sink records every committed
micro-batch in its metadata log, so a restarted query resumes after the last
committed batch and every row lands exactly once; readers of the sink folder
see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.operators.encoded import written_out
from tabseg.operators.features import FeatureState


def run_available(stream: DataFrame, sink_path: str, checkpoint_path: str) -> None:
    """Process everything available now into ``sink_path`` and stop.

    Rerunning with the same checkpoint continues where the last run stopped.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob`` read as a stream.

    The schema is taken from the files present when the stream is defined.  A
    match may also be a folder, as tables of several files are; its files are
    then read.
    """
    path = f"{folder}/{{{file_glob}}}"  # in braces, even a plain name is matched like a pattern
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_stream(
    spark: SparkSession, folder: str, file_glob: str, history_path: str, checkpoint_path: str
) -> DataFrame:
    """Append every record arriving in ``folder`` to the history, each exactly once."""
    run_available(file_stream(spark, folder, file_glob), history_path, checkpoint_path)
    return spark.read.parquet(history_path)


def score_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    keep_rows,
    state: FeatureState,
    model,
    keys: list[str],
    sink_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Score arriving rows with a saved feature state and cluster model.

    ``keep_rows`` is a column predicate choosing the rows to score.  Rows with
    category levels unseen at fit time are skipped, as in batch scoring.
    """
    from tabseg.operators.cluster import FittedClusters

    stream = file_stream(spark, folder, file_glob).where(keep_rows)
    feats = state.transform(stream, "encoded", skip_unseen=True, encoded=True)
    scored = FittedClusters("KMeans", 0, 0, model).transform(feats, "encoded")
    out = scored.select(*[F.col(k) for k in keys], "encoded", "prediction")
    run_available(out, sink_path, checkpoint_path)
    # The vectors are stored in short form and written out when read.
    found = spark.read.parquet(sink_path)
    return found.select(*keys, written_out(feats, "encoded").alias("features"), "prediction")
