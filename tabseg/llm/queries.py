"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, base_dir)`` and reads whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.llm import (
    collocations, context_tree, exact_dedup, language, mixing, near_dedup, packing, secrets,
    substring_dedup, token_count, token_store, vector_search,
)
from tabseg.llm.stage import ship_package
from tabseg.llm.tokens import tokenizer_file
from tabseg.session import run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "documents")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicate_groups(_documents(spark, base_dir))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    counted = token_count.with_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"),
    )


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to a token store and describe what it holds."""
    path = run_dir(spark, "token-store")
    token_store.write_token_store(_documents(spark, base_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_token_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of up to 2048 tokens."""
    packed = packing.pack_documents(_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def identified_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a third of the labelled ones is held out of the fit."""
    docs = _documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    models = language.fit_language_models(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified_language(models, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_dedup.near_duplicate_groups(_documents(spark, base_dir), percent=85)


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials, keys and random-looking strings in every document."""
    docs = _documents(spark, base_dir)
    models = secrets.fit_character_models(secrets.labelled_strings(docs))
    found = secrets.secret_spans(docs, models)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index(secrets.RANDOM))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS if kind != secrets.RANDOM],
        F.sha2(secrets.described(known), 256).alias("base_sha256"), secrets.described(F.col("spans")).alias("spans"),
        count(secrets.RANDOM).alias(f"n_{secrets.RANDOM}"),
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources a little."""
    return mixing.mix_sources(_documents(spark, base_dir), temperature=0.7)


def most_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth one."""
    embeddings = _table(spark, base_dir, "embeddings")
    return vector_search.top_inner_products(embeddings, F.col("vec_id") % 100 == 0)


def repeated_substrings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    cut = substring_dedup.drop_repeated_substrings(_documents(spark, base_dir))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def frequent_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.collocations(_documents(spark, base_dir))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable every document is under a context tree, which a tenth of them is held out of."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    scored = context_tree.score_texts(_documents(spark, base_dir), training)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        (-F.col("score") * F.log2(F.lit(10.0)) / F.nullif("n_bytes", F.lit(0))).alias("bits_per_byte"),
    )
