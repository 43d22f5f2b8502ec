"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) and reads what the stage
before it has written.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabseg.llm.exact_dedup import drop_exact_duplicates
from tabseg.llm.language import fit_language_models, identified_language
from tabseg.llm.mixing import in_mixed_order
from tabseg.llm.near_dedup import drop_near_duplicates
from tabseg.llm.packing import pack_documents
from tabseg.llm.stage import ship_package, staged
from tabseg.llm.tokens import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones have."""
    models = fit_language_models(docs)
    return docs.where(identified_language(models, F.col("text"))["accepted"])


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Similar texts share 80 % of their five-word shingles."""
    return drop_near_duplicates(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that small sources have more than their share until one is used up."""
    return in_mixed_order(docs, temperature=0.7)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of up to 2048; neighbours in the mixture are packed together."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("source mixture", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
