"""Exact duplicates, found with two passes over a Bloom filter.

Two texts are equal when they are identical after every ASCII white-space
character is removed.  Most documents of a corpus have no copy, so the first
pass fills a Bloom filter that keeps only the bits set by at least two
documents, and the second pass probes it: a document with an unset bit has no
copy anywhere and passes straight through.  Only the others shuffle.

More documents than the filter was sized for (``filter_bits``) let more rows
through to the shuffle; the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabseg.llm.bloom import FILTER_BITS, bloom_filter, with_filter_flag
from tabseg.llm.stage import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return F.sha2(bare, 256)


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           filter_bits: int = FILTER_BITS) -> DataFrame:
    """Label every document with the member of its group of equal texts that stays.

    The longest original text (in code points) stays, then the smallest id.
    Returns ``id_col``, keep_id, group_size, kept and text_sha256, one row per
    document.  Null texts count as empty, so all of them form one group; rows
    repeated with the same id and equal text are one document.  An empty table
    gives an empty result.
    """
    # Ids, digests and lengths are all that is needed from here on; texts are read once.
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("size"),
        ),
        "text-digests",
    )
    flagged = with_filter_flag(rows, "digest", bloom_filter(rows, "digest", 2, filter_bits), "repeated", filter_bits)
    single = flagged.where("NOT repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    candidates = flagged.where("repeated").groupBy("digest", "id").agg(F.max("size").alias("size"))
    # Read back as a table, the join below shuffles both sides itself, and a group that
    # holds a large part of the corpus is then split over several tasks.
    groups = staged(
        candidates.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.min(F.struct(-F.col("size"), F.col("id").alias("id"))).alias("best")
        ),
        "text-groups",
    )
    grouped = candidates.join(groups, "digest").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", "digest"
    )
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents without their exact copies, all columns kept.

    Keeps the same rows as :func:`exact_duplicate_groups`.  Documents without a
    copy are not shuffled; of each group, every task sends on one row at most.
    """
    columns = docs.columns
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        text_digest(F.col(text_col)).alias("digest"),
        F.struct(F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("size"), (-F.col(id_col)).alias("order"))
        .alias("rank"),
    )
    digests = staged(row.select("digest"), "text-digests")
    flagged = with_filter_flag(row, "digest", bloom_filter(digests, "digest", 2, filter_bits), "repeated", filter_bits)
    best = flagged.where("repeated").groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return flagged.where("NOT repeated").select("row.*").unionByName(best.select("row.*"))
