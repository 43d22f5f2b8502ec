"""Near duplicates by an inverted join of MinHash signature coordinates.

Every distinct set of word shingles gets a signature of MinHash coordinates.
Sets as similar as the threshold agree in at least ``m`` coordinates, but for
about one pair in 100,000.  So if each set is posted only under its rarest
coordinate values, as many as ``coordinates - m + 1``, such pairs still meet in
at least one posting, while values that much of the corpus shares are hardly
ever posted.

Sets that meet, directly or through others, form a candidate cluster.  Within a
cluster, coinciding coordinates are counted, pairs below ``m`` and pairs that
are connected already are skipped, and the others are confirmed on their full
shingle sets.  Clusters with more text than fits a task are compared in pairs
of blocks, so no pair is lost and none is written out unless it is a link that
connects two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.llm.bloom import bloom_filter, with_filter_flag
from tabseg.llm.components import connected_components
from tabseg.llm.hashing import min_hashes, mixed, shingle_sets
from tabseg.llm.stage import staged

COORDINATES = 64
SHINGLE_WORDS = 5
#: Shingles of a cluster that one task compares at a time, about.
BLOCK_SHINGLES = 1_000_000

_TEXTS = 256


def required_matches(percent: int, coordinates: int = COORDINATES, missed: float = 1e-5) -> int:
    """Coordinates in which sets of this similarity agree, but for a share of ``missed``."""
    p, below = percent / 100, 0.0
    for matches in range(coordinates + 1):
        below += comb(coordinates, matches) * p**matches * (1 - p) ** (coordinates - matches)
        if below > missed:
            return max(matches, 1)
    return coordinates


def _signatures(docs: DataFrame, width: int, coordinates: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), _TEXTS):
                part = batch.iloc[low:low + _TEXTS]
                sets = shingle_sets(part["text"].tolist(), width)
                places = [mixed(s + np.uint64(len(s))).sum(dtype=np.uint64).astype(np.int64) for s in sets]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "n_shingles": [len(s) for s in sets], "set_key": places,
                    "signature": [min_hashes(s, coordinates).view(np.int32) if len(s) else None for s in sets],
                })

    return docs.mapInPandas(sign, "id long, n_shingles long, set_key long, signature array<int>")


def _met_in_postings(signatures: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """Links (a, b) between each set and the first one in every posting it shares."""
    values = signatures.select("id", F.posexplode("signature").alias("coordinate", "value"))
    key = ["coordinate", "value"]
    repeated = staged(values.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), "signature-values")
    of_set = W.partitionBy("id")
    ranked = values.join(repeated, key).select(
        "id", *key,
        F.row_number().over(of_set.orderBy("n", *key)).alias("rank"),
        # Values that no other set has come first in the order, and need no posting.
        (F.lit(coordinates) - F.count("*").over(of_set)).alias("alone"),
    )
    postings = staged(ranked.where(F.col("rank") + F.col("alone") <= coordinates - matches + 1).select("id", *key), "postings")
    first = staged(postings.groupBy(key).agg(F.min("id").alias("first")), "postings")
    return postings.join(first, key).select(F.col("first").alias("a"), F.col("id").alias("b"))


def linking_pairs(texts: list[str], percent: int, width: int = SHINGLE_WORDS,
                  coordinates: int = COORDINATES) -> list[tuple[int, int]]:
    """Places of similar texts, as few pairs as connect each group."""
    sets = shingle_sets(texts, width)
    signatures = np.stack([min_hashes(s, coordinates) for s in sets])
    matches = required_matches(percent, coordinates)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    group, own, pairs = np.arange(len(sets)), np.zeros(codes.max() + 1, bool), []
    for i in range(len(sets)):
        near = ((signatures == signatures[i]).sum(axis=1) >= matches) & (group != group[i])
        if not near.any():
            continue
        mine = codes[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[mine] = False
        linked = near & (100 * shared >= percent * (sizes + sizes[i] - shared))
        joined, at = np.unique(group[linked], return_index=True)
        pairs += [(i, int(j)) for j in np.flatnonzero(linked)[at]]
        group[np.isin(group, joined)] = group[i]
    return pairs


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                          width: int = SHINGLE_WORDS, coordinates: int = COORDINATES,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col``, n_shingles (size of the set), component_id (the smallest
    id reachable over links) and kept (the document with that id), one row per
    row of ``docs``.  A text with fewer than ``width`` words is one shingle;
    texts without words, null ones included, are linked with nothing.  Rows
    without an id are left out, and a repeated row is its own copy.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    rows = staged(_signatures(texts, width, coordinates), "signatures")
    same_set = ["set_key", "n_shingles"]
    # Equal sets are compared once, under their smallest id.
    classes = staged(
        rows.where("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("first"), F.first("signature").alias("signature")),
        "shingle-sets",
    )
    distinct = classes.withColumnRenamed("first", "id")
    clusters = connected_components(_met_in_postings(distinct, coordinates, required_matches(percent, coordinates)))

    sized = staged(clusters.join(distinct.select("id", "n_shingles"), "id"), "clusters")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = sized.join(blocks, "component").select("id", "component", "blocks")
    # Most documents are in no cluster; the filter keeps their texts out of the shuffle.
    wanted = with_filter_flag(texts, "id", bloom_filter(sized, "id"), "wanted").where("wanted")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = wanted.join(members, "id").dropDuplicates(["id"]).select("id", "text", "component", own.alias("own"), other.alias("other"))

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        pairs = np.array(linking_pairs(group["text"].tolist(), percent, width, coordinates), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    links = compared.groupBy("component", F.least("own", "other"), F.greatest("own", "other")).applyInPandas(confirm, "a long, b long")
    linked = connected_components(links).withColumnRenamed("id", "first")

    grouped = classes.drop("signature").join(linked, "first", "left")
    placed = rows.drop("signature").join(staged(grouped, "shingle-sets"), same_set, "left")
    component = F.coalesce("component", "first", "id")
    return placed.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns kept.

    The document with the smallest id stays.  Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, percent)
    dropped = staged(groups.where("NOT kept").select(F.col(id_col).alias("_dropped")), "near-duplicates")
    # Only documents that the filter cannot rule out are shuffled to be looked up.
    flagged = with_filter_flag(docs, id_col, bloom_filter(dropped, "_dropped"), "_perhaps")
    looked_up = flagged.where("_perhaps").join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
    return flagged.where("NOT _perhaps").unionByName(looked_up).drop("_perhaps")
