"""Exact search for the vectors with the largest inner products, block at a time.

Vectors are packed into segments of consecutive ids.  A segment keeps its
vectors (the forward index) and, for each block of them, the largest and
smallest value in every dimension.  From those follows a bound on any score in
the block.  Each query visits the blocks in order of their bounds and stops when
a bound falls below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.llm.stage import staged

BLOCK = 256
SEGMENT = 32 * BLOCK
QUERIES = 1024
#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 1024


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors of one dimension: their ids and values."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, last = {}, None
        for batch in batches:
            for key, values in zip(batch["id"].tolist(), batch["vector"]):
                if key == last:
                    continue  # equal ids lie side by side
                last = key
                ids, rows = waiting.setdefault(len(values), ([], []))
                ids.append(key)
                rows.append(values)
                if len(ids) == size:
                    yield segment(*waiting.pop(len(values)))
        for ids, rows in waiting.values():
            yield segment(ids, rows)

    def segment(ids: list[int], rows: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"ids": [ids], "vectors": [np.stack(rows).astype("<i8").tobytes()]})

    ordered = vectors.repartitionByRange("id").sortWithinPartitions("id")
    return ordered.mapInPandas(pack, "ids array<long>, vectors binary")


def _matrix(row, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
    keys = np.asarray(getattr(row, ids), np.int64)
    return keys, np.frombuffer(getattr(row, vectors), "<i8").reshape(len(keys), -1)


def best_in_segment(query: np.ndarray, own: int, best: list[tuple[int, int]], k: int, ids: np.ndarray,
                    vectors: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Update a query's ``best`` (negative score, id) with the vectors of a segment."""
    for block in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[block] < -best[-1][0]:
            break
        low, high = block * BLOCK, (block + 1) * BLOCK
        scores = vectors[low:high] @ query
        hits = ids[low:high] != own
        if len(best) == k:
            hits &= scores >= -best[-1][0]
        found = zip((-scores[hits]).tolist(), ids[low:high][hits].tolist())
        best = sorted([*best, *((int(score), key) for score, key in found)])[:k]
    return best


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest scores.

    The score is the inner product of the scaled and rounded vectors.  Returns
    query_id, rank (from 1), ``id_col`` and score; ties go to the smaller id.
    Vectors that are null, or hold a null or a value that is not finite, take no
    part, nor do rows without an id; a repeated id counts once.  Only vectors of
    equal dimension are compared.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = embeddings.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    vectors = staged(usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("is_query")), "vectors")
    segments = staged(_packed(vectors, SEGMENT), "vector-segments")
    queries = staged(_packed(vectors.where("is_query"), QUERIES), "query-segments").select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[int, int]]] = {}  # carried on from segment to segment
        for batch in batches:
            for row in batch.itertuples():
                ids, values = _matrix(row, "ids", "vectors")
                query_ids, queries = _matrix(row, "query_ids", "queries")
                if values.shape[1] != queries.shape[1]:
                    continue
                # Floating-point products are faster, and exact below 2**53.
                largest = float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0)) * values.shape[1]
                kind = np.float64 if largest < 2**53 else np.int64
                values, queries = values.astype(kind), queries.astype(kind)
                starts = np.arange(0, len(ids), BLOCK)
                high, low = np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)
                bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
                for i, own in enumerate(query_ids.tolist()):
                    best[own] = best_in_segment(queries[i], own, best.get(own, []), k, ids, values, bounds[i])
        yield pd.DataFrame([(q, key, -score) for q, found in best.items() for score, key in found],
                           columns=["query_id", "id", "score"], dtype="int64")

    # Every segment of queries meets every segment of vectors, thousands of rows at a time;
    # single rows are never paired.
    found = segments.crossJoin(queries).mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
