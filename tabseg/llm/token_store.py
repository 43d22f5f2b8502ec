"""A binary format for token ids, split into compressed byte or bit planes.

A table of documents becomes one stream of ids in ascending order of document
id, cut into blocks of a fixed number of ids.  A block is transposed: plane 0
holds the lowest byte (or bit) of all its ids, the next plane the next, and so
on.  Each plane is compressed with zstandard on its own; the highest ones, which
hold only zeros when the vocabulary is small, are left out.

A store is a folder with two Parquet tables, so it can live wherever Spark can
write, and half-written stores are never seen:

* ``blocks``: the planes, with the documents whose ids lie in the block;
* ``index``: the place of each block in the whole stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.llm.tokens import encode_texts, id_memory

BLOCK_IDS = 1 << 16

BLOCKS = ("shard int, block int, n_ids int, plane_bits int, planes array<binary>, "
          "docs array<struct<id: long, skipped: long, length: int, total: long>>")


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Compressed planes of 32-bit ids, lowest first; ``plane_bits`` is 8 or 1."""
    octets = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        octets = np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0)
    used = -(-int(ids.max(initial=0)).bit_length() // plane_bits)
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(plane.tobytes()) for plane in octets.T[:used]]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    octets = np.zeros((-(-n_ids * plane_bits // 8), 32 // plane_bits), np.uint8)
    for i, plane in enumerate(planes):
        octets[:, i] = np.frombuffer(expand(plane), np.uint8)
    if plane_bits == 1:
        octets = np.packbits(np.unpackbits(octets, axis=0, count=n_ids), axis=1, bitorder="little")
    return octets.view("<u4").reshape(-1)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS, plane_bits: int = 8) -> None:
    """Encode every text, followed by ``end_id``, into a new store at ``path``.

    Null and empty texts are their end token alone.  Null ids come first, and
    repeated rows are all written.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number = TaskContext.get().partitionId(), 0
        parts, listed, size = [], [], 0
        memory = id_memory(tokenizer)

        def block() -> tuple:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return shard, number, len(ids), plane_bits, to_planes(ids, plane_bits), listed

        for batch in batches:
            rows = []
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["id"]]
            for doc_id, ids in zip(doc_ids, encode_texts(memory, batch["text"].tolist(), end_id)):
                total, at = len(ids) // 4, 0
                while at < total:
                    length = min(total - at, block_ids - size)
                    parts.append(ids[4 * at:4 * (at + length)])
                    listed.append({"id": doc_id, "skipped": at, "length": length, "total": total})
                    at, size = at + length, size + length
                    if size == block_ids:
                        rows.append(block())
                        parts, listed, size, number = [], [], 0, number + 1
            yield pd.DataFrame(rows, columns=names)
        if size:
            yield pd.DataFrame([block()], columns=names)

    names = ["shard", "block", "n_ids", "plane_bits", "planes", "docs"]
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id")
    )
    ordered.mapInPandas(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")

    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("shard", "block", "n_ids")
    # One row per shard: the number of tasks that wrote the store, not of its documents.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    index = sizes.join(shards, "shard").select(
        "shard", "block", "n_ids",
        (F.col("base") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"),
    )
    index.write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def pieces(batches: Iterator[pd.DataFrame], whole: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for start, n_ids, bits, planes, docs in zip(*(batch[c] for c in ("start", "n_ids", "plane_bits", "planes", "docs"))):
                data, at = from_planes(planes, n_ids, bits).tobytes(), 0
                for doc in docs:
                    end = at + doc["length"]
                    if (doc["length"] == doc["total"]) == whole:
                        rows.append((doc["id"], start + at - doc["skipped"], doc["total"], doc["skipped"],
                                     data[4 * at:4 * end]))
                    at = end
            yield pd.DataFrame(rows, columns=["id", "start", "n_tokens", "skipped", "ids"]).astype({"id": "Int64"})

    blocks = spark.read.parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/index").select("shard", "block", "start")
    located = blocks.join(index, ["shard", "block"])
    schema = "id long, start long, n_tokens long, skipped long, ids binary"
    # Only documents that lie across a block's end are put together from pieces.
    parts = located.mapInPandas(partial(pieces, whole=False), schema).groupBy("start").agg(
        F.first("id").alias("id"), F.first("n_tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("skipped", "ids"))).alias("parts"),
    )
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return located.mapInPandas(partial(pieces, whole=True), schema).drop("skipped").unionByName(
        parts.select("id", "start", "n_tokens", joined.alias("ids"))
    )
