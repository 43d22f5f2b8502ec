"""Interleaving of sources so that every stretch of the corpus holds their target weights.

Each source is cut into blocks of about equal text.  In a schedule with one block
per slot, block k of a source with weight w is released at slot floor(k / w) and
due at slot ceil((k + 1) / w).  In every slot the released block with the earliest
deadline goes out, so at any time each source is less than one block away from its
share (Pfair scheduling).

Sources with small weights share lanes, one for all whose weights are alike within
a factor of two, and a lane is scheduled like a source.  In it, each document goes
where its source has got to when all of them advance in step with their weights.
So the schedule stays short however many sources there are.

The schedule takes one short step per block and is written in parts, so memory
does not grow with the corpus; every document then finds its slot with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.llm.stage import staged
from tabseg.session import run_dir

#: Sources with a smaller part of the weights share a lane.
OWN_LANE = 0.001
BLOCK_CHARACTERS = 1 << 18
#: Documents of a source, and blocks of a lane, that are put in order together.
_ORDERED_TOGETHER = 100_000
_BLOCKS_TOGETHER = 256
_SLOTS_WRITTEN_TOGETHER = 1 << 20
#: Quotients this close to a whole number, in proportion, are that number.
_CLOSE = 1e-13
_NEVER = 2.0**62


def earliest_deadline_schedule(weights: list[float], blocks: list[int], until: float = _NEVER) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """Give every block of every source a slot, in order of slots.

    Yields source (its place in ``weights``), block, slot, release, deadline and
    in_mix, which is true until slot ``until`` or the turn of a source that has no block left.
    From then on the other sources go on without gaps.
    """
    total = sum(weights) or 1.0

    def turn(i: int, k: int) -> tuple[int, int, int, int]:
        step = total / max(weights[i], total / _NEVER)
        return int(min(k * step * (1 + _CLOSE), _NEVER)), ceil(min((k + 1) * step * (1 - _CLOSE), _NEVER)), i, k

    waiting, ready, slot, in_mix = [turn(i, 0) for i in range(len(weights))], [], 0, True
    heapify(waiting)
    while waiting or ready:
        while waiting and (waiting[0][0] <= slot or not ready):
            release, deadline, i, k = heappop(waiting)
            heappush(ready, (deadline, i, k, release))
        deadline, i, k, release = heappop(ready)
        if k == blocks[i]:
            in_mix = False
            continue
        yield i, k, slot, release, deadline, in_mix and slot < until
        heappush(waiting, turn(i, k + 1))
        slot += 1


def _written_schedule(spark: SparkSession, lanes: list[Row]) -> DataFrame:
    path, schema = run_dir(spark, "schedule"), "lane string, block long, slot long, release long, deadline long, in_mix boolean"
    spark.createDataFrame([], schema).write.parquet(path)
    slots = earliest_deadline_schedule(
        [r["lane_weight"] for r in lanes], [r["blocks"] for r in lanes], min((r["until"] for r in lanes if r["until"]), default=_NEVER)
    )
    for part in batched(slots, _SLOTS_WRITTEN_TOGETHER):
        lane, *rest = zip(*part)
        columns = [pa.array([lanes[i]["lane"] for i in lane], pa.string()), *map(pa.array, rest)]
        table = pa.table(columns, ["lane", "block", "slot", "release", "deadline", "in_mix"])
        spark.createDataFrame(table).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _weighted(totals: DataFrame, weights: dict[str, float], temperature: float) -> DataFrame:
    """Add every source's part of all weights, and its lane."""
    text = totals.agg(F.sum("total")).first()[0] or 1
    given = totals.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, given double")
    shares = totals.join(given, "source", "left").withColumn(
        "weight", F.coalesce("given", F.pow(F.col("total") / text, F.lit(float(temperature))))
    ).drop("given")
    weight = F.greatest(F.col("weight") / (shares.agg(F.sum("weight")).first()[0] or 1.0), F.lit(1 / _NEVER))
    alike = F.floor(F.log2("weight")).cast("string")
    return shares.withColumn("weight", weight).withColumn(
        "lane", F.when(F.col("weight") >= OWN_LANE, F.concat(F.lit("="), "source")).otherwise(alike)
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 1.0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Give every document its place in a mixture with the target ``weights``.

    Sources that ``weights`` does not name, or all without it, get their share of
    the text, to the power ``temperature``; below 1 that favours small sources.
    Returns one row per document: ``id_col``, source, block, release, deadline,
    slot, place (characters before it in the block) and in_mix.  Read in order of
    slot and place, the documents follow the weights while in_mix holds, that
    is, until the first source is used up; the others go on with theirs, so all
    documents are there.  Blocks of sources below ``OWN_LANE`` hold documents of
    several.  A null source counts as '', and an empty or null text as one character.
    """
    rows = staged(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.greatest(F.length(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1)).cast("long").alias("size"),
    ), "source-sizes")
    totals = staged(rows.groupBy("source").agg(F.sum("size").alias("total"), F.count("*").alias("n")), "source-totals")
    sources = staged(_weighted(totals, weights or {}, temperature), "source-weights")
    # A small source is used up when its turn comes for a block that it does not have.
    until = F.ceil(F.col("total") / block_characters) / F.col("weight")
    lanes = staged(sources.groupBy("lane").agg(
        F.sum("weight").alias("lane_weight"), F.ceil(F.sum("total") / block_characters).alias("blocks"),
        F.min(F.when(F.col("weight") < OWN_LANE, F.floor(until))).alias("until"),
    ), "lanes")

    # A source's documents are ordered by hash.  Each range of hashes is ordered on its own
    # and moved on by what lies before it, so no task has to order a whole source.
    ranges = F.ceil(F.col("n") / _ORDERED_TOGETHER)
    dealt = rows.join(sources, "source").withColumn("hash", F.xxhash64("id")).withColumn("part", F.pmod("hash", ranges))
    in_source = staged(_with_text_ahead(dealt, "source", "hash", "id").select("id", "source", "lane", "weight", "size", "hash", "ahead"),
                       "text-ahead")
    # Any point of a document would do for its turn; one by hash keeps equal sources from moving all at once.
    point = F.col("ahead") + F.col("size") * F.pmod(F.xxhash64("hash"), F.lit(1 << 20)) / (1 << 20)
    turns = in_source.join(F.broadcast(lanes), "lane").withColumn("turn", point / F.col("weight") * F.col("lane_weight")).withColumn(
        "part", F.floor(F.col("turn") / (block_characters * _BLOCKS_TOGETHER))
    )
    placed = _with_text_ahead(turns.drop("ahead"), "lane", "turn", "hash", "id")
    # A document belongs to the block in which it begins.
    blocks = placed.select("id", "source", "lane", F.floor(F.col("ahead") / block_characters).alias("block"),
                           (F.col("ahead") % block_characters).alias("place"))
    schedule = _written_schedule(docs.sparkSession, lanes.orderBy("lane").collect())
    return blocks.join(schedule, ["lane", "block"]).select(
        F.col("id").alias(id_col), "source", "block", "release", "deadline", "slot", "place", "in_mix"
    )


def _with_text_ahead(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ahead, the text before each row in its group, whose parts follow one another."""
    part, before = [group, "part"], lambda w: w.rowsBetween(W.unboundedPreceding, -1)
    base = rows.groupBy(part).agg(F.sum("size").alias("size")).select(
        *part, F.coalesce(F.sum("size").over(before(W.partitionBy(group).orderBy("part"))), F.lit(0)).alias("base")
    )
    inside = F.coalesce(F.sum("size").over(before(W.partitionBy(part).orderBy(*order))), F.lit(0))
    return rows.withColumn("ahead", inside).join(base, part).withColumn("ahead", F.col("ahead") + F.col("base")).drop("base")


def in_mixed_order(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents themselves, all columns kept, in the order of :func:`mix_sources`.

    Written to files, the rows stay in this order.
    """
    slots = mix_sources(docs, id_col=id_col, **options).select(F.col(id_col).alias("_id"), "slot", "place").dropDuplicates(["_id"])
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    ordered = kept.join(slots, F.col(f"row.{id_col}").eqNullSafe(F.col("_id"))).repartitionByRange("slot", "place")
    return ordered.sortWithinPartitions("slot", "place", "_id").select("row.*")
