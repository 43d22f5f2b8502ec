"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabseg.llm.stage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it can reach: columns id, component.

    ``links`` has integer columns a and b.  In turns, every id hands its smallest
    neighbour to its larger and to its smaller neighbours, which shortens all
    paths until only links to the smallest id are left.  A repeated link and an
    id linked with itself change nothing.
    """
    current = staged(_ordered(links), "links")
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("nearest"))
        up = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("nearest").alias("b"))
        up = _ordered(up)
        smallest = up.groupBy("b").agg(F.min("a").alias("nearest"))
        down = up.join(smallest, "b").select(F.explode(F.array("a", "b")).alias("a"), F.col("nearest").alias("b"))
        following = staged(_ordered(down), "links")
        if _fingerprint(following) == _fingerprint(current):
            return following.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
                following.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
        current = following


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the smaller id a to the larger id b."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first())
