"""Bloom filters as tables of bitmaps, made and probed with built-in functions.

The filter has a fixed number of bits, so broadcasting it is always safe.  With
more keys than it was sized for, it lets more rows through and stays right:
only rows whose key is certainly absent are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26
PROBES = 2


def _positions(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(bits)) + 1 for probe in range(PROBES)]


def bloom_filter(rows: DataFrame, key: str, times: int = 1, bits: int = FILTER_BITS) -> DataFrame:
    """Bitmaps (bucket, bits) of the positions that ``key`` sets in at least ``times`` rows."""
    set_bits = (
        rows.select(F.explode(F.array(*_positions(F.col(key), bits))).alias("position"))
        .groupBy("position").agg(F.count("*").alias("n")).where(F.col("n") >= times)
    )
    return set_bits.groupBy(F.bitmap_bucket_number("position").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits")
    )


def with_filter_flag(rows: DataFrame, key: str, bitmaps: DataFrame, flag: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add ``flag``: false only for rows whose key is certainly not in the filter."""
    out, hits = rows, F.lit(True)
    for probe, position in enumerate(_positions(F.col(key), bits)):
        bucket, bitmap = f"{flag}_bucket_{probe}", f"{flag}_bits_{probe}"
        # All bitmaps together have a fixed number of bits, whatever the table holds.
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(bucket), F.col("bits").alias(bitmap)))
        out = out.join(side, F.bitmap_bucket_number(position) == F.col(bucket), "left")
        offset = F.bitmap_bit_position(position)
        byte = F.conv(F.hex(F.substring(bitmap, (offset / 8).cast("int") + 1, 1)), 16, 10).cast("int")
        hits = hits & F.coalesce(F.getbit(byte, (offset % 8).cast("int")) == 1, F.lit(False))
    return out.withColumn(flag, hits).select(*[F.col(f"`{c}`") for c in rows.columns], flag)
