"""Small tables built by the tests, with odd rows on purpose."""

from __future__ import annotations

import math

EDGE40_SCHEMA = (
    "id bigint, n int, x double, flat double, colour string, five string, six string, flag boolean, label int"
)


def edge40_rows():
    rows = []
    for i in range(40):
        n = None if i % 8 == 0 else i % 4
        x = None if i % 10 == 0 else (math.nan if i % 10 == 1 else float(i))
        c = i % 10
        colour = "red" if c <= 4 else "blue" if c <= 7 else "unknown" if c == 8 else None
        rows.append((i, n, x, 5.0, colour, f"v{i % 5}", f"v{i % 6}", i % 2 == 0, i % 2))
    return rows


def edge40(spark):
    return spark.createDataFrame(edge40_rows(), EDGE40_SCHEMA)


# The vectors below follow from the rules by hand: [red, blue, v0, v1, v2, v3, x, flat, n].
EDGE40_EXPECTED = {
    0: [1, 0, 1, 0, 0, 0, 1.982998, 0, 1.756620],
    1: [1, 0, 0, 1, 0, 0, 1.982998, 0, 1.024695],
    7: [0, 1, 0, 0, 1, 0, 0.677121, 0, 3.074085],
    9: [0, 0, 0, 0, 0, 0, 0.870585, 0, 1.024695],
}


def blobs(spark, n=300):
    """Three well separated groups; ``g`` is the planted group."""
    rows = []
    for key in range(n):
        g = key % 3
        rows.append((key, g, float(100 * g + key % 7), float(100 * (g % 2) + key % 11)))
    return spark.createDataFrame(rows, "c_custkey bigint, g int, x double, y double")
