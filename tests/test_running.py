"""Running totals of groups that lie in several stretches."""

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabseg.operators.running import STRETCH, Total, in_stretches, numbered, with_running


@pytest.fixture(autouse=True)
def small_stretches(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_carry_over_stretches(spark):
    rows = [(None if i % 5 == 0 else "a" if i % 5 < 4 else f"g{i}", (i * 37) % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "`the group` string, at int, value long").repartition(7)
    group, order = ["the group"], [F.col("at").desc()]
    cut = in_stretches(df, group, order)
    assert cut.where("`the group` = 'a'").select(STRETCH).distinct().count() > 1
    totals = {"sum": Total(F.col("value")), "xor": Total(F.col("value"), F.bit_xor, Column.bitwiseXOR)}
    found = {r["at"]: (r["sum"], r["xor"]) for r in with_running(cut, group, order, totals).collect()}
    expected, running = {}, {}
    for name, at, value in sorted(rows, key=lambda r: -r[1]):
        total, xor = running.get(name, (0, 0))
        expected[at] = running[name] = total + value, xor ^ value
    assert found == expected


def test_numbers_are_gapless_with_ties(spark):
    df = spark.createDataFrame([("a", i // 50) for i in range(500)] + [("b", 1)], "g string, at int").repartition(5)
    found = numbered(df, ["g"], [F.col("at")], "n").collect()
    assert sorted(r.n for r in found if r.g == "a") == list(range(1, 501))
    assert all((r.n - 1) // 50 == r.at for r in found if r.g == "a")
    assert numbered(df.where("false"), ["g"], [F.col("at")], "n").collect() == []
