"""Every prefix of a mixture is less than one block away from the target weights."""

import random
from collections import Counter
from itertools import islice

import pytest

from tabseg.llm.mixing import earliest_deadline_schedule, in_mixed_order, mix_sources


@pytest.mark.parametrize("weights", [
    [1.0], [5, 3, 2], [0.5, *[0.5 / 19] * 19], [900, 1, 1, 98], [1e-9, 1], [0.0001, 0.33335, 0.66655], [3**0.5, 2**0.5, 0.01],
])
def test_schedule_keeps_less_than_one_block_from_the_weights(weights):
    slots, given = 30_000, [0] * len(weights)
    rows = list(islice(earliest_deadline_schedule(weights, [slots] * len(weights)), slots))
    assert [r[2] for r in rows] == list(range(slots))
    for source, block, slot, release, deadline, in_mix in rows:
        assert release <= slot < deadline and block == given[source] and in_mix
        given[source] += 1
        assert all(abs(n - w / sum(weights) * (slot + 1)) < 1 for n, w in zip(given, weights))


def test_all_blocks_get_a_slot_after_a_source_is_used_up():
    rows = list(earliest_deadline_schedule([0.5, 0.5, 0], [3, 10, 2]))
    assert sorted(r[:2] for r in rows) == [(i, k) for i, n in enumerate([3, 10, 2]) for k in range(n)]
    assert [r[2] for r in rows] == list(range(15)) and [r[5] for r in rows] == [True] * 6 + [False] * 9


def corpus(spark):
    pick = random.Random(1)
    rows = [(i, "x" * pick.randint(0, 300) if i % 50 else None, pick.choice(["big", "big", "big", "small", None]), i)
            for i in range(3000)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")


def test_all_documents_stay_and_follow_the_weights(spark):
    rows, docs = corpus(spark)
    out = mix_sources(docs, {"big": 0.5, "small": 0.3, "": 0.2}, block_characters=2000).collect()
    assert sorted(r["doc_id"] for r in out) == [r[0] for r in rows]
    blocks = {(r["slot"], r["source"]) for r in out if r["in_mix"]}
    assert len(blocks) == len({slot for slot, _ in blocks}) == max(slot for slot, _ in blocks) + 1 > 50
    given = Counter()
    for slot, source in sorted(blocks):
        given[source] += 1
        for name, weight in {"big": 0.5, "small": 0.3, "": 0.2}.items():
            assert abs(given[name] - weight * (slot + 1)) < 1
    assert {r["source"] for r in out if not r["in_mix"]} >= {"big"}


def test_rows_come_in_mixed_order(spark, tmp_dir):
    rows, docs = corpus(spark)
    in_mixed_order(docs, block_characters=2000).write.parquet(f"{tmp_dir}/mixed")
    got = spark.read.parquet(f"{tmp_dir}/mixed")
    assert got.columns == docs.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, docs.collect()))
    first = Counter(r["source"] for r in got.collect()[:600])
    assert first["big"] == pytest.approx(360, abs=60)


def test_any_number_of_sources(spark):
    """One large source, 20 small ones of 100 documents and 2000 of a single one."""
    docs = spark.range(14_000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text",
        "CASE WHEN id < 2000 THEN 'one' || id WHEN id < 4000 THEN 'some' || id % 20 ELSE 'large' END AS source",
    )
    weights = {"large": 0.985, **{f"some{i}": 0.0005 for i in range(20)}}
    rows = mix_sources(docs, weights | {f"one{i}": 0.0000025 for i in range(2000)}, block_characters=1000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(14_000))
    rows.sort(key=lambda r: (r["slot"], r["place"]))
    given, text = Counter(), 0
    for r in rows:
        if r["in_mix"]:
            given[r["source"]] += 100
            text += 100
            assert all(abs(given[f"some{i}"] - 0.0005 * text) < 1000 for i in range(20))
    assert text > 500_000


def test_empty_table(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert in_mixed_order(spark.createDataFrame([], schema)).count() == 0
