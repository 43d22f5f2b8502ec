"""Exact duplicates against a brute-force grouping of small made-up texts."""

import hashlib
import re

import pytest

from tabseg.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups

SCHEMA = "doc_id long, text string, digest string, repeated boolean"

ROWS = [
    (1, "a b c", "x", True), (2, "abc", "y", False), (3, " a\tb\nc ", None, None), (4, None, "z", True),
    (5, "", "z", True), (6, " \x0b\x0c\r", "z", True), (7, "unique", None, None), (8, "non breaking", "q", True),
    (9, "nonbreaking", "q", True), (10, "é" * 50_000, "q", True), (11, "é" * 50_000, "q", True),
    (12, "twice", "r", True), (12, "twice", "r", True), (13, " a b c", "x", True),
]


def expected(rows):
    groups = {}
    for doc_id, text in {(r[0], r[1]) for r in rows}:
        bare = re.sub(r"[ \x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(text or ""), doc_id))
    return {
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], digest)
        for digest, members in groups.items() for _, doc_id in members
    }


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_groups_match_brute_force(spark, bits):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = [tuple(r) for r in exact_duplicate_groups(docs, filter_bits=bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(ROWS)


def test_dropping_keeps_every_column_and_one_row_per_group(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    out = drop_exact_duplicates(docs)
    assert out.columns == docs.columns
    kept = sorted(r["doc_id"] for r in out.collect())
    assert kept == sorted({e[1] for e in expected(ROWS)})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicate_groups(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0


def test_a_tiny_filter_only_sends_more_rows(spark):
    rows = [(i, f"text {i % 700}", None, None) for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in exact_duplicate_groups(docs, filter_bits=1 << 10).collect()}
    assert got == expected(rows)
