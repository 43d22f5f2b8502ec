"""Near-duplicate groups against all pairs of small made-up texts."""

import random

import pytest

from tabseg.llm.components import connected_components
from tabseg.llm.near_dedup import near_duplicate_groups, required_matches


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def expected(rows, percent):
    sets = {i: shingles(text) for i, text in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), r, r == i) for i, r in roots(ids, links).items()}


def corpus():
    """A large family of edited copies, smaller ones, a passage that many share, and odd texts."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    passage, rows = [word() for _ in range(60)], []
    for copies, length, edits in ((60, 120, 5), (12, 300, 6), (5, 40, 2), (2, 2000, 20)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randint(0, edits)):
                text[pick.randrange(length)] = word()
            rows.append(" ".join(text))
    rows += [" ".join([word() for _ in range(30)] + passage + [word() for _ in range(30)]) for _ in range(40)]
    rows += [None, "", " \n", "one two", "One\ttwo ", "one two three", "é a b c d", "É a b c d", "x\xa0y z"]
    pick.shuffle(rows)
    return [(3 * i + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("percent, block_shingles", [(85, 1_000_000), (80, 3000)])
def test_groups_match_all_pairs(spark, percent, block_shingles):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, id long, component string")
    out = near_duplicate_groups(docs.repartition(3), percent=percent, block_shingles=block_shingles)
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in out.collect()}
    assert got == expected(rows, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (7, "a b c")], schema)
    assert sorted(tuple(r) for r in near_duplicate_groups(docs).collect()) == [(5, 1, 5, True)] * 2 + [(7, 1, 5, False)]


def test_components_of_chains_and_stars(spark):
    pick = random.Random(5)
    chain = list(range(100, 160))
    pick.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(20, 40)] + [(1, 1), (3, 2), (2, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({i for pair in links for i in pair}, links)
    assert got == {i: c for i, c in want.items() if i != 1}


def test_required_matches():
    assert required_matches(100) == 64
    assert 35 <= required_matches(85) <= 42
    assert required_matches(80) < required_matches(85)
