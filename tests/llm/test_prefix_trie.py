"""The prefix trie of conversations against one built in memory.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tabseg.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, owner string"


def expected(rows, extra=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *extra}}
    members = defaultdict(set)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def made_up_turns():
    pick = random.Random(5)
    rows = []
    for conv in range(-3, 120):
        if conv % 4 == 0 and rows:  # most turns of another conversation
            source = pick.choice(rows)[0]
            path = [r[1:] for r in rows if r[0] == source][: pick.randint(1, 9)]
        else:
            path = []
        for turn in range(len(path), pick.randint(len(path), len(path) + 3)):
            path.append((turn, pick.choice(["user", "assistant", None]), pick.choice(["Hi", "Hi there", "", None, "é" * 70 + pick.choice("ab")])))
        rows += [(conv, *t) for t in path]
    rows += [(200, None, "user", "b"), (200, None, "user", "a"), (200, 0, "user", "c"), (200, 0, "user", "c")]
    rows += [(conv, t, "user", f"turn {t}") for conv in (300, 301, 305) for t in range(40)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("together", [4096, 2])
def test_matches_a_trie_in_memory(spark, monkeypatch, together):
    monkeypatch.setattr(trie, "IDS_TOGETHER", together)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(1000,), (-9,), (5,)], "conv_id long")
    found = [tuple(r) for r in trie.prefix_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, (1000, -9, 5))


def test_prefixes_that_wrongly_pass_the_sketch_change_nothing(spark, monkeypatch):
    count = trie.frequent_keys
    monkeypatch.setattr(trie, "frequent_keys", lambda *a, **k: count(*a, **k, depth=1, most_bits=1))
    rows = [(c, t, "user", str(c * t)) for c in range(20) for t in range(4)]
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    assert {tuple(r) for r in trie.prefix_trie(turns).collect()} == expected(rows)


def test_empty_tables(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only = spark.createDataFrame([(4,), (2,)], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame([], SCHEMA), only).collect()
    assert {tuple(r) for r in found} == expected([], (4, 2))
