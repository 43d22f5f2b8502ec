"""Repeated substrings against a direct search, and the merge of sorted runs."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tabseg.llm.substring_dedup import drop_repeated_substrings
from tabseg.llm.suffix_runs import merge_runs, read_run


def common(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def front_coded(strings):
    shared = [common(a, b) for a, b in zip([b"", *strings], strings)]
    return bytes(shared), bytes(map(len, strings)), b"".join(s[n:] for n, s in zip(shared, strings))


@given(st.lists(st.lists(st.text("\0ab", max_size=6).map(str.encode), max_size=6).map(sorted), max_size=7))
def test_merged_runs_are_in_order(runs):
    out = list(merge_runs([read_run(*front_coded(run)) for run in runs]))
    assert [s for _, _, s in out] == sorted(s for run in runs for s in run)
    assert [n for _, n, _ in out] == [common(a[2], b[2]) for a, b in zip([(0, 0, b""), *out], out)]


def expected(rows):
    seen, out = {}, {}
    texts = {i: (text or "").encode() for i, text in rows}
    for i, data in texts.items():
        for p in range(len(data) - 49):
            seen[data[p:p + 50]] = min(i, seen.get(data[p:p + 50], i))
    for i, data in texts.items():
        cut = [False] * len(data)
        for p in range(len(data) - 49):
            if seen[data[p:p + 50]] < i:
                cut[p:p + 50] = [True] * 50
        spans = sum(c and not before for before, c in zip([False, *cut], cut))
        out[i] = (len(data), bytes(b for b, c in zip(data, cut) if not c), spans)
    return out


def corpus():
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 9))) for _ in range(300)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    passages, rows = [text(20) for _ in range(6)], []
    for _ in range(120):
        parts = [text(pick.randint(0, 40)) for _ in range(3)]
        rows.append(pick.choice(passages)[pick.randint(0, 60):].join(parts) if pick.random() < 0.6 else " ".join(parts))
    rows += [rows[0], rows[0], rows[1][7:], rows[2][:90], "x" * 400, "x" * 49, "x" * 50, "y" + "x" * 51, None, "", "ab" * 300, "ba" * 100,
             "\0" * 120, "\0" * 60 + "z", passages[0], passages[0][:50], passages[0][1:50], text(9000)]
    pick.shuffle(rows)
    return [(5 * i - 40, t) for i, t in enumerate(rows)]


def test_cut_texts_match_a_direct_search(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, start long").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_spans"]) for r in drop_repeated_substrings(docs).collect()}
    assert got == expected(rows)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_substrings(spark.createDataFrame([], schema)).count() == 0
    same = "a line that is repeated word for word in every row of this table"
    docs = spark.createDataFrame([(None, same), (4, same), (4, same), (9, same)], schema)
    got = sorted((str(r["doc_id"]), r["n_spans"], len(r["kept"])) for r in drop_repeated_substrings(docs).collect())
    assert got == [("4", 0, len(same))] * 2 + [("9", 1, 0), ("None", 0, len(same))]


def test_one_passage_in_thousands_of_texts(spark):
    pick = random.Random(4)
    passage = "a licence line that stands in very many documents of this table, word for word"
    noise = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=pick.randint(20, 60)))
    rows = [(i, noise() + passage + noise()) for i in range(4000)]
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_spans"])
           for r in drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)


def test_different_texts_with_the_same_id(spark):
    first, second = "the first text under this id, which is long enough to count", "something else entirely that no other row of the table holds"
    docs = spark.createDataFrame([(1, first), (2, first), (2, second), (2, None)], "doc_id long, text string")
    got = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in drop_repeated_substrings(docs).collect())
    assert got == [(1, first), (2, ""), (2, ""), (2, second)]
