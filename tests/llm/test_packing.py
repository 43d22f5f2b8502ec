"""Packed windows hold every token once, in full windows, against whole-text encoding."""

from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabseg.llm.packing import CONTEXTS, STRETCH_TOKENS, pack, pack_documents
from tabseg.llm.tokens import load_tokenizer, tokenizer_file

NAME = "word_bpe_49k.json"


@given(st.lists(st.integers(1, 5000), max_size=60))
def test_windows_hold_every_token_once(lengths):
    seen, open_windows = defaultdict(list), 0
    for context, window in pack(lengths):
        filled = sum(length for _, _, length in window)
        assert context in CONTEXTS and 0 < filled <= context
        open_windows += filled < context
        for doc, start, length in window:
            assert length > 0
            seen[doc].append((start, length))
    assert open_windows <= 1
    for doc, length in enumerate(lengths):
        at = 0
        for start, size in sorted(seen[doc]):
            assert start == at
            at += size
        assert at == length


def test_windows_keep_to_the_order_of_documents():
    lengths, at = [50, 900, 300, 3000] * 500, 0
    before = [0, *accumulate(lengths)]
    for _, window in pack(lengths):
        for doc, start, length in window:
            assert abs(before[doc] + start - at) < STRETCH_TOKENS + 2 * CONTEXTS[-1]
            at += length


def test_documents_come_back_whole(spark):
    texts = ["short one", None, "", "word " * 9000, "It's <|endoftext|> here"] + [f"text number {i} " * i for i in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y")],
                                 "doc_id long, text string, offset string").repartition(2)
    rows = pack_documents(docs, tokenizer_file(NAME), 1).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["context"], r["step_id"]))
    encode = load_tokenizer(tokenizer_file(NAME)).encode
    for doc, text in [*enumerate(texts), (None, "no id")]:
        want = [*encode(text or "", add_special_tokens=False).ids, 1]
        data = b"".join(p[1] for p in sorted(pieces[doc]))
        assert [int.from_bytes(data[i:i + 4], "little") for i in range(0, len(data), 4)] == want
        assert {p[2] for p in pieces[doc]} == {len(want)}
    steps = defaultdict(set)
    for sequence, parts in sequences.items():
        at = 0
        for offset, length, context, step in sorted(parts):
            assert offset == at
            at += length
            steps[step].add((sequence, context))
        assert at <= context
    for members in steps.values():
        assert len({context for _, context in members}) == 1
        assert sum(context for _, context in members) <= 1 << 16


@pytest.mark.parametrize("schema", ["doc_id long, text string"])
def test_empty_table(spark, schema):
    assert pack_documents(spark.createDataFrame([], schema), tokenizer_file(NAME), 1).count() == 0
