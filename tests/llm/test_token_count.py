"""Token counts and remembered words against the tokenizers library on whole texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabseg.llm.token_count import count_memory, count_texts, with_token_counts
from tabseg.llm.tokens import encode_texts, id_memory, load_tokenizer, tokenizer_file

TEXTS = [
    None, "", " ", "\n\n  two  spaces\t\ttabs ", "It's the end<|endoftext|> of <|startoftext|>it", "<|ENDOFTEXT|>",
    "Änderungen für año é é ﬁ ½ ½", "no\xa0break \xa0 　 wide thin", "a\x1cb \x1f\x00", "🎉🎉 emoji 👩‍👩‍👧",
    "x" * 3000, "word " * 20_000, "1234567 89", "!!! ??? ...   ---", "İstanbul ǅ ß ẞ", "'S 'Ll don't DON'T",
]
PIECES = st.sampled_from(["the", "Of", " ", "  ", "\n", "'s", "'", ",", "é", "́", "\xa0", "12", "<|endoftext|>", "-", "\x1d", "–", "<", "|", "ß", "½", "ñ"])


def direct(name, text):
    return load_tokenizer(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def check(texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        content = tokenizer_file(name)
        want = [direct(name, t) for t in texts]
        got = [[int.from_bytes(b[i:i + 4], "little") for i in range(0, len(b), 4)] for b in encode_texts(id_memory(content), texts, 7)]
        assert got == [ids + [7] for ids in want]
        assert count_texts(count_memory(content), texts) == [len(ids) for ids in want]


def test_listed_texts():
    check(TEXTS)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.lists(PIECES, max_size=12).map("".join), st.text(max_size=30)), max_size=5))
def test_any_text(texts):
    check(texts)


@pytest.mark.parametrize("rows", [TEXTS, []])
def test_column(spark, rows):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(rows)], "doc_id long, text string, n_tokens int")
    out = with_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["n_tokens"] for r in out.collect()} == {i: len(direct("word_bpe_49k.json", t)) for i, t in enumerate(rows)}
