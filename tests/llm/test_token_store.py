"""Round trips through the token store."""

import numpy as np
import pytest

from tabseg.llm.token_store import from_planes, read_token_store, to_planes, write_token_store
from tabseg.llm.tokens import load_tokenizer, tokenizer_file

NAME = "byte_bpe_50k.json"


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("size", [1, 7, 8, 1000])
@pytest.mark.parametrize("id_bits", [0, 3, 16, 32])
def test_planes_round_trip(plane_bits, size, id_bits):
    ids = np.random.default_rng(size).integers(0, 2**id_bits, size, dtype=np.uint32)
    planes = to_planes(ids, plane_bits)
    assert len(planes) <= -(-id_bits // plane_bits)
    assert (from_planes(planes, size, plane_bits) == ids).all()


@pytest.mark.parametrize("plane_bits, block_ids", [(8, 64), (1, 1 << 16)])
def test_documents_round_trip(spark, tmp_dir, plane_bits, block_ids):
    texts = [None, "", "one", "two words<|endoftext|>", "long " * 3000, "Ünï", "one"] + [f"doc {i}" for i in range(50)]
    rows = [(7 * i % 1000, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    path = f"{tmp_dir}/store"
    write_token_store(docs, path, tokenizer_file(NAME), 2, block_ids=block_ids, plane_bits=plane_bits)
    got = {r["id"]: r for r in read_token_store(spark, path).collect()}
    assert len(got) == len(rows)
    at = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        want = [*load_tokenizer(tokenizer_file(NAME)).encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[doc_id]["ids"], "<u4").tolist() == want
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"]) == (at, len(want))
        at += len(want)


def test_repeated_and_unnamed_documents_are_all_kept(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id")], "doc_id long, text string")
    write_token_store(docs, f"{tmp_dir}/store", tokenizer_file(NAME), 2, block_ids=2)
    assert sorted((str(r["id"]), r["start"]) for r in read_token_store(spark, f"{tmp_dir}/store").collect()) == [
        ("1", 3), ("1", 6), ("None", 0)]


def test_empty_table(spark, tmp_dir):
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/store", tokenizer_file(NAME), 2)
    assert read_token_store(spark, f"{tmp_dir}/store").count() == 0
