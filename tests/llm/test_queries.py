"""Columns of the corpus jobs, and digests derived from the operators.  Texts and credentials are made up for the test."""

import hashlib

from tabseg.llm import queries


def test_secrets_in_documents(spark, tmp_dir):
    text = "é password = 'abcdef123456' and deadbeefdeadbeef00"
    rows = [(1, text), (2, None), (3, "nothing here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = queries.secrets_in_documents(spark, tmp_dir)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
    by_id = {r.doc_id: r for r in found.collect()}
    secret, number = text.index("password"), text.index("deadbeef")
    base = f"assign:{secret}:{text.index(chr(39) + ' and')},hex:{number}:{len(text)}"
    assert by_id[1][1:4] == (1, 0, 1) and by_id[2][1:4] == (0, 0, 0)
    assert by_id[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert by_id[3].base_sha256 == hashlib.sha256(b"").hexdigest()
