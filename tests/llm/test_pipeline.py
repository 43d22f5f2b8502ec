"""The corpus pipeline keeps clean documents and ends in whole packed texts."""

import corpus_pipeline


def test_stages_pass_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(ids) == len(set(ids)) and set(ids) <= left, name
        assert len(ids) >= 0.8 * len(left), name
        left = set(ids)


def test_run_packs_every_kept_document(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    rows = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert len(rows) > 150 and all(r["sum(length)"] == r["max(doc_tokens)"] for r in rows)


def test_small_sources_get_more_than_their_share(spark):
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "repeat('x', 2600) AS text", "CASE WHEN id % 10 = 0 THEN 'small' ELSE 'large' END AS source"
    )
    first = corpus_pipeline.interleave_sources(spark, docs, "").select("source").collect()[:5000]
    assert sum(r["source"] == "small" for r in first) > 750


def test_odd_rows(spark):
    rows = [(1, None, "en", None, 0), (2, "", None, "a", None), (3, "the same words here again", "en", "a", 1),
            (3, "the same words here again", "en", "a", 1), (None, "no id but the words are here", "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = stage(spark, docs, "")
    assert {r["doc_id"] for r in docs.collect()} == {3, None}
