"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import words


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, documents, scratch):
    """Junk, copies, a shared passage and an address, all made up for the test."""
    good = [words(k, 150) + "." for k in range(150)]
    junk = [" ".join(w + "###" for w in words(k + 500, 80).split()) for k in range(70)]
    near = [good[k] + " one more end" for k in range(5)]
    passage = words(900, 60)
    mixed = [f"{words(901, 150)} {passage}", f"{passage} {words(902, 150)} mail jane@example.com now"]
    rows = [*good, *junk, good[7], *near, *mixed]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k < 150), 0) for k in range(220)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*range(150), 226, 227}

    docs = documents(rows)
    cut = corpus_pipeline.cut_repeated_text(spark, docs.where("doc_id >= 226"), scratch)
    texts = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, cut, scratch).collect()}
    assert passage in texts[226].text and passage not in texts[227].text
    assert texts[227].text.endswith("mail [EMAIL] now") and texts[227].n_chars == len(texts[227].text)


def test_one_of_each_with_odd_rows(spark, documents):
    docs = documents([(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (None, "x"), (None, "x"), (5, None)])
    docs = docs.withColumn("kept_id", F.lit("clash"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 5]
