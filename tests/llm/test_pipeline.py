"""The stages from documents to sequences, over a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline
from feedmart.llm.common import stored
from tests.llm import corpus
from tests.llm.test_quality import labelled


def test_stages(spark, tmp_path):
    docs, labels = labelled(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs.selectExpr("doc_id", "text", "'en' lang", "'s' || (doc_id % 3) source", "cast(length(text) as bigint) n_chars").union(
        spark.createDataFrame([(5000 + d, t, *rest) for d, t, *rest in corpus.documents(40)], corpus.SCHEMA)).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] > counts[1] > 250 and counts[2] >= counts[3] > 200
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == counts[-1] and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], corpus.SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
