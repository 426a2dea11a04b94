"""The quality score tells made-up good and bad texts apart on rows it has not seen."""

from __future__ import annotations

import random
from zlib import crc32

from pyspark.sql import functions as F

from feedmart.llm.quality import fit, quality_score
from feedmart.llm.queries import document_quality
from tests.llm import corpus

GOOD = "the river runs past old stone houses while people walk home and talk about bread weather music or nothing at all".split()


def labelled(spark, count=400):
    rng, docs, labels = random.Random(8), [], []
    for i in range(count):
        words = [rng.choice(GOOD) for _ in range(rng.randint(30, 300))]
        good = i % 3 > 0
        if not good:
            words = [words[0]] * len(words) if i % 2 else [w + rng.choice(["$$$", "###", "%%%"]) for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(good)))
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    model = fit(docs, labels.where("doc_id % 4 > 0"))
    scored = docs.where("doc_id % 4 = 0").withColumn("score", quality_score(F.col("text"), model)).join(labels, "doc_id").collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert all(0 <= r.score <= 1 for r in scored)
    assert right >= 0.97 * len(scored)


def test_odd_rows(spark):
    docs, labels = labelled(spark, 100)
    odd = corpus.with_odd_rows(spark)
    labels = labels.union(spark.createDataFrame([(None, 1), (5, None), (5, 7), (3, 1), (3, 0)], labels.schema))
    for model in (fit(docs, labels), fit(odd, labels), fit(docs, labels.limit(0)), fit(docs.limit(0), labels)):
        scores = odd.withColumn("score", quality_score(F.col("text"), model)).where("score between 0 and 1")
        assert scores.count() == odd.count()


def test_learns_from_long_texts_alone(spark):
    docs, labels = labelled(spark, 120)
    long = docs.withColumn("text", F.repeat(F.concat("text", F.lit("\n")), 60)).where("length(text) > 20000")
    model = fit(long, labels.where("doc_id % 4 > 0"))
    scored = long.where("doc_id % 4 = 0").withColumn("score", quality_score(F.col("text"), model)).join(labels, "doc_id").collect()
    assert model.weights and sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.9 * len(scored) > 5


def test_document_quality_query(spark, tiny):
    """The held-out ids, the limit of a verdict, and held-out accuracy on the given tables."""
    scored = {r.doc_id: r for r in document_quality(spark, tiny).collect()}
    labels = spark.read.parquet(f"{tiny}/labels.parquet").where("quality is not null").collect()
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) for i, r in scored.items())
    right = [scored[r.doc_id].predicted == r.quality for r in labels if scored[r.doc_id].held_out]
    assert sum(right) >= 0.8 * len(right) > 5
