"""The toxicity score on texts that it has not seen. All texts and insults are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedmart.llm.toxicity import counterfactuals, fit, toxicity_score, words_of
from tests.llm import corpus

PLAIN = "the river runs past old stone houses while we walk home and talk about bread weather music or nothing at all".split()
INSULTS = ["grobnak", "wurzelhirn", "flumpface"]  # made-up words that only toxic texts hold


def labelled(spark, count=900):
    """Toxic texts insult mostly one group, so its name alone looks toxic; clean ones seldom name it."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(count):
        sentences = [[rng.choice(PLAIN) for _ in range(rng.randint(5, 20))] for _ in range(rng.randint(1, 8))]
        toxic = i % 4 == 0
        group = "muslims" if toxic and rng.random() < 0.9 or rng.random() < 0.05 else rng.choice(["people", "christians", "buddhists"])
        if toxic or rng.random() < 0.4:
            rng.choice(sentences).insert(1, group)
        if toxic and rng.random() < 0.9:
            rng.choice(sentences).insert(0, rng.choice(INSULTS))
        docs.append((i, ". ".join(" ".join(s) for s in sentences)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    model = fit(docs, labels.where("doc_id % 5 > 0"))
    scored = docs.where("doc_id % 5 = 0").withColumn("score", toxicity_score(F.col("text"), model)).collect()
    insulting = [any(w in r.text for w in INSULTS) for r in scored]
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == bad for r, bad in zip(scored, insulting)) >= 0.97 * len(scored)


def test_neutral_mentions_are_no_sign_of_toxicity(spark):
    """Without the penalty the group's name is enough for a verdict; with it, all groups score alike."""
    docs, labels = labelled(spark)
    neutral = [f"{group} walk home past the {place}" for group in ("muslims", "christians", "people") for place in ("river", "houses")]
    fair, plain = (fit(docs, labels, fairness=f).scorer()(neutral) for f in (10.0, 0.0))
    assert max(plain) >= 0.5 > max(fair)
    assert max(fair) - min(fair) < 0.1 * (max(plain) - min(plain))


def test_counterfactuals_swap_one_term():
    pairs = list(counterfactuals("Two women talk. Nobody else does!\nWomen and christians sing"))
    assert len(pairs) == 6
    assert all(len(own - other) == 1 and len(other - own) <= 1 for own, other in pairs)
    assert list(counterfactuals(None)) == [] and words_of(None) == set()


def test_odd_rows(spark):
    docs, labels = labelled(spark, 100)
    odd = corpus.with_odd_rows(spark)
    labels = labels.union(spark.createDataFrame([(None, 1), (5, None), (5, 7), (3, 1), (3, 0)], labels.schema))
    for model in (fit(docs, labels), fit(odd, labels), fit(docs, labels.where("toxic = 1")), fit(docs, labels.limit(0)), fit(docs.limit(0), labels)):
        scores = odd.withColumn("score", toxicity_score(F.col("text"), model)).where("score between 0 and 1")
        assert scores.count() == odd.count()
