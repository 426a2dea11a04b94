"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedmart.llm.spelling import letter_runs, spelling_variants
from tests.llm import corpus


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict, min_length=5, min_count=3, ratio=2) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def made_up_words(seed: int) -> dict:
    rng, counts = random.Random(seed), {}
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(3, 9)))
        counts[word] = rng.choice([1, 2, 3, 3, 4, 7, 15, 40])
        for _ in range(2):  # errors in it
            at = rng.randrange(len(word))
            other = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abß") + word[at:], word[:at] + "b" + word[at + 1:]])
            counts.setdefault(other, rng.choice([3, 6, 9]))
    return counts


@pytest.mark.parametrize("partition_words", [20_000, 4])
def test_equals_comparing_all_pairs(spark, partition_words):
    counts = made_up_words(partition_words)
    rows = spark.createDataFrame(list(counts.items()), "w string, n int").select(F.explode(F.array_repeat("w", F.col("n"))))
    found = spelling_variants(rows, partition_words=partition_words).collect()
    assert len(found) == len(expected(counts))
    assert {tuple(r) for r in found} == expected(counts)


def test_words_that_share_most_letters(spark):
    """A third of all words in one partition, runs of one letter, and a very long word."""
    counts = {"a" * n: n for n in range(4, 40)} | {"start" * 4 + x + y: 3 for x in "abcdefgh" for y in "abcdefgh"}
    counts |= {"x" * 30_000: 8, "x" * 29_999: 3}
    rows = spark.createDataFrame(list(counts.items()), "w string, n int").select(F.explode(F.array_repeat("w", F.col("n"))))
    assert {tuple(r) for r in spelling_variants(rows, partition_words=10).collect()} == expected(counts)


def test_documents_with_odd_rows(spark):
    docs = corpus.with_odd_rows(spark)
    words = docs.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    counts = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    assert {"light", "över", "naïve"} <= set(counts) and not any(c.isupper() for w in counts for c in w if c.isascii())
    assert {tuple(r) for r in spelling_variants(words).collect()} == expected(counts)
    assert spelling_variants(words.limit(0)).count() == 0
