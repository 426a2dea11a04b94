"""Targets and choices of the source mix."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from feedmart.llm import mixing
from feedmart.llm.mixing import choose_lengths, mix, mixed_documents
from tests.llm import corpus


def plain_targets(sizes: dict, weights: dict, budget: float, most: int) -> dict:
    """Share the budget by weight again and again until no source is above its limit."""
    target, open_sources = {}, set(sizes)
    while open_sources:
        rest, whole = budget - sum(target.values()), sum(weights[s] for s in open_sources)
        share = {s: rest * weights[s] / whole for s in open_sources}
        full = {s for s in open_sources if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return target


def test_mix(spark):
    rows = [r for r in corpus.documents(300) if r[0] != 7]  # one document as long as all others leaves no choice
    docs = spark.createDataFrame(rows, corpus.SCHEMA).repartition(4)
    out = mix(docs, (3, 1, 2)).collect()
    sizes = {r[0]: len((r[1] or "").split()) for r in rows}
    assert {r.doc_id: r.size for r in out} == sizes
    source = {r[0]: r[3] for r in rows}
    total, taken = defaultdict(int), defaultdict(int)
    for r in out:
        total[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    order = sorted((s for s in total if s is not None), key=lambda s: s.encode()) + [None]
    want = plain_targets(total, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(total.values()), 2)
    for r in out:
        assert r.source_size == total[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * max(1, r.target)
    for s in total:
        assert abs(taken[s] - want[s]) <= 1, (s, taken[s], want[s])
    again = mix(docs.repartition(7), (3, 1, 2)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in out}


def test_choice_comes_near_any_budget():
    rng = random.Random(4)
    for _ in range(60):
        lengths = np.array(rng.sample(range(1, 3000), rng.randint(1, 400)))
        counts = np.array([rng.choice([1, 1, 2, 5, 1000]) for _ in lengths])
        whole = int(lengths @ counts)
        budget = rng.randint(0, whole)
        chosen = choose_lengths(lengths, counts, budget)
        assert (chosen >= 0).all() and (chosen <= counts).all()
        assert abs(int(lengths @ chosen) - budget) <= lengths.min()


def test_many_documents_of_one_length(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_RANKED_ROWS", 16)
    docs = spark.range(2000).selectExpr("id doc_id", "'five words in this text' text", "'s' || (id % 2) source")
    out = mix(docs, (1, 3), share=1.0).groupBy("source_size", "target").sum("taken").collect()
    assert sorted((r.target, r["sum(taken)"]) for r in out) == [(2500.0, 2500), (7500.0, 7500)]


def test_odd_rows(spark):
    docs = corpus.with_odd_rows(spark)
    assert mix(docs, (3, 1, 2)).count() == docs.count()
    mixed = mixed_documents(docs, (3, 1, 2))
    assert mixed.columns == docs.columns and mixed.where("copies = 'kept'").count() == mixed.count() > 0
    assert mix(docs.limit(0), (3, 1, 2)).count() == 0
