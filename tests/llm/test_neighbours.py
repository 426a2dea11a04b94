"""Linked vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from feedmart.llm.neighbours import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def all_pairs(rows, threshold):
    vectors, label = {}, {}
    for i, v, group in rows:
        if v and group is not None and None not in v:
            x = np.array(v, dtype=np.float32).astype(float)
            if np.isfinite(x).all() and x.any():
                vectors[i], label[i] = x / np.linalg.norm(x), group
    ids = sorted(vectors)
    links = {i: {j for j in ids if j != i and label[i] == label[j] and len(vectors[i]) == len(vectors[j]) and vectors[i] @ vectors[j] >= threshold} for i in ids}
    least = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in links[i]:
                if least[j] < least[i]:
                    least[i], changed = least[j], True
    return {i: (len(links.get(i, ())), least[i]) for i, *_ in rows}


def vectors():
    rng, rows = np.random.default_rng(11), []
    add = lambda v, label: rows.append((5000 - 2 * len(rows), None if v is None else [None if x is None else float(x) for x in v], label))
    for i in range(900):
        v = rng.normal(size=32)
        add(v, int(i % 3 == 0))
        if i % 4 == 0:
            add(v + rng.normal(size=32) * rng.choice([0.05, 0.15, 0.25]), int(i % 3 == 0))
        if i % 50 == 0:
            add(v, int(i % 3 == 0))
            add(v * 3, int(i % 3 == 0))
            add(v, 7)
    centre = rng.normal(size=32)
    for _ in range(150):
        add(centre + rng.normal(size=32) * 0.12, 1)
    for _ in range(30):
        add(centre, 1)
    for odd in (None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0]):
        add(odd, 1)
    add(centre, None)
    add(centre, None)
    return rows


def test_links(spark):
    rows = vectors()
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = all_pairs(rows, 0.98)
    assert len(found) == len(rows)
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)
    wrong = [r for r in found if (r.n_links, r.component_id) != want[r.vec_id]]
    assert len(wrong) <= 0.005 * len(rows), wrong[:10]
    assert all(r.n_links <= want[r.vec_id][0] for r in found)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
