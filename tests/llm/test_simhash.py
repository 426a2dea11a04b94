"""Fingerprints and groups against plain bit counting."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from feedmart.llm.simhash import close_pairs, drop_near_duplicates, fingerprint_of, near_duplicates
from tests.llm import corpus


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text).split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(prints: dict[int, int], limit: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= limit:
                    group[a], changed = group[b], True
    return group


def test_fingerprints():
    for _, text, *_ in corpus.documents(60):
        if len(text or "") < 10_000:
            assert fingerprint_of((text or "").encode()) == plain_fingerprint(text or "")


def test_bit_sliced_comparison_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(5)
    prints = rng.integers(-2**63, 2**63, 300)
    for i in range(100, 300):
        flipped = rng.choice(64, rng.integers(0, 8), replace=False)
        prints[i] = prints[rng.integers(0, 100)] ^ np.bitwise_or.reduce(np.int64(1) << flipped.astype(np.int64), initial=np.int64(0))
    for limit in (0, 3, 4, 6):
        found = {tuple(sorted(map(int, p))) for p in zip(*close_pairs(prints, limit))}
        near = {(a, b) for a in range(300) for b in range(a, 300)
                if ((int(prints[a]) ^ int(prints[b])) & (1 << 64) - 1).bit_count() <= limit}
        assert found == near


def test_groups(spark):
    rng, rows = random.Random(3), []
    for i in range(150):
        words = [rng.choice(corpus.WORDS) for _ in range(400)]
        if i % 2 and rows:
            words = rows[rng.randrange(len(rows))][1].split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(400)] = "changed"
        rows.append((1000 - i, " ".join(words)))
    rows += [(3, None), (2, "  ")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    prints = {d: plain_fingerprint(t or "") for d, t in rows}
    groups = plain_groups(prints, 4)
    assert len(set(groups.values())) < 120
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (prints[d], groups[d]) for d, _ in rows}


def test_odd_rows(spark):
    docs = corpus.with_odd_rows(spark)
    found = near_duplicates(docs)
    assert found.count() == docs.count()
    assert found.where("doc_id is null").first().component_id is None
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is null").count() == 1
    assert near_duplicates(docs.limit(0)).count() == 0
