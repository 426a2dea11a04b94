"""Quality rules against a plain reimplementation."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from feedmart.llm import rules
from tests.llm import corpus


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts(spark):
    rng = random.Random(9)
    rows = [r[:2] for r in corpus.documents(60) if r[0] != 7]
    for i in range(60):
        block = [rng.choice(corpus.WORDS[:3]) for _ in range(rng.randint(0, 12))]
        words = [rng.choice(corpus.WORDS[:4] + ["a|b", "<c>#"]) for _ in range(rng.randint(0, 60))]
        rows.append((1000 + i, " ".join(block + words + block + ["x"] * rng.randint(0, 12)) + "\n" + " ".join(block) + "\n" + " ".join(block)))
    docs = spark.createDataFrame([(d, t, "s") for d, t in rows], "doc_id bigint, text string, source string")
    found = {r.doc_id: r for r in rules.judge(docs).collect()}
    assert sum(r.n_repeat_words > 0 for r in found.values()) > 30
    for doc, text in rows:
        r, want = found[doc], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (doc, text[:200])
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_boilerplate(spark):
    rng = random.Random(10)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    menu = " ".join(f"menu-entry-{i}" for i in range(30))
    rows = [(i, fresh(40), "a") for i in range(300)]
    rows += [(1000 + i, menu + "\n" + fresh(3), "a") for i in range(20)]  # little besides the host's menu
    rows += [(2000 + i, menu + "\n" + fresh(60), "a") for i in range(20)]
    rows += [(3000, menu + "\n" + fresh(3), "b"), (3001, menu + "\n" + fresh(3), None)]  # not a menu there
    copied = fresh(50)
    rows += [(4000 + i, copied, "a") for i in range(100)]  # every copy is a document, so its line is on many of them
    found = rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert sorted(r.doc_id for r in found if not r.kept and not r.base_failed) == [*range(1000, 1020), *range(4000, 4100)]
    # the menu is gone where it is one, and only there
    whole = {i: text for i, text, _ in rows}
    assert all(r.text == (whole[r.doc_id].removeprefix(menu + "\n") if r.doc_id < 3000 else whole[r.doc_id]) for r in found if r.doc_id < 4000)


def test_verdict_equals_counting_documents(spark):
    """Random lines, some of them common, on hosts of different sizes, with copies and repeated ids."""
    rng = random.Random(12)
    common = [" ".join(f"c{i}-{k}" for k in range(12)) for i in range(40)]
    rows = []
    for i in range(900):
        lines = [rng.choice(common[:rng.choice([3, 40])]) for _ in range(rng.randint(0, 4))]
        lines += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(1, 15))) for _ in range(rng.randint(1, 3))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(f"  {x.upper()}\t" if rng.random() < 0.2 else x for x in lines), rng.choice("aaab") if i % 9 else None))
    rows += [rng.choice(rows) for _ in range(100)]
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    documents, hosts = Counter(), Counter()
    for _, text, host in rows:
        hosts[host] += 1
        documents.update((host, k) for k in {key(line) for line in text.split("\n")} if k)
    wanted = []
    for i, text, host in rows:
        often = lambda line: documents[host, key(line)] > 10 and documents[host, key(line)] > min(0.01 * hosts[host], 60)
        rest = [line for line in text.split("\n") if not often(line)]
        size = lambda lines: sum(len(line) for line in lines if key(line))
        words, _, _, _, repeated = plain_counts(text)
        kept = words >= 20 and 100 * repeated <= 30 * words and size(rest) >= 0.3 * size(text.split("\n"))
        wanted.append((i, kept, "\n".join(rest)))
    found = rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), many_documents=60).collect()
    assert sorted((r.doc_id, r.kept, r.text) for r in found) == sorted(wanted)
    assert 100 < sum(kept for _, kept, _ in wanted) < 900


def test_bitmaps_hold_their_keys(spark):
    keys = spark.range(1000).select(F.xxhash64("id").alias("key"))
    bitmaps = rules.key_bitmaps(keys).scalar()
    assert keys.where(rules.may_hold(bitmaps, F.col("key"))).count() == 1000
    assert spark.range(1000, 11_000).where(rules.may_hold(bitmaps, F.xxhash64("id"))).count() < 20
    assert spark.range(10).where(rules.may_hold(rules.key_bitmaps(keys.limit(0)).scalar(), F.col("id"))).count() == 0


def test_boilerplate_of_a_large_host(spark):
    rng = random.Random(11)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    menu = " ".join(f"menu-entry-{i}" for i in range(30))
    rows = [(i, fresh(25), "a") for i in range(3000)] + [(5000 + i, menu + "\n" + fresh(3), "a") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rejected = lambda **limits: sorted(r.doc_id for r in rules.judge(docs, **limits).where("not kept").collect())
    assert rejected() == []  # under 1 % of the documents
    assert rejected(many_documents=15) == list(range(5000, 5020))


def test_plan_runs_no_python(spark, capsys):
    docs = corpus.with_odd_rows(spark)
    out = rules.judge(docs)
    assert out.count() == docs.count() and out.where("kept is null or base_failed is null").count() == 0
    out.explain()
    assert "Python" not in capsys.readouterr().out
    assert rules.judge(docs.limit(0)).count() == 0
