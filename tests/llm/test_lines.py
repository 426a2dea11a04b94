"""Repeated lines against a plain reimplementation of the rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedmart.llm.lines import drop_repeated_lines
from tests.llm import corpus

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    holders: dict[str, set[int]] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or min(holders[key_of(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def run(docs, **options):
    rows = drop_repeated_lines(docs, counts=("before", "dropped"), **options).collect()
    return {r.doc_id: (r.before, r.dropped, r.text or "") for r in rows}


def test_matches_plain_rule(spark):
    rows = [r[:2] for r in corpus.documents()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    want = expected(rows)
    assert sum(x[1] for x in want.values()) > 20
    assert run(docs) == want


def test_full_filter_changes_nothing(spark):
    rows = [r[:2] for r in corpus.documents(60, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert run(docs, filter_bits=6) == expected(rows)


def test_short_keys_count_code_points(spark):
    rows = [(1, "ÄÖÜäöüßéè\nÄÖÜäöüßéèé"), (2, "ÄÖÜäöüßéè\nÄÖÜäöüßéèé")]  # nine and ten code points
    assert run(spark.createDataFrame(rows, "doc_id bigint, text string"))[2] == (2, 1, "ÄÖÜäöüßéè")


def test_odd_rows(spark):
    docs = corpus.with_odd_rows(spark)
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert out.where("doc_id is null").first().text == "a text without an id, long enough to count"
    assert out.where("text is null").count() == 1
    assert out.where(F.col("_lines") == "kept").count() == docs.count()
    assert drop_repeated_lines(docs.limit(0)).count() == 0
