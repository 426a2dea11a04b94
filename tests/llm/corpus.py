"""Small corpora that the tests build. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["river", "stone", "Light", "of", "the", "a", "morning", "över", "naïve", "walks", "to", "42", "house,", "end.", "ЖУК", "日本"]
# extra columns named like ones that the operations use inside
CLASHING = ["text_key", "draw", "_lines", "_kept", "node", "fingerprint", "size", "copies", "times", "row", "id", "_draws", "component", "found", "host", "words"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(count: int = 120, seed: int = 1) -> list[tuple]:
    """Random documents with repeated lines, copies, near copies and odd rows."""
    rng = random.Random(seed)
    common = [sentence(rng, 6) for _ in range(5)]
    rows = []
    for i in range(count):
        lines = [sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["  ", "", "\t"]) + rng.choice(common).swapcase() + " ")
        text = "\n".join(lines)
        if i % 10 == 9:
            text = rows[rng.randrange(len(rows))][1]
        rows.append((i * 3, text, "en", f"s{i % 4}" if i % 7 else None, len(text or "")))
    rows += [(1, None, None, None, None), (2, "", "en", "s1", 0), (4, " \n\t\n", "en", "s1", 4), (5, "\n", "de", "", 1),
             (7, " ".join(WORDS * 4000), "en", "s2", None), (8, "x" * 100_000, "en", "s2", None)]
    return rows


def with_odd_rows(spark):
    """The documents again with null and repeated ids, repeated rows, and clashing extra columns."""
    rows = documents(40, 2)
    rows += [(None, "a text without an id, long enough to count", "en", "s1", 1), rows[3], rows[3], (6, "another text of id six", "en", "s1", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"'kept' as `{c}`" for c in CLASHING])
