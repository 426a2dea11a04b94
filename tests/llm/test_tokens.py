"""Token counts after edits against encoding the edited text."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.queries import LONG_NUMBER_OR_MAIL
from feedmart.llm.tokens import (
    UnitEncoder, build_tree, counts_after_replacing, edited, edited_text, encoder, recount, replacements, token_tree,
)
from tests.llm import corpus

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PIECES = ["a", "Word", "isn't", " ", "  ", "\n", "\n\n", "\t", "7", "1234", "!?", "é", " ", " ", "\x1c", "日本", "Σ", "ΟΔΟΣ", "́", "-"]


@pytest.mark.parametrize("name", FILES)
def test_units_encode_like_the_whole(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, rng = Tokenizer.from_file(path), random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    for text in texts + [r[1] or "" for r in corpus.documents(40)]:
        ids = b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)
        assert encoder(path).encode(text) == ids, repr(text[:300])


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("leaf", [1, 3])
def test_edits(name, leaf):
    encode, rng = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(2)
    fewer = 0
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 50)))
        places = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 3)))
        edits = [(a, b, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 2)))) for a, b in zip(places[::2], places[1::2])]
        after, begin = "", 0
        for a, b, new in edits:
            after, begin = after + text[begin:a] + new, b
        after += text[begin:]
        ends, sums = build_tree(text, encode, leaf)
        assert sums[1] == encode.count(text)
        new_ends, new_sums, encoded = recount(text, ends, sums, edits, encode)
        assert new_sums[1] == encode.count(after), (text, edits)
        assert (new_ends[-1] if len(new_ends) else 0) == len(after)
        fewer += encoded < len(after)
    assert fewer > 500


@pytest.mark.parametrize("name", FILES)
def test_edits_follow_one_another(name):
    """Ten rounds of edits on the tree that the round before has left."""
    encode, rng = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(3)
    whole, encoded, length = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), 0, 0
    for _ in range(300):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 300)))
        ends, sums = build_tree(text, encode, 3)
        for _ in range(10):
            places = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(1, 2)))
            edits = [(a, min(b, a + 9), "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4)))) for a, b in zip(places[::2], places[1::2])]
            ends, sums, done = recount(text, ends, sums, edits, encode)
            text = edited_text(text, edits)
            assert sums[1] == len(whole.encode(text, add_special_tokens=False).ids), (text, edits)
            encoded, length = encoded + done, length + len(text)
    assert encoded < 0.5 * length


def test_stored_trees_take_further_edits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    docs = corpus.with_odd_rows(spark).select("text").withColumn("tree", token_tree(F.col("text"), path))
    for pattern in ("42|river", r"\bthe\b", " [a-m]+$"):
        docs = docs.select(edited(F.col("text"), F.col("tree"), replacements(F.col("text"), pattern, "[x] y"), path).alias("new")).select("new.*")
    encode = encoder(path)
    rows = docs.collect()
    assert all(r.tree.sums[1] == encode.count(r.text or "") for r in rows) and any("[x] y" in (r.text or "") for r in rows)
    assert any(r.text is None for r in rows)


def test_counts_over_a_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    docs = corpus.with_odd_rows(spark)
    rows = counts_after_replacing(docs, path, "42|river", "[x]").collect()
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect() if r.doc_id not in (6, None)}
    encode = encoder(path)
    for row in rows:
        if row.doc_id in texts:
            text = texts[row.doc_id]
            assert row.n_tokens == encode.count(text)
            assert row.n_tokens_after == encode.count(text.replace("42", "[x]").replace("river", "[x]"))
    assert len(rows) == docs.count()
    assert counts_after_replacing(docs.limit(0), path, "a", "b").count() == 0


def test_full_cache_keeps_repeated_units(monkeypatch):
    monkeypatch.setattr("feedmart.llm.tokens._CACHED_UNITS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    encode, whole = UnitEncoder(path), Tokenizer.from_file(path)
    for i in range(50):
        text = f"see the number{i} other{i} and the rest"
        assert encode.count(text) == len(whole.encode(text, add_special_tokens=False).ids)
        assert len(encode.known) + len(encode.earlier) < 50
        assert " the" in encode.known


def test_encodes_random_texts_like_the_tokenizer():
    """Letters that change when lowered or composed, split words, odd blanks and special strings."""
    rng, parts = random.Random(1), ["a", "B", "Σ", "σ", "é", "é", "ß", "İ", "ı", "ŉ", "ĳ", "'s", "'S", "'t", "7", "½", "ª", ".", " ", "\n", "\x1c",
                                    "\x85", "日", "Ж", "й", "ﬁ", "_", "​", "x̧", "<|endoftext|>", "</w>"]
    for name in FILES:
        encode = UnitEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for _ in range(5000):
            text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
            assert np.frombuffer(encode.encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_masking_pattern_takes_linear_time():
    """Made-up texts of a million characters without a space."""
    find = re.compile(LONG_NUMBER_OR_MAIL).findall
    for text in ("x" * 1_000_000, "1234567x" * 125_000, "a@" * 500_000, "a@" + "b" * 1_000_000, "a@b" + ".1" * 500_000):
        begun = time.monotonic()
        find(text)
        assert time.monotonic() - begun < 10
    assert find("mail jo.81@mail7.example.com or 12345678.") == ["jo.81@mail7.example.com", "12345678"]
