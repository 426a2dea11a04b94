"""Formatted conversations read back exactly. The conversations are made up."""

from __future__ import annotations

import hashlib
import os
import random

from feedmart.llm.chat import conversation_digests, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"
PIECES = ["<|turn|>", "<|end|>", "<\\|", "<", "|", "\\", "<|text|>", "\n", "  ", "é", "日本", "😀", "hello", " world", "</s>[INST] ok [/INST]"]


def conversations():
    rng, rows = random.Random(6), []
    for conv in range(60):
        for turn in range(rng.randint(1, 6) if conv else 400):
            role = rng.choice(["user", "assistant", "system", None, "<|end|>"])
            text = None if rng.random() < 0.1 else "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30)))
            rows.append((conv, turn, role, text, "kept"))
    rng.shuffle(rows)
    return rows


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        trained = "".join(t for _, role, t in turns if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(trained), sha(trained))
    return out


def test_escaping_is_reversible():
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_digests(spark):
    rows = conversations()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for parts in (1, 8):
        found = conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(parts), path).collect()
        assert len(found) == 60
        assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected(rows)


def test_blocks_of_a_long_conversation(spark):
    rows = conversations()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blocks = format_conversations(spark.createDataFrame(rows, SCHEMA), path, block_chars=500).where("conv_id = 0").collect()
    assert len(blocks) > 5 and not any(b.whole for b in blocks)
    blocks.sort(key=lambda b: (b.part, b.block))
    turns = [t for b in blocks for t in read_turns(b.text)]
    assert turns == [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == 0), key=lambda r: r[1])]


def test_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(None, None, None, None, None), (None, 1, "user", "x", None), (3, None, "assistant", "a", None), (3, 2, "assistant", "b", None),
            (3, 2, "assistant", "b", None), (4, 1, "assistant", "long " * 100_000, None)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA), path).collect()}
    assert {c: (r.n_turns, r.loss_chars) for c, r in found.items()} == {None: (2, 0), 3: (3, 3), 4: (1, 500_000)}
    assert found[3].loss_sha256 == hashlib.sha256(b"abb").hexdigest()
    assert conversation_digests(spark.createDataFrame([], SCHEMA), path).count() == 0
