"""Packed sequences: complete, gapless, within their length, and few."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from feedmart.llm.packing import OpenSequences, pack, token_pieces
from tests.llm import corpus


def test_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [r[:2] for r in corpus.documents()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    packed = pack(token_pieces(docs, path, 1, capacity=256), capacity=256).collect()
    whole = Tokenizer.from_file(path)
    ids = defaultdict(bytes)
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start * 4 == len(ids[row.doc_id]) and row.length * 4 == len(row.ids)
        assert row.piece == 0 or row.start == 256 * row.piece
        ids[row.doc_id] += row.ids
    for doc, text in rows:
        assert np.frombuffer(ids[doc], "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    tokens = sum(r.length for r in packed)
    assert len(sequences) <= 1.05 * tokens / 256 + 8


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert sequences.place(8) == (2, 0)  # closes sequence 1, with three tokens free
    assert sequences.place(3) == (0, 6)
    assert sequences.place(2) == (2, 8)


def test_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = corpus.with_odd_rows(spark)
    packed = pack(token_pieces(docs, path, 1))
    assert packed.where("piece = 0").count() == docs.count()
    assert packed.where("doc_id = 1").first().length == 1
    assert pack(token_pieces(docs.limit(0), path, 1)).count() == 0
