"""Format conversations for training and mark the tokens that count for the loss.

A conversation becomes one text in which special tokens mark each turn's role, text and
end. It is encoded once, with the place of every token, and the sorted places of the
assistant's turns are looked up among them by binary search. The markers are tokens of
their own, so no token ever spans a turn's border.

Texts cannot fake a marker: markers begin with ``<|``, and wherever a text holds ``<``,
backslashes and ``|`` in a row it gets one more backslash, which ``unescape`` takes away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_BLOCK_CHARS = 200_000
BLOCKS = ("conv_id bigint, part int, block int, whole boolean, text string, ids array<int>, "
          "starts array<int>, ends array<int>, loss array<boolean>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def chat_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer with the markers as tokens after its own; it reports every character's place."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, TEXT, END])
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, trim_offsets=False)
    return tokenizer


def loss_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that begin inside one of the sorted ``spans`` of characters."""
    edges = np.searchsorted(starts, np.array(spans, dtype=np.int64).reshape(-1, 2))
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(steps, edges[:, 0], 1)
    np.add.at(steps, edges[:, 1], -1)
    return np.cumsum(steps)[:-1] > 0


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = "assistant",
                         block_chars: int = _BLOCK_CHARS) -> DataFrame:
    """Formatted, encoded and masked conversations from a table (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first; equal ones by role and a hash of the text.
    Null roles and texts count as empty; rows without conv_id form one conversation.
    Other columns are not read.

    A conversation normally is one row, with ``whole`` true. One that is longer than
    ``block_chars`` or lies across tasks comes in several rows, each of complete turns,
    in the order of ``part`` and ``block``. As tokens never cross turns, their ids in that
    order are the ids of the whole. So a single giant conversation is shared by many
    tasks. ``starts`` and ``ends`` place the tokens in ``text``; ``loss`` is their mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = chat_tokenizer(tokenizer), TaskContext.get().partitionId()
        done: list[tuple] = []
        pieces, spans, length, block = [], [], 0, 0

        def encoded(conv_id, whole):
            text = "".join(pieces)
            result = encode.encode(text, add_special_tokens=False)
            starts, ends = np.array(result.offsets, dtype=np.int64).reshape(-1, 2).T
            return conv_id, part, block, whole, text, result.ids, starts, ends, loss_mask(starts, spans)

        current, first = None, True
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        done.append(encoded(current[0], not first and block == 0))
                        first, block = False, 0
                    current, pieces, spans, length = (conv_id,), [], [], 0
                elif length >= block_chars:
                    done.append(encoded(conv_id, False))
                    pieces, spans, length, block = [], [], 0, block + 1
                head, said = f"{START}{escape(role or '')}{TEXT}", escape(text or "")
                if role == trained_role:
                    spans.append((length + len(head), length + len(head) + len(said)))
                pieces += [head, said, END]
                length += len(head) + len(said) + len(END)
                if len(done) >= 256 or length >= block_chars and done:
                    yield _blocks(done)
                    done = []
        if current is not None:
            done.append(encoded(current[0], False))  # the next task may hold more of it
            yield _blocks(done)

    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    return (turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, BLOCKS))


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
    names = ["conv_id", "part", "block", "whole", "text", "ids", "starts", "ends", "loss"]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names)


def trained_texts(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """All text under the mask, read back from the tokens' places and unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], loss.astype(np.int8), [0]))))
    return "".join(unescape(text[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2]))


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation: turns, characters and SHA-256 digests, read back from its formatted form.

    Serves to compare what a model is trained on with the source: ``turns_sha256`` covers
    role, newline, text and newline of every turn, ``loss_sha256`` all text under the mask.
    Only conversations in several blocks are shuffled again, and their blocks stream
    through the digest one by one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                said = read_turns(row["text"])
                turns_text = "".join(f"{role}\n{text}\n" for role, text in said).encode()
                loss = trained_texts(row["text"], *(np.array(row[c], dtype=t) for c, t in (("starts", int), ("ends", int), ("loss", bool))))
                trained = loss.encode()
                if row["whole"]:
                    turns_text, trained = _hex(turns_text), _hex(trained)
                rows.append((row["conv_id"], row["part"], row["block"], row["whole"], len(said), turns_text, len(loss), trained, len(row["text"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.int64()))],
                    ["conv_id", "part", "block", "whole", "n_turns", "turns", "loss_chars", "loss", "formatted_chars"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals, hashes = None, [0, 0, 0], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                counts = [row["n_turns"], row["loss_chars"], row["formatted_chars"]]
                if row["whole"]:
                    out.append((row["conv_id"], counts, row["turns"].decode(), row["loss"].decode()))
                    continue
                if current != (row["conv_id"],):
                    if current:
                        out.append((current[0], totals, *(h.hexdigest() for h in hashes)))
                    current, totals, hashes = (row["conv_id"],), [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
                totals = [a + b for a, b in zip(totals, counts)]
                hashes[0].update(row["turns"])
                hashes[1].update(row["loss"])
            if out:
                yield _digests(out)
        if current:
            yield _digests([(current[0], totals, *(h.hexdigest() for h in hashes))])

    pieces = format_conversations(turns, tokenizer).mapInArrow(
        read, "conv_id bigint, part int, block int, whole boolean, n_turns bigint, turns binary, loss_chars bigint, loss binary, formatted_chars bigint")
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block").mapInArrow(
        fold, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _hex(content: bytes) -> bytes:
    return hashlib.sha256(content).hexdigest().encode()


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    conv_id, counts, turns, loss = zip(*rows)
    n_turns, loss_chars, formatted = zip(*counts)
    return pa.RecordBatch.from_arrays(
        [pa.array(conv_id, pa.int64()), pa.array(n_turns, pa.int64()), pa.array(turns), pa.array(loss_chars, pa.int64()),
         pa.array(loss), pa.array(formatted, pa.int64())],
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
