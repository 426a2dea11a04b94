"""Pack tokenized documents into sequences of a fixed length.

Documents that fit a sequence stay whole; longer ones are cut into full pieces and a
rest. Each task packs the pieces it is given online: a piece goes into the open sequence
that it fills best. Only a fixed number of sequences is open at a time, and the fullest
closes first. The open ones are kept by free space, with one bit for each amount of
space that occurs, so the best fit is the lowest set bit from the piece's length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 8192
_DOCUMENTS_AT_ONCE = 500


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free tokens is open
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``capacity`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.started
            self.started += 1
        left = space - length
        if left:
            if self.open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return sequence


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens, cut only where it must be.

    ``ids`` are little-endian 32-bit numbers and end with ``end_id`` once per document, so
    a null or empty text is a piece of one token. Rows that repeat an id are documents
    of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        parts = (batch.slice(i, _DOCUMENTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, _DOCUMENTS_AT_ONCE))
        for batch in parts:
            doc_ids, pieces, starts, ids = [], [], [], []
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                tokens = encode.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                    doc_ids.append(doc.as_py())
                    pieces.append(piece)
                    starts.append(start // 4)
                    ids.append(tokens[start:start + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
        pa.default_memory_pool().release_unused()  # Spark keeps the process for other stages

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each, and from where.

    Sequences are filled without gaps. ``pieces`` has ``doc_id``, ``piece`` and ``length``
    (1 to ``capacity``) and may have more columns; columns named like the two new ones
    are replaced. Pieces are dealt out by document into partitions of Spark's usual size,
    as every partition ends with a few sequences that nothing fills up. Their order there
    is fixed by hash, so a task that runs again gives the same result.
    """
    rows = pieces.drop("sequence_id", "offset")
    schema = StructType([*rows.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece"), F.col("length")]
    return rows.hint("rebalance", "doc_id").sortWithinPartitions(*order).mapInArrow(run, schema)
