"""Drop lines that other documents already hold.

Two Bloom filters find the candidates. While the lines are read once, the first filter
marks every line hash and the second marks those met before. Tasks build their own
marks, and these are merged piece by piece: a bit marked by two tasks becomes a mark of
the second filter. The merged second filter has a fixed size, whatever the corpus, and
is sent to all tasks. In a second reading only lines that it marks, the suspected
repeats, are shuffled, as 128-bit digests. Grouping these confirms real repeats and
finds the first document of each; a wrongly suspected line falls out here.

A filter too small for its corpus suspects more lines than needed, which costs time
but never changes the result. 2^28 bits (32 MB) suit about 20 million different lines;
give more for more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import free_name, stored

MIN_CODE_POINTS = 10
FILTER_BITS = 28
_PIECE_BITS = 21  # each merged piece of a filter covers 2^21 bits
_HASHES_HELD = 1 << 20


def line_key(line: bytes, shortest: int) -> bytes | None:
    """The line without outer blanks, A-Z lower-cased; None if it is shorter than ``shortest``."""
    key = line.strip().lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode("utf-8", "replace")) < shortest:
        return None
    return key


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shortest: int = MIN_CODE_POINTS, filter_bits: int = FILTER_BITS,
                        counts: tuple[str, str] | None = None) -> DataFrame:
    r"""``docs`` without the lines that a document with a smaller id also holds.

    Texts are split at ``\n``; lines are compared without outer ASCII blanks and with
    A-Z lower-cased. Keys under ``shortest`` code points never count. The document with
    the smallest id keeps all its copies of a line, and the other lines keep their order
    and form. ``counts`` names two columns to add: lines before, and lines dropped.

    Null texts count as empty (and stay null). Rows without an id stay as they are and
    are no one's earlier copy. Rows that share an id count as one document. Other
    columns pass through.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text")
                        ).where("id is not null and text is not null")
    seen_twice = _seen_twice(texts, shortest, filter_bits)
    suspects = stored(_suspects(texts, seen_twice, shortest, filter_bits), "suspected-lines")
    first = suspects.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # stored, so that the join has no aggregation below it and Spark can split a very common line
    first = stored(first, "first-documents")
    later = suspects.join(first, "line").where("id != first")
    drops = stored(later.groupBy("id").agg(F.collect_set("line").alias("lines")), "repeated-lines")

    key, lines, kept = (free_name(docs, x) for x in ("_id", "_lines", "_kept"))
    joined = docs.join(drops.toDF(key, lines), F.col(id_column).cast("bigint") == F.col(key), "left")
    # texts that lose nothing do not travel to Python
    cut = _without(shortest)(F.when(F.col(lines).isNotNull(), F.col(text_column)).cast("binary"), F.col(lines))
    joined = joined.withColumn(kept, cut)
    text = F.coalesce(F.col(f"{kept}.text"), F.col(text_column)).alias(text_column)
    if not counts:
        return joined.select(*[text if c == text_column else F.col(f"`{c}`") for c in docs.columns])
    breaks = F.octet_length(text_column) - F.octet_length(F.replace(F.col(text_column), F.lit("\n"), F.lit("")))
    added = (F.coalesce(breaks + 1, F.lit(1)).cast("bigint").alias(counts[0]),
             F.coalesce(F.col(f"{kept}.dropped"), F.lit(0)).cast("bigint").alias(counts[1]))
    return joined.select(*[text if c == text_column else F.col(f"`{c}`") for c in docs.columns if c not in counts], *added)


def _hashes(text: bytes, shortest: int) -> dict[int, bytes]:
    """The different line keys of one text by their 64-bit hash."""
    keys = {line_key(line, shortest) for line in text.split(b"\n")}
    keys.discard(None)
    return {xxhash.xxh3_64_intdigest(k): k for k in keys}


def _bits(hashes: np.ndarray, filter_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter positions of each hash."""
    mask = np.uint64((1 << filter_bits) - 1)
    return hashes & mask, (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - filter_bits)


def _seen_twice(texts: DataFrame, shortest: int, filter_bits: int):
    """Broadcast bitmap of the hashes that at least two documents hold (and some others)."""
    size = 1 << min(_PIECE_BITS, filter_bits)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []

        def flush():
            values, times = np.unique(np.array(held, dtype=np.uint64), return_counts=True)
            once = np.unique(np.concatenate(_bits(values, filter_bits)))
            twice = np.unique(np.concatenate(_bits(values[times > 1], filter_bits)))
            pieces = np.unique(once // np.uint64(size))
            cut = lambda bits, p: (bits[np.searchsorted(bits, p * size):np.searchsorted(bits, (p + 1) * size)] - np.uint64(p * size)).astype("<u4").tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array(pieces.astype(np.int32)), pa.array([cut(once, int(p)) for p in pieces], pa.binary()),
                 pa.array([cut(twice, int(p)) for p in pieces], pa.binary())], ["piece", "once", "twice"])

        for batch in batches:
            for text in batch.column("text"):
                held.extend(_hashes(text.as_py(), shortest))
                if len(held) >= _HASHES_HELD:
                    yield flush()
                    held.clear()
        if held:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bitmap(piece, twice):
            return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["piece", "bits"])

        at = None
        for batch in batches:
            for piece, once, twice in zip(*(batch.column(c) for c in ("piece", "once", "twice"))):
                if piece.as_py() != at:
                    if at is not None and twice_bits.any():
                        yield bitmap(at, twice_bits)
                    at, once_bits, twice_bits = piece.as_py(), np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
                marked = np.frombuffer(once.as_py(), dtype="<u4")
                twice_bits[marked[once_bits[marked]]] = True
                twice_bits[np.frombuffer(twice.as_py(), dtype="<u4")] = True
                once_bits[marked] = True
        if at is not None and twice_bits.any():
            yield bitmap(at, twice_bits)

    pieces = (texts.select("text").mapInArrow(marks, "piece int, once binary, twice binary")
              .repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece int, bits binary"))
    whole = np.zeros((1 << filter_bits) // 8, dtype=np.uint8)
    for row in pieces.toLocalIterator():  # at most the fixed size of the filter
        whole[row.piece * size // 8:(row.piece + 1) * size // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(whole)


def _suspects(texts: DataFrame, seen_twice, shortest: int, filter_bits: int) -> DataFrame:
    """(id, line): the digest of each line that the filter marks, once per document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = seen_twice.value
        for batch in batches:
            ids, lines = [], []
            for doc, text in zip(batch.column("id"), batch.column("text")):
                keys = _hashes(text.as_py(), shortest)
                if not keys:
                    continue
                marked = np.ones(len(keys), dtype=bool)
                for bit in _bits(np.fromiter(keys, dtype=np.uint64, count=len(keys)), filter_bits):
                    marked &= (bitmap[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1 == 1
                found = [digest(k) for k, hit in zip(keys.values(), marked.tolist()) if hit]
                ids.extend([doc.as_py()] * len(found))
                lines.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["id", "line"])

    return texts.mapInArrow(find, "id bigint, line binary")


def _without(shortest: int):
    """UDF: a text without the lines whose digests are given, and how many these were."""

    @F.arrow_udf("text string, dropped bigint")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, dropped = [], []
        for text, drop in zip(texts, drops):
            if not text.is_valid or not drop.is_valid:
                out.append(None)
                dropped.append(0)
                continue
            gone, lines = set(drop.as_py()), text.as_py().split(b"\n")
            keys = [line_key(line, shortest) for line in lines]
            kept = [line for line, key in zip(lines, keys) if key is None or digest(key) not in gone]
            out.append(b"\n".join(kept))
            dropped.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["text", "dropped"])

    return cut
