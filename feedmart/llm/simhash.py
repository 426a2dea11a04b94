"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link when theirs differ in at most a given
number of bits. Equal fingerprints are merged first. The rest meet in groups that share
whole blocks of bits: if at most r bits differ, at least m - r of m blocks are equal, so
every choice of m - r blocks is one grouping, and together they miss no pair. m grows
with the number of fingerprints, which keeps the groups small; groups that stay large
are compared in parts, pair by pair of parts, by different tasks.

Within a task the comparison is bit-sliced. The fingerprints are stored as 64 bit
planes, so one machine word holds one bit of 64 fingerprints. Going down the planes,
carry-save counters add up the differing bits of 64 pairs at a time, and words whose 64
distances all exceed the limit are given up early. A task returns each document's link
to the smallest one it reaches there, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import free_name, smallest_reachable, sorted_blocks, stored
from feedmart.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
_BLOCK_ROWS = 2048
_QUERY_ROWS = 128
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint_of(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if over half its shingles' hashes set it."""
    parts = text.lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    total, ones = len(parts) - width + 1, np.zeros(64, dtype=np.int64)
    for begin in range(0, total, _SHINGLES_AT_ONCE):
        end = min(begin + _SHINGLES_AT_ONCE, total)
        shingles = map(b" ".join, zip(*(parts[begin + i:end + i] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column; null and blank texts have fingerprint zero."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or b"", words) for t in texts], pa.int64())

    return run(text.cast("binary"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Texts without words share fingerprint zero and link like any other. Rows without an
    id get a fingerprint but link with nothing; their component is null.
    """
    prints = stored(docs.select(F.col(id_column).alias("doc_id"),
                                fingerprint(F.col(text_column), words).alias("fingerprint")), "fingerprints")
    nodes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                   "fingerprint-groups")
    linked = components(_links(nodes, max_bits))
    groups = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    rows = prints.join(groups, "fingerprint", "left")
    return rows.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document, that of the smallest id, from each group of near-duplicates.

    Rows without an id stay.
    """
    found = near_duplicates(docs, id_column, text_column, words, max_bits)
    gone = free_name(docs, "_gone")
    later = found.where("doc_id != component_id").select(F.col("doc_id").alias(gone)).distinct()
    return docs.join(later, F.col(id_column) == F.col(gone), "left_anti")


def _blocks(count: int, max_bits: int) -> int:
    """How many blocks to cut a fingerprint into, so that a group has some hundred members."""
    blocks = max_bits + 1
    while count >> int(64 * (blocks - max_bits) / blocks) > 256 and comb(blocks + 1, max_bits) <= 100:
        blocks += 1
    return blocks


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(node, to): links that connect all fingerprints within ``max_bits`` of each other."""
    blocks = _blocks(nodes.count(), max_bits)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    grouped = nodes.select("node", "fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("grouping", "shared"))
    part_rows = _BLOCK_ROWS // 2
    large = grouped.groupBy("grouping", "shared").count().where(F.col("count") > 2 * part_rows).select(
        "grouping", "shared", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    parted = grouped.join(large, ["grouping", "shared"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    paired = parted.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keyed = paired.select("node", "fingerprint", F.xxhash64(
        "grouping", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    return (keyed.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(_compare(max_bits), "node bigint, to bigint").distinct())


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_blocks(batches, ["meeting"], _BLOCK_ROWS):
            node, prints = table.column("node").to_numpy(), table.column("fingerprint").to_numpy()
            order = np.argsort(node, kind="stable")
            node, prints = node[order], prints[order]
            least = smallest_reachable(len(node), *close_pairs(prints, max_bits))
            moved = node != node[least]
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[least[moved]])], ["node", "to"])

    return run


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints that differ in at most ``max_bits`` bits (< 7).

    A pair may come in either order or both; each position also comes paired with itself.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(n, 8), axis=1)
    words = -(-n // 64)
    planes = np.zeros((64, words * 8), dtype=np.uint8)
    planes[:, :-(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    planes = planes.view("<u8")
    flip = np.where(bits == 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    left, right = [], []
    for begin in range(0, n, _QUERY_ROWS):
        end = min(begin + _QUERY_ROWS, n)
        query, word = (x.ravel() for x in np.meshgrid(np.arange(begin, end), np.arange(begin // 64, words), indexing="ij"))
        one, two, four, over = (np.zeros(len(query), dtype="<u8") for _ in range(4))
        for plane in range(64):
            carry = planes[plane, word] ^ flip[query, plane]
            one, carry = one ^ carry, one & carry
            two, carry = two ^ carry, two & carry
            four, carry = four ^ carry, four & carry
            over |= carry
            if plane in (11, 15, 19, 23, 31, 47):
                alive = ~(over | _exceeds(one, two, four, max_bits)) != 0
                if not alive.all():
                    query, word, one, two, four, over = (x[alive] for x in (query, word, one, two, four, over))
        near = ~(over | _exceeds(one, two, four, max_bits))
        hit = near != 0
        query, word, near = query[hit], word[hit], near[hit]
        where, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        other = word[where] * 64 + bit
        inside = other < n
        left.append(query[where][inside])
        right.append(other[inside])
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def _exceeds(one: np.ndarray, two: np.ndarray, four: np.ndarray, limit: int) -> np.ndarray:
    """Bitwise: is the three-bit count above ``limit``?"""
    above, equal = np.zeros_like(one), ~np.zeros_like(one)
    for value, counter in ((4, four), (2, two), (1, one)):
        if limit & value:
            equal &= counter
        else:
            above |= equal & counter
            equal &= ~counter
    return above
