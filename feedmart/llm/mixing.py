"""Mix sources to target weights with whole documents.

Every source gets a target in words. A target of one or more whole sources takes each
document that often; the remaining budget is a subset-sum over document lengths. The
documents of a source are counted by exact length, so the problem has one row per
length and not per document. Going down the lengths, each gets its share of the budget,
and a last small remainder is solved exactly by bounded-knapsack dynamic programming.
The result says how many documents of each length are taken once more; which ones
follows from a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import stored
from feedmart.operators.surrogate import dense_positions

_EXACT_WORDS = 1 << 14  # the remainder that dynamic programming solves
_RANKED_ROWS = 4096


def word_count(text: Column) -> Column:
    r"""Runs of characters other than ``[\x20\x09-\x0D]``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_weights(sizes: DataFrame, weights: Iterable[float]) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources in code point order, null last."""
    weights = list(weights)
    names = sizes.select("source", F.col("source").isNull().alias("last")).distinct()
    placed = dense_positions(names, ["last", "source"], "position")
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    return placed.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    All targets add up to ``share`` times all words, in proportion to the weights, but
    none exceeds ``most`` times its source; what such a source cannot take goes to the
    others by weight. If all are full, the rest of the budget stays unused.
    """
    limit = F.col("source_size") * F.lit(float(most))
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0  # words per unit of weight
    while True:
        full = F.col("weight") * level >= limit
        taken, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        higher = (budget - (taken or 0.0)) / open_weight
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = higher


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    Lengths are different and at least 1; at most ``counts[i]`` of ``lengths[i]`` are taken.
    """
    order = np.argsort(-lengths)
    whole, chosen = int(np.dot(lengths, counts)), np.zeros(len(lengths), dtype=np.int64)
    spread = max(0, budget - _EXACT_WORDS // 2)  # dealt out evenly; the rest is left to the exact step
    due = got = 0
    for i in order.tolist():
        size, count = int(lengths[i]), int(counts[i])
        due += size * count
        chosen[i] = min(count, max(0, (spread * due // max(whole, 1) - got) // size))
        got += int(chosen[i]) * size
    return chosen + _exact(lengths, counts - chosen, budget - got)


def _exact(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the subset whose sum is nearest to ``budget``; sums are bits of a number."""
    chosen = np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths).tolist():  # a budget beyond the exact step first takes long documents
        if budget <= _EXACT_WORDS:
            break
        chosen[i] = min(int(counts[i]), max(0, budget - _EXACT_WORDS // 2) // int(lengths[i]))
        budget -= int(chosen[i] * lengths[i])
    top = budget + int(lengths.min(initial=0))
    keep, reach, steps = (1 << (max(top, 0) + 1)) - 1, 1, []
    for i in np.argsort(lengths).tolist():
        left, take = int(min(counts[i] - chosen[i], top // lengths[i])), 1
        while left > 0 and not reach >> max(budget, 0) & 1:
            take = min(take, left)
            steps.append((i, take, reach))
            reach |= reach << take * int(lengths[i]) & keep
            left, take = left - take, 2 * take
    below = (reach & (1 << (max(budget, 0) + 1)) - 1).bit_length() - 1
    above = reach >> max(budget, 0)
    above = max(budget, 0) + (above & -above).bit_length() - 1 if above else None
    total = above if above is not None and above - budget < budget - below else below
    for i, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[i] += take
            total -= take * int(lengths[i])
    return chosen


def mix_plan(sizes: DataFrame, weights: Iterable[float], share: float, most: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(sources, lengths) for a table (doc_id, source, size).

    ``sources`` has source, source_size, weight and target. ``lengths`` has, for each
    source and size, how often every document is taken (``copies``) and up to which value
    of its seeded hash a document is taken once more (``last_draw``; null: none).
    """
    by_length = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "length-counts")
    sources = by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    weighted = source_weights(by_length, weights).withColumnRenamed("source", "named")
    sources = stored(sources.join(weighted, F.col("source").eqNullSafe(F.col("named"))).drop("named"), "sources")
    sources = stored(targets(sources, share, most), "source-targets")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        size, docs = int(rows["source_size"].iloc[0]), rows["docs"].to_numpy()
        target = round(float(rows["target"].iloc[0]))
        copies = min(target // size, most) if size else 0
        lengths = rows["size"].to_numpy()
        extra, some = np.zeros(len(rows), dtype=np.int64), lengths > 0
        if size and copies < most:
            extra[some] = choose_lengths(lengths[some], docs[some], target - copies * size)
        return rows.assign(copies=copies, extra=extra)[["source", "size", "docs", "copies", "extra"]]

    named = sources.select(F.col("source").alias("named"), "source_size", "target")
    chosen = stored(by_length.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named").groupBy("source").applyInPandas(
        choose, "source string, size bigint, docs bigint, copies bigint, extra bigint"), "length-plan")
    return sources, _with_last_draw(sizes, chosen, seed)


def draw(doc_id: Column, seed: int) -> Column:
    """The seeded hash that orders documents of one length."""
    return F.xxhash64(F.lit(seed), doc_id)


def _with_last_draw(sizes: DataFrame, chosen: DataFrame, seed: int) -> DataFrame:
    """Replace ``extra`` by the hash of the last document taken among those of a length.

    Lengths with many documents are first cut into ranges of the hash; only the range in
    which the last one falls is sorted, so no task sorts all documents of a length.
    """
    some = chosen.where("extra > 0").select(F.col("source").alias("named"), F.col("size").alias("length"), "docs", "extra")
    ranges = F.ceil(F.col("docs") / _RANKED_ROWS)
    drawn = sizes.withColumn("draw", draw(F.col("doc_id"), seed)).join(
        some, F.col("source").eqNullSafe(F.col("named")) & (F.col("size") == F.col("length"))).withColumn(
        "range", F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * ranges))
    key = [F.coalesce("source", F.lit("")), F.col("source").isNull(), F.col("size")]
    counted = drawn.groupBy("source", "size", "range", "extra").agg(F.count(F.lit(1)).alias("in_range"))
    before = F.coalesce(F.sum("in_range").over(Window.partitionBy(*key).orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    cut = counted.withColumn("rest", F.col("extra") - before).where("rest between 1 and in_range").select(
        F.col("source").alias("cut_source"), F.col("size").alias("cut_size"), F.col("range").alias("cut_range"), "rest")
    ranked = drawn.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("size") == F.col("cut_size"))
                        & (F.col("range") == F.col("cut_range"))).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*key).orderBy("draw")))
    last = ranked.where("rank = rest").select(F.col("source").alias("named"), F.col("size").alias("length"),
                                              F.col("draw").alias("last_draw"))
    return chosen.join(last, F.col("source").eqNullSafe(F.col("named")) & (F.col("size") == F.col("length")), "left").select(
        "source", "size", "copies", "last_draw")


def mix(docs: DataFrame, weights: Iterable[float], share: float = 1.5, most: int = 2, seed: int = 0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` is the words the mix takes from the document: its size times 0 to ``most``.
    The weights go to the sources in code point order, in turn, a null source last. The
    same table and seed give the same mix. Rows that share an id are drawn together;
    documents without words are never taken.
    """
    sizes, sources, lengths = _measured(docs, weights, share, most, seed, id_column, text_column, source_column)
    named = sources.select(F.col("source").alias("named"), "source_size", "target")
    planned = _planned(sizes, lengths, seed).join(
        named, F.col("source").eqNullSafe(F.col("named")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Iterable[float], share: float = 1.5, most: int = 2, seed: int = 0,
                    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    _, _, lengths = _measured(docs, weights, share, most, seed, id_column, text_column, source_column)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc_id"),
                       F.col(source_column).cast("string").alias("source"), word_count(F.col(text_column)).alias("size"))
    taken = _planned(rows, lengths, seed).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def _measured(docs, weights, share, most, seed, id_column, text_column, source_column):
    sizes = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                               word_count(F.col(text_column)).alias("size")), "document-sizes")
    return sizes, *mix_plan(sizes, weights, share, most, seed)


def _planned(rows: DataFrame, lengths: DataFrame, seed: int) -> DataFrame:
    """Add ``times``, how often the mix takes a row, to rows with doc_id, source and size."""
    plan = lengths.select(F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), "copies", "last_draw")
    more = F.coalesce((draw(F.col("doc_id"), seed) <= F.col("last_draw")).cast("bigint"), F.lit(0))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size"))).withColumn(
        "times", F.when(F.col("size") > 0, F.col("copies") + more).otherwise(0))
