"""Near-duplicate vectors by refining a graph of near neighbours.

Identical vectors are merged first. The graph begins with neighbours met by chance:
vectors are put in the order of their signs along random directions, several times
over, and compared within short windows of that order. Each vector keeps its nearest.
Then neighbours of neighbours are compared, round by round, while this still improves the
lists. Links are the pairs at or above the threshold.

A full list whose last entry is still a link is saturated: there may be more. Such
lists grow to the whole linked component, whose members are compared in blocks. Only the
number of links leaves a block, so a large group of near-copies never becomes a table of pairs.

An audit takes a sample of the vectors and counts their links among all vectors. If too
many are missing, more orders are drawn, until an audit is passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import key_changes, sorted_blocks, stored
from feedmart.llm.components import components

THRESHOLD = 0.98
NEIGHBOURS = 12
ORDERS = 12
WINDOW = 512
NEAR = 0.9  # pairs below this cosine cannot lead to a link within two steps
AUDITED = 1000
RECALL = 0.98
MOST_ORDERS = 96  # drawn at once, however many audits have missed links
_SIGNS = 62
_BLOCK = 1024


def usable(vector: Column) -> Column:
    """A vector that has a direction: not null, no null, NaN or infinite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, seed: int = 0) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id
    that links lead to, and that vector is ``kept``. A vector without label, or without a
    direction (null, zero, or with a null or non-finite part), links with nothing, and
    neither do vectors of different lengths. Ids are unique; rows without id are left out.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    able = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    group = F.xxhash64("label", F.size("embedding")).alias("label_group")
    copies = able.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(copies.select("node", "copies", group, "label", "embedding"), "vectors")
    plain = nodes.select("node", "copies", "label_group", _unit()(F.col("embedding")).alias("vector"))
    plain = stored(plain, "unit-vectors")

    graph, orders = None, ORDERS
    while True:
        graph = _refined(plain, graph, orders, threshold, seed)
        linked = stored(components(graph.where(F.col("cosine") >= threshold).select("node", "other")), "vector-components")
        counts = stored(_link_counts(plain, linked, threshold), "link-counts")
        recall = _recall(plain, counts, threshold, seed)
        if recall >= RECALL:
            break
        seed, orders = seed + 1, min(2 * orders, MOST_ORDERS)

    found = nodes.join(counts, "node", "left").join(linked, "node", "left").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c"))
    single = nodes.where("copies > 1").isEmpty()  # then every vector is its own node
    joined = (rows.join(nodes.join(counts, "node", "left").join(linked, "node", "left").select(
        F.col("node").alias("id"), F.coalesce("links", F.lit(0)).alias("n"), F.coalesce("component", "node").alias("c")),
        F.col("vec_id") == F.col("id"), "left") if single
        else rows.join(found, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left"))
    component = F.coalesce("c", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                         (component == F.col("vec_id")).alias("kept"))


def _unit():
    @F.arrow_udf("binary")
    def unit(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            x = v.values.to_numpy(zero_copy_only=False)
            x = x / np.abs(x).max()  # squares of huge or tiny numbers would not fit
            out.append((x / np.sqrt(x @ x)).tobytes())
        return pa.array(out, pa.binary())

    return unit


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of one length as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=float).reshape(len(column), -1)


def _refined(vectors: DataFrame, known: DataFrame | None, orders: int, threshold: float, seed: int) -> DataFrame:
    """(node, other, cosine): each vector's nearest neighbours, refined until little improves."""
    met = _met(vectors, orders, threshold, seed)
    graph = stored(_nearest(met if known is None else known.union(met), threshold), "neighbours")
    size = graph.count()
    while True:
        sides = graph.select(F.col("node").alias("via"), F.col("other").alias("end"))
        pairs = sides.join(sides.withColumnRenamed("end", "far"), "via").where("end < far").select("end", "far").distinct()
        listed = graph.select(F.least("node", "other").alias("end"), F.greatest("node", "other").alias("far")).distinct()
        fresh = pairs.join(listed, ["end", "far"], "left_anti")
        left, right = (vectors.select(F.col("node").alias(c), F.col("vector").alias(f"{c}_vector")) for c in ("end", "far"))
        compared = fresh.join(left, "end").join(right, "far").select("end", "far", _cosine()(F.col("end_vector"), F.col("far_vector")).alias("cosine"))
        near = stored(compared.where(F.col("cosine") >= NEAR), "new-neighbours")
        both = near.union(near.select("far", "end", "cosine")).toDF("node", "other", "cosine")
        better = stored(_nearest(graph.union(both), threshold), "neighbours")
        improved = better.join(graph, ["node", "other"], "left_anti").count()
        graph = better
        if improved <= 0.01 * size:
            return graph
        size = graph.count()


def _nearest(pairs: DataFrame, threshold: float) -> DataFrame:
    """The nearest neighbours of each node; a node never has more than a few lists' worth here.

    Links of a saturated list may lead on beyond it. It therefore also keeps the link
    with the smallest number and the farthest one, which tie close groups together.
    """
    own, link = Window.partitionBy("node"), F.col("cosine") >= threshold
    once = pairs.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    placed = once.select("*", F.row_number().over(own.orderBy(F.desc("cosine"), "other")).alias("place"),
                         F.min(F.when(link, F.col("other"))).over(own).alias("smallest"),
                         F.min(F.when(link, F.struct("cosine", "other"))).over(own)["other"].alias("farthest"))
    return placed.where((F.col("place") <= NEIGHBOURS) | F.col("other").isin(F.col("smallest"), F.col("farthest"))).select(
        "node", "other", "cosine")


def _cosine():
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([float(np.frombuffer(a.as_py()) @ np.frombuffer(b.as_py())) for a, b in zip(left, right)], pa.float64())

    return cosine


def _met(vectors: DataFrame, orders: int, threshold: float, seed: int) -> DataFrame:
    """Near pairs within windows of vectors in the order of their signs along random directions."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(_SIGNS, dtype=np.int64)[::-1]
        for batch in batches:
            length = pc.binary_length(batch.column("vector")).to_numpy()
            for size in np.unique(length):
                same = batch.filter(pa.array(length == size))
                if size not in directions:
                    directions[size] = np.random.default_rng([seed, size]).normal(size=(size // 8, orders * _SIGNS))
                signs = (_matrix(same.column("vector")) @ directions[size] > 0).reshape(len(same), orders, _SIGNS)
                for order in range(orders):
                    yield pa.RecordBatch.from_arrays(
                        [same.column("label_group"), pa.array(np.full(len(same), order, np.int32)), pa.array(signs[:, order] @ weights),
                         same.column("node"), same.column("vector")], ["label_group", "turn", "signs", "node", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if before is not None:
                table = pa.concat_tables([before, table])
            starts = [*np.flatnonzero(key_changes(table, ["label_group", "turn"])), table.num_rows]
            for begin, end in zip(starts, starts[1:]):
                for at in range(begin, max(end - WINDOW // 2, begin + 1), WINDOW // 2):
                    yield _window(table.slice(at, min(WINDOW, end - at)), threshold)
            before = table.slice(max(starts[-2], table.num_rows - WINDOW // 2))

    order = ["label_group", "turn", "signs", "node"]
    return (vectors.select("label_group", "node", "vector")
            .mapInArrow(spread, "label_group bigint, turn int, signs bigint, node bigint, vector binary")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, "node bigint, other bigint, cosine double"))


def _window(table: pa.Table, threshold: float) -> pa.RecordBatch:
    """The nearest neighbours of each vector within one window, its link of smallest number and its farthest."""
    node, vectors = table.column("node").to_numpy(), _matrix(table.column("vector"))
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -1)
    keep = cosine >= NEAR
    if len(node) > NEIGHBOURS:
        keep &= cosine >= np.partition(cosine, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
        link, rows = cosine >= threshold, np.arange(len(node))
        some = link.any(axis=1)
        keep[rows[some], np.where(link, node, np.iinfo(np.int64).max).argmin(axis=1)[some]] = True
        keep[rows[some], np.where(link, cosine, 2).argmin(axis=1)[some]] = True
    row, other = np.nonzero(keep)
    return pa.RecordBatch.from_arrays([pa.array(node[row]), pa.array(node[other]), pa.array(cosine[row, other])], ["node", "other", "cosine"])


def _link_counts(vectors: DataFrame, linked: DataFrame, threshold: float) -> DataFrame:
    """(node, links): how many vectors of its component each node links with, copies included."""
    sizes = linked.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("parts"))
    member = linked.join(sizes, "component").join(vectors, "node").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    meeting = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
        (F.col("own") == F.col("other")).alias("alone"), "own", "node", "copies", "vector")
    # part i meets itself in one group and part j in another, where only pairs across count
    rows = meeting.groupBy("meeting", "node", "own", "copies", "vector").agg(F.max("alone").alias("alone"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_blocks(batches, ["meeting"], _BLOCK):
            meeting, own, node, copies = (table.column(c).to_numpy() for c in ("meeting", "own", "node", "copies"))
            alone = table.column("alone").to_numpy()
            lengths = pc.binary_length(table.column("vector")).to_numpy()
            links = np.zeros(len(node), dtype=np.int64)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                vectors = _matrix(table.column("vector").take(pa.array(at)))
                for begin in range(0, len(at), _BLOCK):
                    some = at[begin:begin + _BLOCK]
                    near = vectors[begin:begin + _BLOCK] @ vectors.T >= threshold
                    near &= (meeting[some, None] == meeting[at]) & (alone[some, None] | (own[some, None] != own[at])) & (some[:, None] != at)
                    links[some] = near @ copies[at]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], ["node", "links"])

    return (rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(count, "node bigint, links bigint")
            .groupBy("node").agg(F.sum("links").alias("links")))


def _recall(vectors: DataFrame, counts: DataFrame, threshold: float, seed: int) -> float:
    """The mean share of their links that a sample's vectors have, by comparing it with all vectors."""
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "node")).limit(AUDITED).select("node", "label_group", "vector").toPandas()
    if sample.empty:
        return 1.0
    held = vectors.sparkSession.sparkContext.broadcast(sample)  # at most AUDITED vectors

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = held.value
        total = np.zeros(len(asked), dtype=np.int64)
        groups = {g: (rows.index.to_numpy(), np.frombuffer(b"".join(rows["vector"])).reshape(len(rows), -1))
                  for g, rows in asked.groupby("label_group")}
        for batch in batches:
            own = batch.column("label_group").to_numpy()
            for group in np.unique(own):
                if group in groups:
                    at, queries = groups[group]
                    some = batch.filter(pa.array(own == group))
                    near = queries @ _matrix(some.column("vector")).T >= threshold
                    near &= asked["node"].to_numpy()[at, None] != some.column("node").to_numpy()
                    total[at] += near @ some.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(asked["node"].to_numpy()), pa.array(total)], ["node", "truth"])

    truth = vectors.mapInArrow(find, "node bigint, truth bigint").groupBy("node").agg(F.sum("truth").alias("truth")).where("truth > 0")
    share = truth.join(counts, "node", "left").agg(F.avg(F.coalesce("links", F.lit(0)) / F.col("truth"))).first()[0]
    return 1.0 if share is None else share
