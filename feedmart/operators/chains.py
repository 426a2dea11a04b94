"""Walking linked chains (``next`` links) with pointer doubling.

Following links one hop per join needs as many joins as the longest chain, and chains
grow with the data. Here every node first learns its 2^k-th successor for k = 0, 1,
2, ... (one self-join per level, each level checkpointed to cut lineage), which takes
about log2(longest chain) levels. A walk from a start node is then measured by
binary lifting (greedy descent over the levels), and its nodes are listed by
expanding offsets level by level: every offset 0..D is the sum of distinct powers of
two, so each is produced exactly once. All steps are equi-joins on (group, node);
no group is gathered into one task and nothing reaches the driver but the number of
levels.

A walk ends at a node without successor. If links loop, the walk stops before the
first page it would visit a second time, and is reported incomplete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir


@dataclass
class JumpTables:
    group: list[str]
    levels: list[DataFrame]  # levels[k]: (group..., node, to) for nodes with a 2^k-th successor

    @property
    def top(self) -> int:
        return len(self.levels) - 1


def jump_tables(edges: DataFrame, group: Sequence[str], max_hops: int) -> JumpTables:
    """Doubling tables from ``edges`` = (group..., node, to), one row per node with a successor.

    ``max_hops`` bounds the longest possible walk (the size of the largest group); no
    level beyond it is built, which also ends the doubling when links loop.
    """
    group = list(group)
    ensure_checkpoint_dir(edges.sparkSession)
    level = edges.select(*group, "node", "to").checkpoint(eager=True)
    levels = [level]
    while (1 << len(levels)) <= max(int(max_hops), 1):
        a, b = level.alias("a"), level.alias("b")
        cond = [F.col(f"a.{g}") == F.col(f"b.{g}") for g in group] + [F.col("a.to") == F.col("b.node")]
        nxt = a.join(b, cond).select(*[F.col(f"a.{g}") for g in group], F.col("a.node"),
                                     F.col("b.to")).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    return JumpTables(group, levels)


def _step(cur: DataFrame, table: DataFrame, group: list[str], at: str) -> DataFrame:
    """Left-join the position column ``at`` of ``cur`` to a level's successor ``_to``."""
    t = table.select(*group, F.col("node").alias(at), F.col("to").alias("_to"))
    return cur.join(t, [*group, at], "left")


def walk_lengths(starts: DataFrame, jumps: JumpTables) -> DataFrame:
    """Per start (group..., start): hops ``D`` to the last reachable node, and that ``last`` node."""
    group = jumps.group
    cur = starts.select(*group, "start", F.col("start").alias("last"), F.lit(0).cast("bigint").alias("D"))
    for k in range(jumps.top, -1, -1):
        stepped = _step(cur, jumps.levels[k], group, "last")
        cur = stepped.select(*group, "start",
                             F.coalesce(F.col("_to"), F.col("last")).alias("last"),
                             (F.col("D") + F.when(F.col("_to").isNotNull(), F.lit(1 << k)).otherwise(0)).alias("D"))
    # a walk that never runs out of successors has entered a loop
    looped = _step(cur, jumps.levels[0], group, "last").select(
        *group, "start", "last", "D", F.col("_to").isNotNull().alias("looped"))
    return looped


def walk_nodes(starts: DataFrame, jumps: JumpTables) -> DataFrame:
    """Every node reached from each start: (group..., start, hop, node, looped, last).

    ``hop`` counts from 1 at the start node. Looping walks stop before the first
    repeated node.
    """
    group = jumps.group
    lengths = walk_lengths(starts, jumps).checkpoint(eager=True)
    looping = not lengths.filter(F.col("looped")).isEmpty()
    pos = lengths.select(*group, "start", "D", "looped", "last", F.col("start").alias("node"),
                         F.lit(0).cast("bigint").alias("off"))
    for k in range(jumps.top, -1, -1):
        stepped = _step(pos, jumps.levels[k], group, "node")
        moved = stepped.filter(F.col("_to").isNotNull() & (F.col("off") + F.lit(1 << k) <= F.col("D"))).select(
            *group, "start", "D", "looped", "last", F.col("_to").alias("node"),
            (F.col("off") + F.lit(1 << k)).alias("off"))
        pos = pos.unionByName(moved)
        if k % 4 == 0:
            pos = pos.checkpoint(eager=True)
    if not looping:
        return pos.select(*group, "start", (F.col("off") + 1).cast("int").alias("hop"), "node",
                          "looped", "last")
    first_seen = pos.groupBy(*group, "start", "node").agg(F.min("off").alias("_first"))
    repeats = pos.join(first_seen, [*group, "start", "node"]).filter(F.col("off") > F.col("_first"))
    cut = repeats.groupBy(*group, "start").agg(F.min("off").alias("_cut"))
    kept = pos.join(cut, [*group, "start"], "left").filter(
        F.col("_cut").isNull() | (F.col("off") < F.col("_cut")))
    return kept.select(*group, "start", (F.col("off") + 1).cast("int").alias("hop"), "node",
                       "looped", "last")
