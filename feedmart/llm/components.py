"""Connected components of a graph held in a table of links.

Two steps alternate until the links no longer change. The first points every larger
neighbour of a node at the node's smallest neighbour; the second does the same with
the smaller neighbours. Both keep the components as they are and leave at most as many
links as before. They end in stars: every node linked to the smallest of its component.
A node's smallest neighbour is a minimum that Spark combines before the shuffle, and it
comes back by a join whose hot keys adaptive execution can split, so no task ever holds
all neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every linked node the smallest node it can reach.

    ``links`` has two columns of node numbers (bigint). Direction, repeats, self-links
    and links with a null do not matter; nodes without a link to another are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    current = (links.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
               .distinct().checkpoint())
    state = _state(current)
    while True:
        current = _smaller(_larger(current)).checkpoint()
        now = _state(current)
        if now == state:
            roots = current.select("to", "to").distinct()
            return current.union(roots).toDF("node", "component")
        state = now


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links; equal when no link has changed."""
    mixed = F.xxhash64("node", "to")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _larger(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the smallest node around it."""
    both = links.union(links.select(F.col("to"), F.col("node"))).toDF("at", "other")
    least = both.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("to"))
    return both.where("other > at").join(least, "at").select(F.col("other").alias("node"), "to").distinct()


def _smaller(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of these."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return least.select("node", F.col("least").alias("to")).union(moved).distinct()
