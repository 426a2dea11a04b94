"""Dense, deterministic positions and surrogate ids without a single-task window.

A global ``row_number()`` window moves every row into one task. Instead the rows are
range-partitioned and sorted by the order columns: partition ``p`` then holds a
contiguous slice of the global order, ``monotonically_increasing_id`` numbers rows
inside each partition, and a prefix sum over the per-partition counts (one row per
partition, so its size is bounded by the partition count and it is safe to
broadcast) turns local numbers into global positions. The result is the same
whatever the input partitioning, because it is the rank in the total order. The
numbered rows are checkpointed to the shared checkpoint folder so both uses of them
see the same partitions, and so lost executors do not force a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_positions(rows: DataFrame, order: Sequence[str], out: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the order of ``order``.

    ``order`` must be unique per row for positions to be deterministic.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    numbered = numbered.withColumn("_part", part).withColumn("_local", local)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = numbered.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.col("_off") + F.col("_local") + F.lit(1)).drop(
        "_mid", "_part", "_local", "_off")


def max_or_zero(rows: DataFrame, column: str) -> Column:
    """The greatest value of a column as a one-value subquery (0 for an empty table)."""
    return F.coalesce(rows.select(F.max(column)).scalar(), F.lit(0).cast("bigint"))


def assign_ids(new_rows: DataFrame, order: Sequence[str], floor: Column, out: str = "id") -> DataFrame:
    """Give each row a unique id above ``floor``: ``floor + position in order``."""
    ranked = dense_positions(new_rows, order, "_pos")
    return ranked.withColumn(out, (floor + F.col("_pos")).cast("bigint")).drop("_pos")
