"""The previous row of the same key, without pulling a hot key into one task.

A ``lag`` window partitioned by key sends every row of a key to one task; one key
holding a third of the table would stall the job. Here the order column is cut into
fixed-width buckets and the window runs per (key, bucket), so a hot key spreads over
many tasks. The first row of each bucket then takes its predecessor from a small
summary (the last value of every (key, bucket), one row each), shifted by one bucket
with a window over the summary rows of a key. The summary is a partial/final
aggregation, so only one row per (key, bucket) and task crosses its shuffle; it is
small enough that adaptive execution usually broadcasts it into the join back. No
task receives more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def with_previous(rows: DataFrame, key: Sequence[str], order: str, value: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``prev_<value>`` and ``has_prev``: the value of the previous row of the key.

    ``order`` must be an integral column, unique within a key.
    """
    key = list(key)
    prev = f"prev_{value}"
    bucketed = rows.withColumn(
        "_bucket", F.call_function("div", F.col(order).cast("bigint"), F.lit(bucket_width).cast("bigint")))
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy(order)
    local = bucketed.withColumn("_lag", F.lag(F.col(value)).over(in_bucket)).withColumn(
        "_first", F.lag(F.col(order)).over(in_bucket).isNull())
    summary = bucketed.groupBy(*key, "_bucket").agg(
        F.max_by(F.col(value), F.col(order)).alias("_last"))
    by_key = Window.partitionBy(*key).orderBy("_bucket")
    carried = summary.select(*key, "_bucket",
                             F.lag("_last").over(by_key).alias("_carry"),
                             F.lag("_bucket").over(by_key).isNotNull().alias("_has_carry"))
    joined = local.join(carried, [*key, "_bucket"], "left")
    return joined.select(
        *rows.columns,
        F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")).alias(prev),
        F.when(F.col("_first"), F.col("_has_carry")).otherwise(F.lit(True)).alias("has_prev"),
    )


def drop_repeats(rows: DataFrame, key: Sequence[str], order: str, value: str,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Keep a row when it is its key's first or its value differs from the previous row's.

    Text values are compared by SHA-256, so the summary of last values stays small.
    """
    marked = with_previous(rows.withColumn("_digest", F.sha2(F.col(value), 256)), key, order, "_digest", bucket_width)
    keep = ~F.col("has_prev") | ~F.col("_digest").eqNullSafe(F.col("prev__digest"))
    return marked.filter(keep).select(*rows.columns)
