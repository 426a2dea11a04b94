"""Percentage distribution of a text attribute among rows where it is known.

Counts come from one partial/final aggregation; the denominator is a scalar subquery
over the same aggregate, evaluated once and inlined as a literal, so no window pulls
all groups into one task and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.measures import UNKNOWN, known_text
from feedmart.functions.rounding import exact_share_2dp


def share_by_value(rows: DataFrame, column: str, sentinel: str = UNKNOWN,
                   out_name: str = "category") -> DataFrame:
    """Per known value: count and exact percentage share, half away from zero."""
    kept = rows.filter(known_text(F.col(column), sentinel)).select(F.col(column).alias(out_name))
    counts = kept.groupBy(out_name).agg(F.count(F.lit(1)).alias("total_count"))
    # bind the one-value subquery to a column once, so it is planned once
    with_total = counts.withColumn("_total", counts.select(F.sum("total_count")).scalar())
    return with_total.select(
        out_name,
        F.col("total_count").cast("bigint").alias("total_count"),
        exact_share_2dp(F.col("total_count"), F.col("_total")).alias("percentage"),
    )
