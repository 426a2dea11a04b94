"""Grouped profile: per category, row count and statistics of the known measures.

One ``groupBy().agg()``: Spark combines partial aggregates on every partition before
the shuffle, so a category holding most of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.measures import parse_height, parse_mass
from feedmart.functions.rounding import exact_mean_2dp, round_2dp


def grouped_profile(people: DataFrame, category: str, out_name: str = "category") -> DataFrame:
    """Count, exact means of height and mass, and the height range per category.

    Rows with a null category are left out before any measure is parsed. Means are
    exact and rounded half away from zero; a bad measure text fails the job.
    """
    rows = people.filter(F.col(category).isNotNull()).select(
        F.col(category).alias(out_name),
        parse_height(F.col("height")).alias("h"),
        parse_mass(F.col("mass")).alias("m"),
    )
    grouped = rows.groupBy(out_name).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum("h").alias("sum_h"), F.count("h").alias("n_h"),
        F.sum("m").alias("sum_m"), F.count("m").alias("n_m"),
        F.min("h").alias("min_h"), F.max("h").alias("max_h"),
    )
    return grouped.select(
        out_name,
        F.col("total_count").cast("bigint").alias("total_count"),
        exact_mean_2dp(F.col("sum_h"), F.col("n_h")).alias("avg_height"),
        exact_mean_2dp(F.col("sum_m"), F.col("n_m")).alias("avg_mass"),
        round_2dp(F.col("min_h")).alias("min_height"),
        round_2dp(F.col("max_h")).alias("max_height"),
    )
