"""Table contracts a relational warehouse would enforce, as whole-table Spark checks.

Parquet tables keep no primary keys, NOT NULL or VARCHAR limits, so each rule is
checked explicitly. Checks return their violations as DataFrames; ``guard`` turns a
rule into a column expression that fails the job from inside the same pass that
writes the data, so a load with any violation publishes nothing and costs no
extra scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(rows: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, violations)``: null count per required column."""
    agg = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot([], list(columns), "column_name", "violations")
    return stacked.select(F.lit(table).alias("table_name"), "column_name",
                          F.col("violations").cast("bigint").alias("violations"))


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count ``n``."""
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1)


def length_violations(rows: DataFrame, limits: Mapping[str, int], by: Sequence[str]) -> DataFrame:
    """Per group of ``by`` and column: rows over the limit and the longest such value.

    Lengths count characters (code points). The aggregation runs on the rows once,
    with two aggregates per column, and only the small grouped result is unpivoted.
    """
    aggs = []
    for c, limit in limits.items():
        over = F.length(F.col(c)) > F.lit(limit)
        aggs.append(F.count_if(over).alias(f"n__{c}"))
        aggs.append(F.max(F.when(over, F.length(F.col(c)))).alias(f"l__{c}"))
    grouped = rows.groupBy(*by).agg(*aggs)
    per_column = [F.struct(F.lit(c).alias("column_name"), F.lit(limit).alias("max_length"),
                           F.col(f"n__{c}").alias("violations"), F.col(f"l__{c}").alias("longest"))
                  for c, limit in limits.items()]
    exploded = grouped.select(*by, F.explode(F.array(*per_column)).alias("v"))
    return exploded.select(*by, "v.column_name", F.col("v.max_length").cast("int").alias("max_length"),
                           F.col("v.violations").cast("bigint").alias("violations"),
                           F.col("v.longest").cast("int").alias("longest")
                           ).filter(F.col("violations") > 0)


def row_rules(required: Sequence[str], limits: Mapping[str, int]) -> Column:
    """Array of rule names a row violates: ``<col>_null`` and ``<col>_length``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in required]
    checks += [F.when(F.length(F.col(c)) > F.lit(limit), F.lit(f"{c}_length"))
               for c, limit in limits.items()]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def violating_rows(rows: DataFrame, keep: Sequence[str], required: Sequence[str],
                   limits: Mapping[str, int]) -> DataFrame:
    """One row per (row, rule) violated, with the ``keep`` columns of the row."""
    tagged = rows.select(*keep, row_rules(required, limits).alias("rules"))
    return tagged.filter(F.size("rules") > 0).select(*keep, F.explode("rules").alias("rule"))


def guard(value: Column, bad: Column, message: str) -> Column:
    """``value``, or a job failure when ``bad`` holds for the row."""
    return F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message))).otherwise(value)


def any_violation(required: Sequence[str], limits: Mapping[str, int]) -> Column:
    """True when the row breaks any of the rules of ``row_rules``."""
    return F.size(row_rules(required, limits)) > 0
