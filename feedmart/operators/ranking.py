"""Top-k leaderboards.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps its own
k best rows and only those k rows per task travel to the final merge, so the whole
table is never sorted. Ranks are numbered over the k survivors only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.measures import parse_height, parse_mass

# Which measure each leaderboard ranks and in which direction.
BOARDS = {
    "tallest": ("height", "desc"),
    "heaviest": ("mass", "desc"),
    "shortest": ("height", "asc"),
}

PARSERS = {"height": parse_height, "mass": parse_mass}


def _order(value: str, direction: str, tie: str) -> list[Column]:
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    primary = F.col(value).desc() if direction == "desc" else F.col(value).asc()
    return [primary, F.col(tie).asc()]


def top_k(rows: DataFrame, value: str, direction: str, k: int, tie: str = "source_id",
          rank_col: str = "rank") -> DataFrame:
    """The k rows with the greatest (``desc``) or least (``asc``) ``value``.

    Ties go to the smaller ``tie`` column; ranks run 1..k with no gaps or repeats.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _order(value, direction, tie)
    best = rows.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def measure_candidates(people: DataFrame, measure: str, keep: list[str]) -> DataFrame:
    """People with a known measure, parsed exactly (``value``); bad text fails the job."""
    if measure not in PARSERS:
        raise ValueError(f"measure must be one of {sorted(PARSERS)}, not {measure!r}")
    parsed = people.select(*keep, PARSERS[measure](F.col(measure)).alias("value"))
    return parsed.filter(F.col("value").isNotNull())
