"""Keeping the last version of every key.

``last_per_key`` is one aggregation with ``max_by``: each task first reduces its own
rows to one per key, so a key holding a third of the table shuffles one row per task
rather than a third of the table into one task (unlike a ``row_number`` window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                 count_as: str | None = None, extra: Sequence[Column] = (),
                 payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (compared left to right).

    ``order`` must be unique within a key for the result to be deterministic. The
    kept columns are ``payload`` (default: all non-key columns). With ``count_as``
    the number of rows of the key is added under that name; ``extra`` aggregates
    (aliased) are computed in the same pass and added too.
    """
    key, order = list(key), list(order)
    payload = list(payload) if payload is not None else [c for c in rows.columns if c not in key]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias("_last"), *extra]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = rows.groupBy(*key).agg(*aggs)
    names = [c for c in grouped.columns if c not in (*key, "_last")]
    return grouped.select(*key, *[F.col("_last")[c].alias(c) for c in payload], *names)
