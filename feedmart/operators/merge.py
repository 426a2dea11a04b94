"""Upsert by natural key: insert new keys, overwrite matches, keep everything else.

The target is never shuffled for a merge: it is split by its key against the batch's
keys (an anti join for the rows that stay as they are, a semi join for the few that
match), and adaptive execution broadcasts the batch keys when the batch is small, so
a daily batch against a huge table costs two filtered scans of the table. Only the
matched rows meet the batch in a join. Incoming values always win, so an incoming
null overwrites a stored value, and ``updated_at`` moves even when nothing changed.
Matched rows keep ``id`` and ``created_at``; new keys get ``created_at = run_ts`` and
ids above the old maximum. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.surrogate import assign_ids, max_or_zero
from feedmart.session import ensure_checkpoint_dir


def match_keys(target: DataFrame, batch: DataFrame, key: str = "source_id") -> DataFrame:
    """``(key, action, batch_rows)``: insert, update or retain for every key of either side."""
    t = target.groupBy(key).agg(F.lit(True).alias("_in_t"))
    b = batch.groupBy(key).agg(F.count(F.lit(1)).alias("batch_rows"))
    joined = t.join(b, key, "full_outer")
    action = (F.when(F.col("_in_t").isNotNull() & F.col("batch_rows").isNotNull(), F.lit("update"))
               .when(F.col("batch_rows").isNotNull(), F.lit("insert"))
               .otherwise(F.lit("retain")))
    return joined.select(key, action.alias("action"),
                         F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint").alias("batch_rows"))


def upsert(target: DataFrame, batch: DataFrame, columns: Sequence[str], run_ts: Column | None,
           key: str = "source_id", with_action: bool = False, stamp: str | None = None,
           id_order: Sequence[str] | None = None, materialize: bool = False,
           id_floor: Column | None = None) -> DataFrame:
    """Merge ``batch`` (unique ``key``) into ``target``; see the module notes.

    ``columns`` are the value columns taken from the batch. The result has the
    target's columns: ``id``, ``key``, ``columns``, ``created_at``, ``updated_at``, and
    with ``with_action`` also ``action`` (insert, update or retain). With ``stamp``
    the batch column of that name gives each row's own write time instead of
    ``run_ts``. New keys get ids in the order of ``id_order`` (batch columns,
    default the key), above ``id_floor`` (default the target's greatest id).
    ``materialize`` checkpoints the batch once first; use it for batches that are
    expensive to compute, since the batch feeds three branches.
    """
    cols = list(columns)
    order = list(id_order or [key])
    extra = [c for c in order if c != key]
    stamp_col = (F.col(stamp) if stamp else F.lit(None)).cast("timestamp_ntz")
    incoming = batch.select(key, *cols, *[F.col(c).alias(f"_o_{c}") for c in extra],
                            stamp_col.alias("_stamp"))
    if materialize:
        ensure_checkpoint_dir(batch.sparkSession)
        incoming = incoming.checkpoint(eager=True)
    ts = F.col("_stamp") if stamp else run_ts
    base = target.select("id", key, *cols, "created_at", "updated_at")
    keys = incoming.select(key)
    kept = base.join(keys, key, "left_anti").withColumn("action", F.lit("retain"))
    matched = base.join(keys, key, "left_semi").select(key, "id", "created_at")
    joined = incoming.join(matched, key, "left")
    hit = F.col("id").isNotNull()
    merged = joined.select(
        "id", key, *cols,
        F.when(hit, F.col("created_at")).otherwise(ts).alias("created_at"),
        ts.alias("updated_at"),
        F.when(hit, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        *[F.col(f"_o_{c}") for c in extra])
    out_cols = ["id", key, *cols, "created_at", "updated_at"] + (["action"] if with_action else [])
    updated = merged.filter(F.col("action") == "update").select(*out_cols)
    fresh = assign_ids(merged.filter(F.col("action") == "insert").drop("id"),
                       [f"_o_{c}" if c != key else key for c in order],
                       id_floor if id_floor is not None else max_or_zero(target, "id"))
    return kept.select(*out_cols).unionByName(updated).unionByName(fresh.select(*out_cols))
