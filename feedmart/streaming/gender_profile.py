"""Keeping the gender mart current while incoming batches stream in.

A run loads when none of its rows breaks the people contract; runs with violations
are skipped whole and listed in a rejected-runs table. Merging the loadable runs in
ascending run order, the last seq of a key winning, equals taking per key the row
with the greatest (run_id, seq) among loadable runs. The stream keeps three state
tables, each merged per micro-batch with work proportional to the batch:

* ``run_flags``  - per run, whether any of its rows breaks the contract (merged with
  OR, so a replayed batch changes nothing);
* ``key_rows``   - per (source_id, run_id), the row with the greatest seq (only the
  pairs a batch touches are re-decided);
* ``people``     - the merged table; only keys in the batch, and keys of runs that the
  batch just turned invalid, are recomputed, the rest pass through an anti join.

The mart is then re-aggregated from the merged table (one narrow aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.contracts import any_violation
from feedmart.operators.dedupe import last_per_key
from feedmart.operators.merge import upsert
from feedmart.operators.profile import grouped_profile
from feedmart.operators.surrogate import max_or_zero
from feedmart.plans.batch import BATCH_REQUIRED, UPSERT_COLUMNS
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.warehouse import Warehouse
from feedmart.specs import PEOPLE, PEOPLE_BATCH, PEOPLE_LENGTHS
from feedmart.streaming.common import file_stream, run_to_end

RUN_FLAGS = "run_flags"
KEY_ROWS = "key_rows"
REJECTED = "rejected_runs"
MART = "gender_profile"
PAIR = ["source_id", "run_id"]


def gender_profile_rows(people: DataFrame) -> DataFrame:
    """The gender mart's rows (without refresh time) over a people table."""
    return grouped_profile(people, "gender", "gender")


def merge_flags(old: DataFrame | None, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run flags after the batch, and the runs the batch turned from loadable to rejected."""
    new = rows.groupBy("run_id").agg(
        F.max(any_violation(BATCH_REQUIRED, PEOPLE_LENGTHS).cast("int")).alias("bad"))
    if old is None:
        return new, new.limit(0).select("run_id")
    merged = old.unionByName(new).groupBy("run_id").agg(F.max("bad").alias("bad"))
    flipped = new.filter(F.col("bad") == 1).join(old.filter(F.col("bad") == 0).select("run_id"),
                                                 "run_id", "left_semi").select("run_id")
    return merged, flipped


def merge_key_rows(old: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Per (source_id, run_id) the row with the greatest seq, after the batch."""
    cols = [*PAIR, "seq", *UPSERT_COLUMNS]
    fresh = last_per_key(rows.select(*cols), PAIR, ["seq"])
    if old is None:
        return fresh
    touched = fresh.select(*PAIR)
    kept = old.join(touched, PAIR, "left_anti")
    redo = last_per_key(old.join(touched, PAIR, "left_semi").unionByName(fresh.select(*old.columns)),
                        PAIR, ["seq"])
    return kept.unionByName(redo.select(*old.columns))


def merge_people(base: DataFrame, current: DataFrame, key_rows: DataFrame, flags: DataFrame,
                 affected: DataFrame, runs: DataFrame) -> DataFrame:
    """The merged table with the affected keys recomputed from the loadable runs."""
    good = flags.filter(F.col("bad") == 0).select("run_id")
    candidates = key_rows.join(affected, "source_id", "left_semi").join(good, "run_id", "left_semi")
    # written down, so that the steps below don't each sort the candidates again beside their own rows
    best = last_per_key(candidates, ["source_id"], ["run_id", "seq"]).join(
        runs.select("run_id", "started_at"), "run_id", "left").checkpoint()
    base_rows = base.join(affected, "source_id", "left_semi")
    # keys added by earlier batches keep their id while some loadable row still backs them
    added = (current.join(affected, "source_id", "left_semi")
             .join(base.select("source_id"), "source_id", "left_anti")
             .join(best.select("source_id"), "source_id", "left_semi"))
    floor = F.greatest(max_or_zero(base, "id"), max_or_zero(current, "id"))
    recomputed = upsert(base_rows.unionByName(added), best, UPSERT_COLUMNS, None, stamp="started_at",
                        id_floor=floor)
    return current.join(affected, "source_id", "left_anti").unionByName(recomputed.select(*current.columns))


def stream_gender_profile(spark: SparkSession, source: str, base: DataFrame, runs: DataFrame,
                          warehouse: Warehouse, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the current gender mart."""
    ensure_checkpoint_dir(spark)
    batches = file_stream(spark, PEOPLE_BATCH, source, files_per_batch)
    base_people = base.select(*PEOPLE.columns)

    def state(name: str, spec=None) -> DataFrame | None:
        return warehouse.read(name, spec) if warehouse.exists(name) else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["run_id", "seq"])
        flags, flipped = merge_flags(state(RUN_FLAGS), rows)
        flags, flipped = flags.checkpoint(), flipped.select("run_id").checkpoint()
        warehouse.publish(KEY_ROWS, merge_key_rows(state(KEY_ROWS), rows), tag=str(batch_id))
        key_rows = warehouse.read(KEY_ROWS)
        dropped = key_rows.join(flipped, "run_id", "left_semi")
        affected = rows.select("source_id").unionByName(dropped.select("source_id")).distinct().checkpoint()
        current = state(PEOPLE.name, PEOPLE)
        merged = merge_people(base_people, current if current is not None else base_people,
                              key_rows, flags, affected, runs)
        warehouse.publish(PEOPLE.name, merged, spec=PEOPLE, tag=str(batch_id))
        warehouse.publish(REJECTED, flags.filter(F.col("bad") == 1).select("run_id"), tag=str(batch_id))
        warehouse.publish(MART, gender_profile_rows(warehouse.read(PEOPLE.name, PEOPLE)), tag=str(batch_id))
        # last, so a batch that is replayed after a crash still sees which runs it turned invalid
        warehouse.publish(RUN_FLAGS, flags, tag=str(batch_id))
        warehouse.drop_superseded()

    run_to_end(batches, handle, checkpoint, "append")
    if not warehouse.exists(MART):
        warehouse.publish(MART, gender_profile_rows(base_people))
    return warehouse.read(MART)
