"""Keeping the people table current while fetched pages arrive as a stream.

Each micro-batch adds its records (status-200 people pages of successful runs) to a
landing state table keyed by record key: the last record by (run, fetch time, page,
position) wins and the first run that fetched the key is kept. Both are
order-independent, so rows of a run arriving after rows of later runs change
nothing, and a replayed batch merges to the same state. Then only the keys the batch
touched are normalised again from the landing state and merged into the people
table, every landed key takes the start of the newest counted run as updated_at, and
the table is published as a new version. The result equals applying the ingest upsert
once per counted run in run order. Unreadable pages of counted runs contribute no
records; they are set aside in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.json import page_problem
from feedmart.functions.keys import integer_key
from feedmart.operators.surrogate import assign_ids, max_or_zero
from feedmart.session import ensure_checkpoint_dir
from feedmart.plans.ingest import dealt_out, fetched_records, land, normalize, value_columns
from feedmart.sources.warehouse import Warehouse
from feedmart.specs import FEED_PAGES, PEOPLE, TableSpec
from feedmart.streaming.common import file_stream, run_to_end

STATE = "landing_state"
UNREADABLE = "unreadable_pages"


def merge_landing_state(state: DataFrame | None, records: DataFrame) -> DataFrame:
    """Last record and first run per landing key, after adding ``records``."""
    return land(records, state, first_run=True)


def refresh_people(base: DataFrame, current: DataFrame, state: DataFrame, touched: DataFrame,
                   runs: DataFrame, spec: TableSpec) -> DataFrame:
    """People after a batch: touched keys recomputed, every landed key stamped anew.

    Only the landing rows of keys the batch touched are parsed again. Keys of the
    base table keep their id and created_at; keys added by the stream keep their id
    and take the start of their first counted run as created_at; new keys get ids
    above both tables' maximum, in order of first run. Every landed key carries the
    start of the newest counted run as updated_at.
    """
    cols = value_columns(spec)
    landed = state.filter(F.col("entity_type") == spec.name).withColumn(
        "source_id", integer_key(F.col("record_key"))).filter(F.col("source_id").isNotNull())
    part = landed.join(touched, "source_id", "left_semi")
    # written down, so that the records are parsed once and never sorted beside the rows they are joined with
    values = normalize(part.drop("source_id"), spec).checkpoint()
    firsts = part.groupBy("source_id").agg(F.min("first_run").alias("first_run"))
    started = runs.select(F.col("run_id").alias("first_run"),
                          F.col("started_at").cast("timestamp_ntz").alias("first_ts"))
    incoming = values.join(firsts, "source_id").join(started, "first_run", "left").checkpoint()
    base_keys, current_keys = base.select("source_id"), current.select("source_id")
    from_base = base.select("source_id", "id", "created_at", "updated_at").join(
        incoming, "source_id").select("id", "source_id", *cols, "created_at", "updated_at")
    from_stream = current.select("source_id", "id", "updated_at").join(incoming, "source_id").join(
        base_keys, "source_id", "left_anti").select(
        "id", "source_id", *cols, F.col("first_ts").alias("created_at"), "updated_at")
    floor = F.greatest(max_or_zero(base, "id"), max_or_zero(current, "id"))
    fresh = assign_ids(incoming.join(base_keys, "source_id", "left_anti").join(
        current_keys, "source_id", "left_anti"), ["first_run", "source_id"], floor).select(
        "id", "source_id", *cols, F.col("first_ts").alias("created_at"),
        F.col("first_ts").alias("updated_at"))
    merged = (current.join(touched, "source_id", "left_anti").select(*PEOPLE.columns)
              .unionByName(from_base).unionByName(from_stream).unionByName(fresh))
    last_run = state.filter(F.col("entity_type") == spec.name).select(F.max("run_id")).scalar()
    last_ts = runs.filter(F.col("run_id") == last_run).select(F.max("started_at")).scalar()
    flags = landed.select("source_id").distinct().withColumn("_landed", F.lit(True))
    stamped = merged.join(flags, "source_id", "left")
    return stamped.select(*[F.when(F.col("_landed").isNotNull(), last_ts.cast("timestamp_ntz")).otherwise(
        F.col("updated_at")).alias("updated_at") if c == "updated_at" else F.col(c) for c in PEOPLE.columns])


def stream_ingest_pages(spark: SparkSession, source: str, base: DataFrame, runs: DataFrame,
                        warehouse: Warehouse, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the current people table."""
    ok_runs = runs.filter(F.col("state") == "success").select("run_id")
    pages = file_stream(spark, FEED_PAGES, source, files_per_batch)
    ensure_checkpoint_dir(spark)
    base = base.select(*PEOPLE.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.filter((F.col("entity_type") == PEOPLE.name) & (F.col("status_code") == 200))
        records = fetched_records(dealt_out(counted), ok_runs, None, PEOPLE.name).checkpoint(eager=True)
        unreadable = counted.join(ok_runs, "run_id", "left_semi").select(
            "run_id", "page_url", "fetched_at", page_problem(F.col("body")).alias("problem")).filter("problem is not null")
        if warehouse.exists(UNREADABLE):
            unreadable = warehouse.read(UNREADABLE).unionByName(unreadable)
        warehouse.publish(UNREADABLE, unreadable.distinct(), tag=str(batch_id))
        landed = warehouse.read(STATE) if warehouse.exists(STATE) else None
        warehouse.publish(STATE, merge_landing_state(landed, records), tag=str(batch_id))
        touched = records.select(integer_key(F.col("record_key")).alias("source_id")).filter(
            F.col("source_id").isNotNull()).distinct().checkpoint()
        current = warehouse.read(PEOPLE.name, PEOPLE) if warehouse.exists(PEOPLE.name) else base
        people = refresh_people(base, current, warehouse.read(STATE), touched, runs, PEOPLE)
        warehouse.publish(PEOPLE.name, people, spec=PEOPLE, tag=str(batch_id))
        warehouse.drop_superseded()

    run_to_end(pages, handle, checkpoint, "append")
    if not warehouse.exists(PEOPLE.name):
        warehouse.publish(PEOPLE.name, base, spec=PEOPLE)
    return warehouse.read(PEOPLE.name, PEOPLE)
