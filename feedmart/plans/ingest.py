"""Ingest: fetched pages -> landing area -> normalised rows -> entity table.

The landing area holds one JSON document per (entity_type, record_key); a later
fetch of a key replaces the earlier one (last write wins by run, fetch time, page
and position). Each ingest run adds its records to the landing, checks them, turns
every landed record of the entity into a typed row and upserts those rows into the
entity table by natural key.

Failure rules: a page of the run being ingested that is malformed or has no
``results`` array, a record without ``url`` or ``name``, a key that is not an
integer, or text over a column limit fails the run. The checks are guard
expressions inside the landing write itself, so a failing run publishes neither a
landing version nor a table version, and no extra pass over the data is made.
Records gone from the API stay landed and are reloaded on every run.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.functions.json import parse_page
from feedmart.functions.keys import integer_key, object_key, url_key
from feedmart.operators.dedupe import last_per_key
from feedmart.operators.merge import upsert
from feedmart.operators.surrogate import assign_ids, dense_positions, max_or_zero
from feedmart.plans.feeds import PAGE_COLUMNS, record_url, run_counts
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.pages import logged_pages
from feedmart.sources.warehouse import Warehouse
from feedmart.specs import FEED_PAGES, LANDING, PEOPLE, PLANETS, TableSpec

LANDING_ORDER = ["run_id", "fetched_at", "page_no", "pos"]
LANDING_COLUMNS = LANDING.columns


def counted_runs(runs: DataFrame, run_id: int) -> DataFrame:
    """The run being ingested and every earlier run that succeeded."""
    keep = ((F.col("state") == "success") & (F.col("run_id") < run_id)) | (F.col("run_id") == run_id)
    return runs.filter(keep).select("run_id")


def run_list(runs: DataFrame) -> list[int]:
    """The ids in a selection of the run log, which has one small row per run."""
    return sorted(r[0] for r in runs.select("run_id").distinct().collect())


def dealt_out(pages: DataFrame) -> DataFrame:
    """The pages in as many partitions as a shuffle has, evenly and without regard to their files.

    Stored pages are many times larger once they are read, and so are their records when a
    task sorts them by key. Jobs that read many runs at once keep tasks small this way.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(partitions, "page_url", "fetched_at")


def fetched_records(pages: DataFrame, run_ids: DataFrame | list[int], strict_run: int | None,
                    entity: str | None = None) -> DataFrame:
    """Records of status-200 pages of the given runs, with their landing key.

    Pages and records of run ``strict_run`` must be readable and keyed, or the job
    fails; unreadable pages and url-less records of other runs are skipped. With a list of
    runs, the scan skips what other runs fetched.
    """
    sel = pages.filter(F.col("status_code") == 200)
    if entity is not None:
        sel = sel.filter(F.col("entity_type") == entity)
    sel = sel.filter(F.col("run_id").isin(run_ids)) if isinstance(run_ids, list) else sel.join(run_ids, "run_id", "left_semi")
    parsed = sel.select(*PAGE_COLUMNS, parse_page(F.col("body")).alias("page"))
    results = F.col("page.results")
    is_strict = F.lit(False) if strict_run is None else (F.col("run_id") == strict_run)
    results = F.when(results.isNull() & is_strict, F.raise_error(F.concat(
        F.lit("page is malformed or has no results array: "), F.col("page_url")))).otherwise(results)
    recs = parsed.filter(results.isNotNull()).select(
        *PAGE_COLUMNS, F.posexplode(results).alias("pos", "record_json"))
    url = record_url(F.col("record_json"))
    url = F.when(url.isNull() & is_strict, F.raise_error(F.concat(
        F.lit("record without url on page "), F.col("page_url")))).otherwise(url)
    keyed = recs.withColumn("record_key", url_key(url)).filter(F.col("record_key").isNotNull())
    return keyed.select("entity_type", "record_key", F.col("record_json").alias("raw_json"),
                        "seed_url", "page_url", *LANDING_ORDER)


def land(records: DataFrame, landed: DataFrame | None = None, first_run: bool = False, order: list[str] = LANDING_ORDER) -> DataFrame:
    """Landing contents after adding ``records`` to what was ``landed`` (last write wins, by ``order``).

    Only keys the new records touch are re-decided; the rest of the landing passes
    through an anti join on the touched keys, without being shuffled. With
    ``first_run`` the earliest run that fetched each key is added, from the same
    aggregation (``landed`` must then carry ``first_run`` too).
    """
    key = ["entity_type", "record_key"]
    cols = [*key, "raw_json", *LANDING_ORDER]
    firsts = ["first_run"] if first_run else []
    rows = records.select(*dict.fromkeys([*cols, *order]), *([F.col("run_id").alias("first_run")] if first_run else []))
    untouched = None
    if landed is not None:
        old = landed.select(*cols, *firsts)
        touched = rows.select(*key).distinct()
        untouched = old.join(touched, key, "left_anti")
        rows = old.join(touched, key, "left_semi").unionByName(rows)
    extra = [F.min("first_run").alias("first_run")] if first_run else []
    latest = last_per_key(rows, key, order, extra=extra,
                          payload=["raw_json", *LANDING_ORDER]).select(*cols, *firsts)
    if untouched is not None:
        latest = untouched.unionByName(latest)
    return latest.select(*key, object_key(F.col("entity_type"), F.col("record_key")).alias("object_key"),
                         "raw_json", *LANDING_ORDER, *firsts)


# -- normalisation ------------------------------------------------------------------

def record_schema(spec: TableSpec) -> str:
    """Schema of the record fields an entity loads, all read as text."""
    fields = [*spec.attributes, *spec.links.values(), "url"]
    return "struct<" + ", ".join(f"{f} string" for f in fields) + ">"


def _problems(spec: TableSpec, r: Column, key: Column, links: bool = True) -> Column:
    """Reasons a landed record cannot load, joined by '; ' (null when it can); bad ``links`` are one unless told."""
    reasons = [
        F.when(r["name"].isNull(), F.lit("name missing")),
        F.when(integer_key(key).isNull(), F.lit("key is not an integer")),
        *[F.when(F.length(r[c]) > F.lit(n), F.lit(f"{c} longer than {n}"))
          for c, n in spec.lengths.items()],
        *[F.when(r[link].isNotNull() & (r[link] != F.lit("")) & integer_key(url_key(r[link])).isNull(),
                 F.lit(f"{link} key is not an integer")) for link in (spec.links.values() if links else ())],
    ]
    found = F.filter(F.array(*reasons), lambda x: x.isNotNull())
    return F.when(F.size(found) > 0, F.array_join(found, "; "))


def checked_landing(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Landing rows with a guard: any unloadable record of ``spec``'s entity fails the job."""
    r = F.from_json(F.col("raw_json"), record_schema(spec))
    problem = F.when(F.col("entity_type") == spec.name, _problems(spec, r, F.col("record_key")))
    message = F.concat(F.lit(f"{spec.name} record "), F.col("record_key"), F.lit(": "), problem)
    guarded = F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.col("raw_json"))
    return landing.withColumn("raw_json", guarded)


def normalize(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of ``spec`` from landed records; two keys of one id: greater key text wins."""
    rows = landing.filter(F.col("entity_type") == spec.name).select(
        "record_key", F.from_json(F.col("raw_json"), record_schema(spec)).alias("r"), "run_id")
    typed = rows.select(
        "record_key", "run_id", integer_key(F.col("record_key")).alias("source_id"),
        *[F.col(f"r.{a}").alias(a) for a in spec.attributes],
        *[F.when(F.col(f"r.{src}").isNotNull() & (F.col(f"r.{src}") != F.lit("")),
                 integer_key(url_key(F.col(f"r.{src}")))).alias(dst)
          for dst, src in spec.links.items()])
    typed = typed.filter(F.col("source_id").isNotNull())
    return last_per_key(typed.drop("run_id"), ["source_id"], ["record_key"]).drop("record_key")


def value_columns(spec: TableSpec) -> list[str]:
    """The columns an upsert takes from the incoming rows of an entity."""
    return [*spec.attributes, *spec.links.keys()]


# -- one ingest run -------------------------------------------------------------------

@dataclass
class IngestReport:
    """What a run handled.

    ``counts`` has the records fetched and landed by the run (repeats included), the landed
    records of the entity that were transformed and loaded (those of earlier runs
    included), and the rows inserted and updated.
    """

    run_id: int
    landing_version: int | None
    table_version: int | None
    counts: dict

    def tag(self) -> str:
        return json.dumps({"run_id": self.run_id, "counts": self.counts}, sort_keys=True)


def run_tag(warehouse: Warehouse, table: str) -> int | None:
    """The run that wrote the current version of a table, if recorded."""
    raw = warehouse.version_tag(table)
    if not raw:
        return None
    try:
        return int(json.loads(raw)["run_id"])
    except (ValueError, KeyError, TypeError):
        return None


def landed_runs(warehouse: Warehouse) -> dict[str, dict]:
    """Per entity in the landing: the runs it was made from, the last ingested one, and whether records were checked."""
    raw = warehouse.version_tag(LANDING.name) if warehouse.exists(LANDING.name) else None
    try:
        return json.loads(raw or "{}").get("entities", {})
    except (ValueError, AttributeError):
        return {}


def _landed_counts(warehouse: Warehouse, pages: DataFrame, run_id: int, entity: str | None) -> dict:
    """The run's records, all of which are in the landing; stored copies of a page count once."""
    own = pages.filter((F.col("run_id") == run_id) & (F.col("status_code") == 200))
    if entity is not None:
        own = own.filter(F.col("entity_type") == entity)
    records = run_counts(own).agg(F.sum("records")).first()[0] or 0
    return {"fetched": records, "landed": records, "landing_version": warehouse.current_version(LANDING.name)}


def land_run(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, run_id: int,
             spec: TableSpec | None, landed: DataFrame | None = None) -> dict:
    """Publish the landing after ``run_id``; returns how many records it fetched and landed.

    ``landed`` is the landing before the run. When it is not given, it is the one in the
    warehouse, and the runs it was made from are compared with those that count now. A run
    that succeeded late is added, and one that has since failed is taken out. A part that is
    missing or unchecked is rebuilt from the pages, and other entities' records
    stay. With a ``spec`` only that entity's pages are taken and every landed record
    of it is checked for loadability.
    """
    entity = spec.name if spec is not None else None
    entities = landed_runs(warehouse) if entity else {}
    had = set(entities.get(entity, {}).get("runs", []))
    if landed is None:
        counted = set(run_list(counted_runs(runs, run_id))) | {run_id}
        missing, again = counted, None
        if entity and warehouse.exists(LANDING.name):
            landed = warehouse.read(LANDING.name, LANDING)
            if entities.get(entity, {}).get("checked"):
                missing = counted - had | {run_id}
                landed, again = without_runs(landed, pages, had - counted, counted, entity)
            else:
                landed = landed.filter(F.col("entity_type") != entity)
        records = fetched_records(pages, sorted(missing), run_id, entity)
        records = records if again is None else records.unionByName(again)
    else:
        counted = had | {run_id}
        records = fetched_records(pages, [run_id], run_id, entity)
    landing = land(records, landed)
    if spec is not None:
        landing = checked_landing(landing, spec)
    publish_landing(warehouse, landing, run_id, entities, entity, counted)
    return _landed_counts(warehouse, pages, run_id, entity)


def without_runs(landed: DataFrame, pages: DataFrame, gone: set[int], counted: set[int], entity: str) -> tuple[DataFrame, DataFrame | None]:
    """The landing without the records of the runs ``gone``, and those that they had replaced.

    Only then are the pages of all counted runs read again, for the keys concerned.
    """
    if not gone:
        return landed, None
    key = ["entity_type", "record_key"]
    lost = landed.filter((F.col("entity_type") == entity) & F.col("run_id").isin(sorted(gone))).select(*key)
    return landed.join(lost, key, "left_anti"), fetched_records(pages, sorted(counted), None, entity).join(lost, key, "left_semi")


def publish_landing(warehouse: Warehouse, landing: DataFrame, run_id: int, entities: dict, entity: str | None, counted: set[int]) -> None:
    """Publish the landing with the ledger of the runs that each entity's part was made from."""
    if entity:
        entities = entities | {entity: {"run_id": run_id, "runs": sorted(counted), "checked": True}}
    warehouse.publish(LANDING.name, landing, partition_by=["entity_type"], spec=LANDING,
                      tag=json.dumps({"run_id": run_id, "entities": entities}))


def landing_history_by_key(pages: DataFrame, runs: DataFrame, entity: str, key: str) -> DataFrame:
    """Every landed version of one record key over all successful runs, in landing order.

    Exact copies of a page row count once; a record that came unchanged or twice in a
    run is a version each time.
    """
    succeeded = runs.filter(F.col("state") == "success").select("run_id")
    own = pages.filter(F.col("entity_type") == entity).dropDuplicates()
    found = fetched_records(own, succeeded, None, entity).filter(F.col("record_key") == key)
    numbered = dense_positions(found, [*LANDING_ORDER, "page_url", "raw_json"], "version")
    return numbered.select(F.col("version").cast("bigint"), "run_id", "page_url", "fetched_at", "raw_json").orderBy("version")


def load_run(warehouse: Warehouse, target: DataFrame, spec: TableSpec, run_id: int,
             run_ts: Column, counts: dict | None = None) -> IngestReport:
    """Upsert every landed record of ``spec`` into ``target`` and publish the table."""
    landing = warehouse.read(LANDING.name, LANDING)
    rows = normalize(landing, spec)
    merged = upsert(target, rows, value_columns(spec), run_ts.cast("timestamp_ntz"), with_action=True,
                    materialize=True)
    written = Observation("written")
    merged = merged.observe(written, F.count_if(F.col("action") == "insert").alias("inserted"),
                            F.count_if(F.col("action") == "update").alias("updated")).drop("action")
    counts = dict(counts or {})
    counts["transformed"] = landing.filter(F.col("entity_type") == spec.name).count()
    report = IngestReport(run_id, counts.get("landing_version"), None, counts)

    def finished() -> str:
        counts.update(written.get, loaded=counts["transformed"])
        return report.tag()

    report.table_version = warehouse.publish(spec.name, merged, spec=spec, tag=finished)
    return report


def ingest_run(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, target: DataFrame,
               spec: TableSpec, run_id: int, run_ts: Column,
               landed: DataFrame | None = None) -> IngestReport:
    """Land, check, normalise and upsert one run; each table is published atomically."""
    counts = land_run(warehouse, pages, runs, run_id, spec, landed)
    return load_run(warehouse, target, spec, run_id, run_ts, counts)


def resume_ingest(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, spec: TableSpec,
                  run_id: int, run_ts: Column) -> IngestReport:
    """Finish (or redo) the ingest of ``run_id`` whatever an earlier attempt left behind.

    * the table's current version was written by this run: nothing to do;
    * the entity's records in the landing come from this run and all that count before it: load them;
    * otherwise land the runs that the landing lacks.

    Uncommitted folders of a crashed attempt are never read. Because the run time is
    the run's own start time, a rerun yields the same ids and timestamps.
    """
    if run_tag(warehouse, spec.name) == run_id:
        return IngestReport(run_id, warehouse.current_version(LANDING.name),
                            warehouse.current_version(spec.name), {"reused": True})
    target = warehouse.read(spec.name, spec)
    at = landed_runs(warehouse).get(spec.name, {})
    if at.get("checked") and at["run_id"] == run_id and set(at["runs"]) == {*run_list(counted_runs(runs, run_id)), run_id}:
        counts = _landed_counts(warehouse, pages, run_id, spec.name) | {"landing_reused": True}
    else:
        counts = land_run(warehouse, pages, runs, run_id, spec)
    return load_run(warehouse, target, spec, run_id, run_ts, counts)


# -- fetch to table ---------------------------------------------------------------------

PAGE_LOG = "page_log"


def fetch_and_load(warehouse: Warehouse, fetched: DataFrame, target: DataFrame, spec: TableSpec, run_id: int,
                   run_ts: Column) -> IngestReport:
    """Log freshly fetched pages, land their records, check them, and upsert them into ``target``.

    ``fetched`` is what ``sources.pages`` reads from the API; it is fetched once, while the page log
    is written. The landing starts anew. Of records with one key the last by seed, page and
    position counts. Log, landing and table change in one commit; if a page is missing or
    unreadable, or a record breaks the contract, nothing changes.
    """
    with warehouse.together():
        warehouse.extend(PAGE_LOG, logged_pages(fetched, run_id), FEED_PAGES, tag=str(run_id), partition_by=["run_id"])
        pages = warehouse.read(PAGE_LOG, FEED_PAGES).filter(F.col("run_id") == run_id)
        landing = land(fetched_records(pages, [run_id], run_id, spec.name), order=["seed_url", "page_no", "pos"])
        publish_landing(warehouse, checked_landing(landing, spec), run_id, {}, spec.name, {run_id})
        return load_run(warehouse, target, spec, run_id, run_ts, _landed_counts(warehouse, pages, run_id, spec.name))


# -- keeping a table in line with the run log -----------------------------------------------

CHANGES = "table_changes"


def loadable_records(pages: DataFrame, run_ids: list[int], spec: TableSpec) -> DataFrame:
    """Records of the given runs, without those that could not be loaded."""
    records = fetched_records(pages, run_ids, None, spec.name)
    parsed = F.from_json(F.col("raw_json"), record_schema(spec))
    return records.filter(_problems(spec, parsed, F.col("record_key"), links=False).isNull())


def build_from_runs(warehouse: Warehouse, pages: DataFrame, run_ids: list[int], spec: TableSpec, run_ts: Column) -> None:
    """Publish landing and table from the loadable records of exactly these runs."""
    with warehouse.together():
        publish_landing(warehouse, land(loadable_records(pages, run_ids, spec)), max(run_ids, default=0), {}, spec.name, set(run_ids))
        rows = normalize(warehouse.read(LANDING.name, LANDING), spec)
        empty = pages.sparkSession.createDataFrame([], spec.schema)
        warehouse.publish_split(spec.name, upsert(empty, rows, value_columns(spec), run_ts.cast("timestamp_ntz")), ["source_id"], spec)


def sync_landed_runs(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, spec: TableSpec, run_ts: Column) -> DataFrame:
    """Bring landing and table in line with the runs that count as successful now; returns the changed rows.

    The landing's ledger tells which runs it was made from. Runs that succeeded late are
    added, without replacing records of later runs, and runs that have since failed are taken
    out: their records give way to those they had replaced, or go. Only rows of keys that these
    runs hold are compared, and only the parts of the table with changed rows are written. Rows
    that stay keep their id. All tables change in one commit.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    entities = landed_runs(warehouse)
    had, wanted = set(entities[spec.name]["runs"]), set(run_list(runs.filter(F.col("state") == "success")))
    key, columns = ["entity_type", "record_key"], value_columns(spec)
    landed = warehouse.read(LANDING.name, LANDING)
    lost = landed.filter((F.col("entity_type") == spec.name) & F.col("run_id").isin(sorted(had - wanted))).select(*key).checkpoint()
    late = loadable_records(pages, sorted(wanted - had), spec).checkpoint()
    records = late
    if had - wanted:
        records = late.unionByName(loadable_records(pages, sorted(wanted), spec).join(lost, key, "left_semi"))
    touched = lost.union(late.select(*key)).select(integer_key(F.col("record_key")).alias("source_id")).distinct().checkpoint()
    with warehouse.together():
        publish_landing(warehouse, land(records, landed.join(lost, key, "left_anti")), max(wanted, default=0), entities, spec.name, wanted)
        now = warehouse.read(LANDING.name, LANDING).withColumn("source_id", integer_key(F.col("record_key"))).join(touched, "source_id", "left_semi")
        new = normalize(now.drop("source_id"), spec).select("source_id", F.struct(*columns).alias("new"))
        old = warehouse.read(spec.name, spec).join(touched, "source_id", "left_semi").select("source_id", F.struct(*columns).alias("old"))
        action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
        changes = old.join(new, "source_id", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
            "source_id", action.alias("action"), *[F.col(f"new.{c}").alias(c) for c in columns])
        warehouse.publish(CHANGES, changes)
        changes = warehouse.read(CHANGES)

        def change(rows: DataFrame, whole: DataFrame) -> DataFrame:
            gone = changes.filter(F.col("action") == "delete").select("source_id")
            return upsert(rows.join(gone, "source_id", "left_anti"), changes.filter(F.col("action") != "delete"), columns,
                          run_ts.cast("timestamp_ntz"), id_floor=max_or_zero(whole, "id"))

        warehouse.update(spec.name, changes, change, spec)
    return changes


# -- replay ---------------------------------------------------------------------------

def replayed_table(pages: DataFrame, runs: DataFrame, spec: TableSpec) -> DataFrame:
    """The entity table rebuilt from an empty one by every successful run, in run order.

    Equivalent to applying the ingest upsert once per successful run that fetched
    ``spec``'s pages: each key carries its last landed record; created_at is the start
    of the first run that fetched the key, updated_at the start of the last counted
    run (every run reloads all landed keys), and ids grow with created_at. It is
    computed in one pass instead of one pass per run; the landing (with each key's
    first run) is materialised once and feeds both the values and the first runs.
    """
    ok_runs = runs.filter(F.col("state") == "success").select("run_id", "started_at")
    ent_pages = pages.filter((F.col("entity_type") == spec.name) & (F.col("status_code") == 200))
    # a short list, so that the pages are read past other runs and never shuffled for a join
    run_ids = run_list(ent_pages.select("run_id").distinct().join(ok_runs, "run_id"))
    counted = ok_runs.filter(F.col("run_id").isin(run_ids))
    # each counted run is the run being ingested at its turn, so every page is checked
    records = _strict_records(ent_pages, run_ids)
    ensure_checkpoint_dir(pages.sparkSession)
    landing = checked_landing(land(records, first_run=True), spec).checkpoint(eager=True)
    values = normalize(landing, spec)
    firsts = landing.select(integer_key(F.col("record_key")).alias("source_id"), "first_run").groupBy(
        "source_id").agg(F.min("first_run").alias("first_run"))
    started = counted.select(F.col("run_id").alias("first_run"), F.col("started_at").alias("created_at"))
    last_ts = counted.select(F.max("started_at")).scalar()
    rows = values.join(firsts, "source_id").join(started, "first_run")
    with_ids = assign_ids(rows, ["first_run", "source_id"], F.lit(0).cast("bigint"))
    return with_ids.select("id", "source_id", *value_columns(spec),
                           F.col("created_at").cast("timestamp_ntz").alias("created_at"),
                           last_ts.cast("timestamp_ntz").alias("updated_at"))


def _strict_records(ent_pages: DataFrame, run_ids: list[int]) -> DataFrame:
    """Records of the given runs where every page and record must be readable and keyed."""
    sel = dealt_out(ent_pages.filter(F.col("run_id").isin(run_ids)))
    parsed = sel.select(*PAGE_COLUMNS, parse_page(F.col("body")).alias("page"))
    results = F.when(F.col("page.results").isNull(), F.raise_error(F.concat(
        F.lit("page is malformed or has no results array: "), F.col("page_url")))).otherwise(
        F.col("page.results"))
    recs = parsed.select(*PAGE_COLUMNS, F.posexplode(results).alias("pos", "record_json"))
    url = record_url(F.col("record_json"))
    url = F.when(url.isNull(), F.raise_error(F.concat(
        F.lit("record without url on page "), F.col("page_url")))).otherwise(url)
    return recs.select("entity_type", url_key(url).alias("record_key"),
                       F.col("record_json").alias("raw_json"), *LANDING_ORDER)


# -- staging ------------------------------------------------------------------------

def staged_rows(pages: DataFrame, run_id: int, floor: Column, loaded_at: Column) -> DataFrame:
    """Every record occurrence of one run as a new raw staging row.

    Exact duplicate page rows count once; a record on two pages gives two rows. New
    staging ids follow fetch order and start above ``floor``.
    """
    run_pages = pages.filter((F.col("run_id") == run_id) & (F.col("status_code") == 200)).dropDuplicates()
    recs = fetched_records(run_pages, run_pages.select("run_id").distinct(), run_id)
    keyed = recs.withColumn("source_id", F.when(integer_key(F.col("record_key")).isNotNull(),
                                                integer_key(F.col("record_key"))).otherwise(
        F.raise_error(F.concat(F.lit("record key is not an integer: "), F.col("record_key")))))
    ordered = keyed.select("entity_type", "source_id", "raw_json", "fetched_at", "page_no", "pos",
                           F.col("record_key"))
    with_ids = assign_ids(ordered, ["fetched_at", "page_no", "entity_type", "record_key", "pos"],
                          floor, "staging_id")
    return with_ids.select("staging_id", "entity_type", "source_id", "raw_json",
                           loaded_at.cast("timestamp_ntz").alias("loaded_at"))


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB). The run is the newest successful run that fetched the entity.

def latest_run_sql(entity: str) -> str:
    return f"""(SELECT max(f.run_id) FROM feed_pages f JOIN ingest_runs r USING (run_id)
  WHERE r.state = 'success' AND f.entity_type = '{entity}')"""


_VALID = "(CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'"
_SQL_KEY = "regexp_extract(regexp_replace({u}, '/+$', ''), '[^/]*$')"


def records_sql(page_filter: str) -> str:
    """Records of readable status-200 pages matching ``page_filter``, keyed by url."""
    return f"""
  (SELECT entity_type, run_id, fetched_at, page_no, pos, rec,
          {_SQL_KEY.format(u="json_extract_string(rec, '$.url')")} AS record_key
   FROM (SELECT *, json_extract(body, '$.results[' || pos || ']') AS rec
         FROM (SELECT *, unnest(range(CAST(json_array_length(CASE WHEN json_valid(body) THEN body END,
                                    '$.results') AS BIGINT))) AS pos
               FROM feed_pages WHERE status_code = 200 AND coalesce({_VALID}, false) AND {page_filter}))
   WHERE json_extract_string(rec, '$.url') IS NOT NULL)"""


def landing_sql(page_filter: str) -> str:
    return f"""
  (SELECT entity_type, record_key, arg_max(rec, (run_id, fetched_at, page_no, pos)) AS rec,
          arg_max(run_id, (run_id, fetched_at, page_no, pos)) AS run_id
   FROM {records_sql(page_filter)} GROUP BY entity_type, record_key)"""


def int_key_sql(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END"


def _normalized_sql(spec: TableSpec, landing: str) -> str:
    fields = ", ".join(f"json_extract_string(rec, '$.{a}') AS {a}" for a in spec.attributes)
    links = "".join(
        f", CASE WHEN json_extract_string(rec, '$.{src}') <> '' THEN "
        f"{int_key_sql(_SQL_KEY.format(u=f'json_extract_string(rec, {chr(39)}$.{src}{chr(39)})'))} END AS {dst}"
        for dst, src in spec.links.items())
    cols = [*spec.attributes, *spec.links.keys()]
    picked = ", ".join(f"arg_max_null({c}, record_key) AS {c}" for c in cols)
    return f"""
  (SELECT source_id, {picked} FROM (
     SELECT {int_key_sql('record_key')} AS source_id, record_key, {fields}{links}
     FROM {landing} WHERE entity_type = '{spec.name}')
   WHERE source_id IS NOT NULL GROUP BY source_id)"""


def _upsert_sql(spec: TableSpec, batch: str, run_ts: str) -> str:
    cols = [*spec.attributes, *spec.links.keys()]
    choose = ",\n  ".join(f"CASE WHEN b.source_id IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}" for c in cols)
    return f"""
WITH b AS {batch},
mx AS (SELECT coalesce(max(id), 0) AS m FROM {spec.name}),
j AS (SELECT t.id AS tid, t.source_id AS tsid, b.source_id AS bsid, t.created_at AS tc, t.updated_at AS tu,
             {", ".join(f"t.{c} AS t_{c}, b.{c} AS b_{c}" for c in cols)}
      FROM {spec.name} t FULL OUTER JOIN b ON t.source_id = b.source_id)
SELECT CAST(CASE WHEN tid IS NOT NULL THEN tid
            ELSE (SELECT m FROM mx) + row_number() OVER (PARTITION BY tid IS NULL ORDER BY bsid) END AS BIGINT) AS id,
  coalesce(tsid, bsid) AS source_id,
  {", ".join(f"CASE WHEN bsid IS NOT NULL THEN b_{c} ELSE t_{c} END AS {c}" for c in cols)},
  CASE WHEN tid IS NOT NULL THEN tc ELSE {run_ts} END AS created_at,
  CASE WHEN bsid IS NOT NULL THEN {run_ts} ELSE tu END AS updated_at
FROM j
"""


def counted_sql(spec: TableSpec, run: str) -> str:
    """Pages of the entity that count when ``run`` is ingested."""
    return (f"entity_type = '{spec.name}' AND run_id IN (SELECT run_id FROM ingest_runs WHERE "
            f"(state = 'success' AND run_id < {run}) OR run_id = {run})")


def ingest_sql(spec: TableSpec, run: str) -> str:
    """The entity table after ingesting ``run``."""
    counted = counted_sql(spec, run)
    run_ts = f"(SELECT started_at FROM ingest_runs WHERE run_id = {run})"
    return _upsert_sql(spec, _normalized_sql(spec, landing_sql(counted)), run_ts)


INGEST_PEOPLE_SQL = ingest_sql(PEOPLE, latest_run_sql("people"))
INGEST_PLANETS_SQL = ingest_sql(PLANETS, latest_run_sql("planets"))

LAND_RAW_RECORDS_SQL = f"""
SELECT entity_type, record_key, entity_type || '/' || record_key || '.json' AS object_key,
       CAST(rec AS VARCHAR) AS raw_json, run_id
FROM {landing_sql("run_id IN (SELECT run_id FROM ingest_runs WHERE (state = 'success' AND run_id < "
                   + latest_run_sql('people') + ") OR run_id = " + latest_run_sql('people') + ")")}
"""

_REPLAY_RUNS = ("run_id IN (SELECT f.run_id FROM feed_pages f JOIN ingest_runs r USING (run_id) "
                "WHERE r.state = 'success' AND f.entity_type = 'people' AND f.status_code = 200)")

REPLAY_LANDING_HISTORY_SQL = f"""
WITH n AS {_normalized_sql(PEOPLE, landing_sql("entity_type = 'people' AND " + _REPLAY_RUNS))},
rec AS {records_sql("entity_type = 'people' AND " + _REPLAY_RUNS)},
f AS (SELECT {int_key_sql('record_key')} AS source_id, min(run_id) AS first_run FROM rec GROUP BY 1),
c AS (SELECT DISTINCT run_id, started_at FROM ingest_runs WHERE {_REPLAY_RUNS})
SELECT CAST(row_number() OVER (ORDER BY f.first_run, n.source_id) AS BIGINT) AS id, n.source_id,
  {", ".join(f"n.{c}" for c in (*PEOPLE.attributes, "homeworld_id"))},
  c.started_at AS created_at, (SELECT max(started_at) FROM c) AS updated_at
FROM n JOIN f USING (source_id) JOIN c ON c.run_id = f.first_run
"""

STAGE_RAW_PAYLOADS_SQL = f"""
SELECT CAST((SELECT max(staging_id) FROM raw_staging)
            + row_number() OVER (ORDER BY fetched_at, page_no, entity_type, record_key, pos) AS BIGINT) AS staging_id,
       entity_type, CAST(record_key AS BIGINT) AS source_id, CAST(rec AS VARCHAR) AS raw_json,
       (SELECT started_at FROM ingest_runs WHERE run_id = {latest_run_sql('people')}) AS loaded_at
FROM (SELECT DISTINCT * FROM {records_sql("run_id = " + latest_run_sql('people'))})
"""

# Resuming a run gives what one uninterrupted run gives.
RESUME_INGEST_SQL = INGEST_PEOPLE_SQL

# The table built from all runs that fetched people but the newest successful one, brought in line with the log.
_LOADABLE = " AND ".join([f"{int_key_sql('record_key')} IS NOT NULL", "json_extract_string(rec, '$.name') IS NOT NULL",
                          *[f"coalesce(length(json_extract_string(rec, '$.{c}')), 0) <= {n}" for c, n in PEOPLE.lengths.items()]])


def _built_sql(page_filter: str) -> str:
    landing = f"""(SELECT entity_type, record_key, arg_max(rec, (run_id, fetched_at, page_no, pos)) AS rec
      FROM {records_sql("entity_type = 'people' AND " + page_filter)} WHERE {_LOADABLE} GROUP BY ALL)"""
    return _normalized_sql(PEOPLE, landing)


_COMPARED = [*PEOPLE.attributes, *PEOPLE.links]
SYNC_LANDED_RUNS_SQL = f"""
WITH had AS {_built_sql(f"run_id IN (SELECT run_id FROM ingest_runs) AND run_id <> {latest_run_sql('people')}")},
now AS {_built_sql("run_id IN (SELECT run_id FROM ingest_runs WHERE state = 'success')")}
SELECT coalesce(h.source_id, n.source_id) AS source_id,
  CASE WHEN h.source_id IS NULL THEN 'insert' WHEN n.source_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  {", ".join(f"n.{c}" for c in _COMPARED)}
FROM had h FULL JOIN now n ON h.source_id = n.source_id
WHERE h.source_id IS NULL OR n.source_id IS NULL OR {" OR ".join(f"h.{c} IS DISTINCT FROM n.{c}" for c in _COMPARED)}
"""
