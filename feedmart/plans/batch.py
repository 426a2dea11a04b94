"""Incoming normalised batches (``people_batch``): contract checks and the upsert.

A batch run may load only when none of its rows breaks the people contract (name
present, text within the column limits). Checks report violations as tables; the
upsert embeds the same rules as a guard inside the merge itself, so a violating run
fails the write and the published table stays as it was.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.operators.contracts import (
    any_violation, guard, length_violations, null_counts, repeated_keys, violating_rows,
)
from feedmart.operators.dedupe import last_per_key
from feedmart.operators.merge import match_keys, upsert
from feedmart.operators.surrogate import assign_ids, max_or_zero
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.warehouse import Warehouse
from feedmart.specs import PEOPLE, PEOPLE_ATTRIBUTES, PEOPLE_LENGTHS, TableSpec

BATCH_REQUIRED = ("name",)
UPSERT_COLUMNS = [*PEOPLE_ATTRIBUTES, "homeworld_id"]


def check_required_columns(people: DataFrame, planets: DataFrame, batch: DataFrame) -> DataFrame:
    """Null counts of the required columns of the entity tables and the batch."""
    return (null_counts(people, "people", ["id", "source_id", "name"])
            .unionByName(null_counts(planets, "planets", ["id", "source_id", "name"]))
            .unionByName(null_counts(batch, "people_batch", ["run_id", "seq", "source_id", "name"])))


def check_unique_keys(batch: DataFrame) -> DataFrame:
    """Natural keys occurring more than once within one batch run."""
    return repeated_keys(batch, ["run_id", "source_id"]).select(
        "run_id", "source_id", F.col("n").cast("bigint"))


def check_column_bounds(batch: DataFrame) -> DataFrame:
    """Text values longer than the people columns allow, per run and column."""
    return length_violations(batch, PEOPLE_LENGTHS, ["run_id"])


def validate_people_batch(batch: DataFrame) -> DataFrame:
    """Every (run_id, seq, rule) violated, with the row's source_id."""
    return violating_rows(batch, ["run_id", "seq", "source_id"], BATCH_REQUIRED, PEOPLE_LENGTHS)


def loadable_runs(batch: DataFrame) -> DataFrame:
    """Runs of the batch without any violating row."""
    bad = batch.filter(any_violation(BATCH_REQUIRED, PEOPLE_LENGTHS)).select("run_id")
    return batch.select("run_id").distinct().join(bad.distinct(), "run_id", "left_anti")


def run_started_at(runs: DataFrame, run_id: int) -> Column:
    """Start time of one run, as a one-value subquery."""
    return runs.filter(F.col("run_id") == run_id).select(F.max("started_at")).scalar()


def latest_loadable_run(batch: DataFrame, runs: DataFrame) -> int:
    """The newest batch run whose run log says success (a small parameter lookup)."""
    ok = runs.filter(F.col("state") == "success").select("run_id")
    row = batch.select("run_id").distinct().join(ok, "run_id").agg(F.max("run_id")).first()
    if row[0] is None:
        raise ValueError("no batch run is logged as successful")
    return int(row[0])


def guarded_batch(batch: DataFrame, run_id: int) -> DataFrame:
    """The run's rows; any contract violation fails the job when the rows are read."""
    rows = batch.filter(F.col("run_id") == run_id)
    bad = any_violation(BATCH_REQUIRED, PEOPLE_LENGTHS)
    message = f"batch run {run_id} breaks the people contract; nothing was loaded"
    return rows.withColumn("name", guard(F.col("name"), bad, message))


def batch_to_load(batch: DataFrame, run_id: int) -> DataFrame:
    """One row per key of the run (greatest seq wins), after the contract guard."""
    rows = guarded_batch(batch, run_id).select("source_id", "seq", *UPSERT_COLUMNS)
    return last_per_key(rows, ["source_id"], ["seq"]).drop("seq")


def upsert_people_batch(people: DataFrame, batch: DataFrame, run_id: int, run_ts: Column) -> DataFrame:
    """People after merging one batch run (nulls overwrite; ids and created_at kept)."""
    return upsert(people, batch_to_load(batch, run_id), UPSERT_COLUMNS,
                  run_ts.cast("timestamp_ntz"))


def upsert_actions(people: DataFrame, batch: DataFrame, run_id: int) -> DataFrame:
    """Insert, update or retain for every key of people and the batch run."""
    rows = batch.filter(F.col("run_id") == run_id)
    return match_keys(people, rows, "source_id")


def assign_surrogate_ids(people: DataFrame, batch: DataFrame) -> DataFrame:
    """Ids for batch keys new to people: unique, above every existing id, stable."""
    new_keys = batch.select("source_id").distinct().join(
        people.select("source_id"), "source_id", "left_anti")
    return assign_ids(new_keys, ["source_id"], max_or_zero(people, "id")).select("source_id", "id")


# -- loads at the same time -----------------------------------------------------------

# People with the run that last wrote a row, and for rows that loads added the lowest run that
# holds the key. Both are null for rows that no load has touched.
LOADED_PEOPLE = TableSpec("people", StructType([*PEOPLE.schema.fields, StructField("written_by", LongType()), StructField("first_in", LongType())]),
                          key=PEOPLE.key)
NOT_LOADED = "runs_not_loaded"


def merge_run(warehouse: Warehouse, batch: DataFrame, run_id: int, run_ts: dt.datetime) -> None:
    """Merge one loadable run into the warehouse's people, whatever other runs are merged meanwhile.

    The result does not depend on the order of the loads: a row keeps the values of the
    greatest run, and a new row was created by the lowest. So a load that finds newer values
    leaves them, and one that another writer overtook is computed again on what that one wrote.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    started = F.lit(run_ts).cast("timestamp_ntz")
    rows = batch_to_load(batch, run_id).select("source_id", F.struct(*UPSERT_COLUMNS).alias("new")).checkpoint()

    def change(current: DataFrame, whole: DataFrame) -> DataFrame:
        both = current.join(rows, "source_id", "left")
        newest = F.col("new").isNotNull() & (F.coalesce("written_by", F.lit(run_id)) <= run_id)
        first = F.col("new").isNotNull() & (F.col("first_in") > run_id)
        changed = {c: F.when(newest, F.col(f"new.{c}")).otherwise(F.col(c)) for c in UPSERT_COLUMNS}
        changed |= {"updated_at": F.when(newest, started).otherwise(F.col("updated_at")),
                    "created_at": F.when(first, started).otherwise(F.col("created_at")),
                    "written_by": F.when(newest, F.lit(run_id)).otherwise(F.col("written_by")),
                    "first_in": F.when(first, F.lit(run_id)).otherwise(F.col("first_in"))}
        kept = both.select(*[changed.get(c, F.col(c)).alias(c) for c in LOADED_PEOPLE.columns])
        fresh = assign_ids(rows.join(current, "source_id", "left_anti"), ["source_id"], max_or_zero(whole, "id")).select(
            "id", "source_id", "new.*", started.alias("created_at"), started.alias("updated_at"),
            F.lit(run_id).alias("written_by"), F.lit(run_id).alias("first_in"))
        return kept.unionByName(fresh)

    warehouse.update(LOADED_PEOPLE.name, rows, change, LOADED_PEOPLE, tag=str(run_id))


def merge_runs_at_once(warehouse: Warehouse, people: DataFrame, batch: DataFrame, runs: DataFrame, writers: int = 4) -> DataFrame:
    """People after all loadable runs of the batch were merged by separate writers at the same time.

    Runs that the log lacks or that hold a violating row are not loaded; they are listed in a table of their own.
    """
    given = people.withColumns({c: F.lit(None).cast("bigint") for c in ("written_by", "first_in")})
    warehouse.publish_split(LOADED_PEOPLE.name, given, ["source_id"], LOADED_PEOPLE)
    ready = loadable_runs(batch).join(runs.groupBy("run_id").agg(F.max("started_at").alias("started_at")), "run_id")
    load = lambda run: merge_run(Warehouse(warehouse.spark, warehouse.root), batch, run["run_id"], run["started_at"])
    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(load, ready.collect()))  # one row per run
    warehouse.publish(NOT_LOADED, batch.select("run_id").distinct().join(ready, "run_id", "left_anti"))
    return warehouse.read(LOADED_PEOPLE.name, LOADED_PEOPLE).select(*PEOPLE.columns)


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_LIMITS = list(PEOPLE_LENGTHS.items())

CHECK_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
     for t, cols in (("people", ("id", "source_id", "name")), ("planets", ("id", "source_id", "name")),
                     ("people_batch", ("run_id", "seq", "source_id", "name")))
     for c in cols])

CHECK_UNIQUE_KEYS_SQL = """
SELECT run_id, source_id, CAST(count(*) AS BIGINT) AS n FROM people_batch
GROUP BY run_id, source_id HAVING count(*) > 1
"""

CHECK_COLUMN_BOUNDS_SQL = " UNION ALL ".join(
    [f"""SELECT run_id, '{c}' AS column_name, {n} AS max_length,
                CAST(count(*) AS BIGINT) AS violations, CAST(max(length({c})) AS INTEGER) AS longest
         FROM people_batch WHERE length({c}) > {n} GROUP BY run_id""" for c, n in _LIMITS])

VALIDATE_PEOPLE_BATCH_SQL = " UNION ALL ".join(
    ["SELECT run_id, seq, source_id, 'name_null' AS rule FROM people_batch WHERE name IS NULL"]
    + [f"SELECT run_id, seq, source_id, '{c}_length' AS rule FROM people_batch WHERE length({c}) > {n}"
       for c, n in _LIMITS])

_LATEST_OK_BATCH_RUN = """(SELECT max(b.run_id) FROM (SELECT DISTINCT run_id FROM people_batch) b
  JOIN ingest_runs r ON r.run_id = b.run_id WHERE r.state = 'success')"""

UPSERT_ACTIONS_SQL = f"""
WITH b AS (SELECT source_id, count(*) AS n FROM people_batch
           WHERE run_id = {_LATEST_OK_BATCH_RUN} GROUP BY source_id),
t AS (SELECT DISTINCT source_id FROM people)
SELECT coalesce(t.source_id, b.source_id) AS source_id,
       CASE WHEN t.source_id IS NOT NULL AND b.source_id IS NOT NULL THEN 'update'
            WHEN b.source_id IS NOT NULL THEN 'insert' ELSE 'retain' END AS action,
       CAST(coalesce(b.n, 0) AS BIGINT) AS batch_rows
FROM t FULL OUTER JOIN b ON t.source_id = b.source_id
"""

ASSIGN_SURROGATE_IDS_SQL = """
SELECT source_id, CAST((SELECT coalesce(max(id), 0) FROM people)
                       + row_number() OVER (ORDER BY source_id) AS BIGINT) AS id
FROM (SELECT DISTINCT source_id FROM people_batch
      WHERE source_id NOT IN (SELECT source_id FROM people))
"""

UPSERT_PEOPLE_BATCH_SQL = f"""
WITH r AS (SELECT {_LATEST_OK_BATCH_RUN} AS run_id),
ts AS (SELECT started_at FROM ingest_runs WHERE run_id = (SELECT run_id FROM r)),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS k
                     FROM people_batch WHERE run_id = (SELECT run_id FROM r)) WHERE k = 1),
mx AS (SELECT coalesce(max(id), 0) AS m FROM people),
j AS (SELECT p.id AS pid, p.created_at AS pc, p.updated_at AS pu, p.source_id AS psid,
             p.name AS pname, p.height AS pheight, p.mass AS pmass, p.hair_color AS phair,
             p.skin_color AS pskin, p.eye_color AS peye, p.birth_year AS pbirth, p.gender AS pgender,
             p.homeworld_id AS phome, b.*
      FROM people p FULL OUTER JOIN b ON p.source_id = b.source_id)
SELECT CAST(CASE WHEN pid IS NOT NULL THEN pid
            ELSE (SELECT m FROM mx) + row_number() OVER (PARTITION BY pid IS NULL ORDER BY source_id) END AS BIGINT) AS id,
       coalesce(psid, source_id) AS source_id,
       CASE WHEN seq IS NOT NULL THEN name ELSE pname END AS name,
       CASE WHEN seq IS NOT NULL THEN height ELSE pheight END AS height,
       CASE WHEN seq IS NOT NULL THEN mass ELSE pmass END AS mass,
       CASE WHEN seq IS NOT NULL THEN hair_color ELSE phair END AS hair_color,
       CASE WHEN seq IS NOT NULL THEN skin_color ELSE pskin END AS skin_color,
       CASE WHEN seq IS NOT NULL THEN eye_color ELSE peye END AS eye_color,
       CASE WHEN seq IS NOT NULL THEN birth_year ELSE pbirth END AS birth_year,
       CASE WHEN seq IS NOT NULL THEN gender ELSE pgender END AS gender,
       CASE WHEN seq IS NOT NULL THEN homeworld_id ELSE phome END AS homeworld_id,
       CASE WHEN pid IS NOT NULL THEN pc ELSE (SELECT started_at FROM ts) END AS created_at,
       CASE WHEN seq IS NOT NULL THEN (SELECT started_at FROM ts) ELSE pu END AS updated_at
FROM j
"""

_ROW_BREAKS = "name IS NULL OR " + " OR ".join(f"length({c}) > {n}" for c, n in _LIMITS)

# Without ids, which depend on the order of the loads.
MERGED_RUNS_SQL = f"""
WITH ok AS (SELECT b.* , r.started_at FROM people_batch b JOIN ingest_runs r USING (run_id)
            WHERE run_id NOT IN (SELECT run_id FROM people_batch WHERE {_ROW_BREAKS})),
last AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY run_id DESC, seq DESC) = 1),
first AS (SELECT source_id, arg_min(started_at, run_id) AS created FROM ok GROUP BY source_id)
SELECT coalesce(p.source_id, l.source_id) AS source_id,
  {", ".join(f"CASE WHEN l.source_id IS NULL THEN p.{c} ELSE l.{c} END AS {c}" for c in UPSERT_COLUMNS)},
  CASE WHEN p.source_id IS NULL THEN f.created ELSE p.created_at END AS created_at,
  CASE WHEN l.source_id IS NULL THEN p.updated_at ELSE l.started_at END AS updated_at
FROM people p FULL JOIN last l ON p.source_id = l.source_id LEFT JOIN first f ON f.source_id = l.source_id
"""
