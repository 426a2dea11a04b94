"""Fetched API pages (``feed_pages``): flattening, audits and run statistics.

A page row is one HTTP response. Exact duplicate rows are stored copies of one
response and count once. Bodies are the bulk of the table, so they never travel
through a shuffle just to be deduplicated: each row is parsed where it is read, only
the small facts a query needs (flags, counts, record keys) are kept, and duplicates
are then removed on the row's digest: every non-body column plus a 64-bit hash and
the length of the body. Bodies are parsed with a declared schema
(``functions.json.PAGE_SCHEMA``); ``results`` elements keep their full JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.json import page_problem, parse_page
from feedmart.functions.keys import url_key, url_key_id
from feedmart.operators.dedupe import last_per_key
from feedmart.operators.sequence import with_previous
from feedmart.operators.sketches import approx_distinct

PAGE_COLUMNS = ["run_id", "entity_type", "seed_url", "page_no", "page_url", "fetched_at"]
# What identifies a stored response: its columns and a fingerprint of its body.
DIGEST = [*PAGE_COLUMNS, "status_code", "_body_hash", "_body_len"]
# Record fields compared between runs, in alphabetical order.
COMPARED_FIELDS = ("birth_year", "eye_color", "gender", "hair_color", "height", "homeworld",
                   "mass", "name", "skin_color")


def responses(pages: DataFrame) -> DataFrame:
    """Every distinct response (exact duplicate rows counted once), bodies included."""
    return pages.dropDuplicates()


def digested(pages: DataFrame, *facts) -> DataFrame:
    """Digest columns plus the given per-row facts; the body itself is dropped."""
    return pages.select(*PAGE_COLUMNS, "status_code", F.xxhash64("body").alias("_body_hash"),
                        F.length("body").alias("_body_len"), *facts)


def distinct_digests(rows: DataFrame) -> DataFrame:
    """Rows of ``digested`` with exact duplicate responses removed."""
    return rows.dropDuplicates(DIGEST)


def record_keys(page: Column) -> Column:
    """Landing keys of a parsed page's records (null for records without url)."""
    return F.transform(page["results"], lambda r: url_key(record_url(r)))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Distinct responses with status 200."""
    return responses(pages.filter(F.col("status_code") == 200))


def page_records(pages: DataFrame, strict: bool, context: str = "") -> DataFrame:
    """One row per element of ``results`` with its 0-based ``pos`` and JSON text.

    ``strict`` fails the job on a page that is malformed or has no ``results``
    array; otherwise such pages contribute no records.
    """
    parsed = pages.select(*PAGE_COLUMNS, parse_page(F.col("body")).alias("page"))
    results = F.col("page.results")
    if strict:
        msg = F.concat(F.lit(f"{context}page is malformed or has no results array: "), F.col("page_url"))
        results = F.when(results.isNull(), F.raise_error(msg)).otherwise(results)
    else:
        parsed = parsed.filter(results.isNotNull())
    return parsed.select(*PAGE_COLUMNS, F.posexplode(results).alias("pos", "record_json"))


def record_url(record_json: Column) -> Column:
    """The ``url`` field of a record's JSON text."""
    return F.get_json_object(record_json, "$.url")


def latest_run_with_pages(pages: DataFrame, runs: DataFrame, entity: str = "people",
                          state: str | None = "success") -> int | None:
    """The newest ingest run (optionally of a given state) that fetched pages of ``entity``."""
    picked = runs.filter(F.col("state") == state) if state else runs
    fetched = pages.filter(F.col("entity_type") == entity).select("run_id").distinct()
    row = fetched.join(picked.select("run_id"), "run_id").agg(F.max("run_id")).first()
    return None if row[0] is None else int(row[0])


def flatten_pages(pages: DataFrame, run_id: int) -> DataFrame:
    """One run's records in fetch order; a bad page of the run fails the job."""
    run_pages = ok_pages(pages.filter(F.col("run_id") == run_id))
    recs = page_records(run_pages, strict=True, context=f"run {run_id}: ")
    return recs.select("run_id", "entity_type", "seed_url", "page_no", "fetched_at",
                       F.col("pos").cast("int"), "record_json")


def page_body_audit(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body would abort an ingest, with the reason."""
    ok = pages.filter(F.col("status_code") == 200)
    flagged = digested(ok, page_problem(F.col("body")).alias("problem"))
    bad = distinct_digests(flagged.filter(F.col("problem").isNotNull()))
    return bad.select("run_id", "page_url", "fetched_at", "problem")


def run_counts(pages: DataFrame) -> DataFrame:
    """Responses, good pages, records, distinct keys and unreadable pages per run and entity."""
    page = parse_page(F.col("body"))
    ok = F.col("status_code") == 200
    readable = ok & page["results"].isNotNull()
    facts = digested(pages, ok.alias("ok"), readable.alias("readable"),
                     F.when(readable, record_keys(page)).alias("keys"))
    # one row per record, or one for a page without records, so one pass gives every count
    rows = distinct_digests(facts).select("run_id", "entity_type", "ok", "readable", F.posexplode_outer("keys").alias("at", "key"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    counts = rows.groupBy("run_id", "entity_type").agg(
        F.count_if(first).alias("responses"), F.count_if(first & F.col("ok")).alias("ok_pages"),
        F.count("at").alias("records"), F.count_distinct("key").alias("distinct_keys"),
        F.count_if(first & F.col("ok") & ~F.col("readable")).alias("unreadable_pages"))
    return counts.select("run_id", "entity_type", *[
        F.col(c).cast("bigint").alias(c) for c in ("responses", "ok_pages", "records", "distinct_keys", "unreadable_pages")])


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Failed responses, and whether the same run later fetched the page successfully."""
    failed = distinct_digests(digested(pages.filter(F.col("status_code") != 200))).select(
        "run_id", "page_url", "fetched_at", "status_code")
    last_ok = pages.filter(F.col("status_code") == 200).groupBy("run_id", "page_url").agg(
        F.max("fetched_at").alias("_last_ok"))
    joined = failed.join(last_ok, ["run_id", "page_url"], "left")
    return joined.select("run_id", "page_url", "fetched_at", "status_code",
                         F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"))


def duplicate_records_in_run(pages: DataFrame) -> DataFrame:
    """Records served more than once within one run, with the number of pages involved."""
    page = parse_page(F.col("body"))
    ok = pages.filter(F.col("status_code") == 200)
    facts = distinct_digests(digested(ok, record_keys(page).alias("keys")).filter(F.col("keys").isNotNull()))
    keyed = facts.select("run_id", "entity_type", "page_url", F.explode("keys").alias("record_key")).filter(
        F.col("record_key").isNotNull())
    counts = keyed.groupBy("run_id", "entity_type", "record_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("page_url").alias("pages"))
    return counts.filter(F.col("n") >= 2).select(
        "run_id", "entity_type", "record_key", F.col("n").cast("bigint"), F.col("pages").cast("bigint"))


def approx_distinct_keys_per_run(pages: DataFrame) -> DataFrame:
    """Estimated distinct landing keys per run and entity, from mergeable sketches."""
    keys = page_records(pages.filter(F.col("status_code") == 200), strict=False).select(
        "run_id", "entity_type", url_key(record_url(F.col("record_json"))).alias("k")
    ).filter(F.col("k").isNotNull())
    return approx_distinct(keys, ["run_id", "entity_type"], "k", "distinct_keys")


def _successful(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("state") == "success").select("run_id")


def record_changes_between_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Which compared fields changed for a person between consecutive successful runs."""
    people_pages = pages.filter((F.col("entity_type") == "people") & (F.col("status_code") == 200))
    counted = people_pages.join(_successful(runs), "run_id", "left_semi")
    recs = page_records(counted, strict=False).withColumn(
        "source_id", url_key_id(record_url(F.col("record_json")))).filter(F.col("source_id").isNotNull())
    schema = "struct<" + ", ".join(f"{f} string" for f in COMPARED_FIELDS) + ">"
    parsed = recs.select("run_id", "source_id", "fetched_at", "page_no", "pos",
                         F.from_json("record_json", schema).alias("r"))
    fields = last_per_key(parsed, ["run_id", "source_id"], ["fetched_at", "page_no", "pos"]).select(
        "run_id", "source_id", "r")
    by_key = Window.partitionBy("source_id").orderBy("run_id")
    prev = fields.select("run_id", "source_id", "r",
                         F.lag("run_id").over(by_key).alias("prev_run"),
                         F.lag("r").over(by_key).alias("p"))
    changed = F.array(*[F.when(~F.col(f"r.{f}").eqNullSafe(F.col(f"p.{f}")), F.lit(f))
                        for f in COMPARED_FIELDS])
    return prev.filter(F.col("prev_run").isNotNull()).select(
        "source_id", "prev_run", "run_id",
        F.array_join(F.filter(changed, lambda x: x.isNotNull()), ",").alias("changed_fields"))


def stale_people(people: DataFrame, pages: DataFrame, run_id: int) -> DataFrame:
    """People that the given fetch run no longer returned."""
    run_pages = pages.filter((F.col("run_id") == run_id) & (F.col("entity_type") == "people")
                             & (F.col("status_code") == 200))
    fetched = page_records(run_pages, strict=False).select(
        url_key_id(record_url(F.col("record_json"))).alias("source_id")).filter(
        F.col("source_id").isNotNull()).distinct()
    return people.join(fetched, "source_id", "left_anti").select(
        "source_id", "name", F.col("updated_at").alias("last_updated"))


def ingest_run_health(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ingest run that fetched pages: its log state and duration with fetch statistics.

    Counts as in ``run_counts`` summed over entities, plus the failed responses and how
    many of them a later successful fetch of the same page recovered.
    """
    counts = run_counts(pages).groupBy("run_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("responses", "ok_pages", "records", "unreadable_pages")])
    failures = failed_fetches(pages).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("failed_responses"),
        F.count_if("recovered").cast("bigint").alias("recovered"))
    log = runs.select("run_id", "state", "started_at",
                      (F.unix_micros(F.col("ended_at").cast("timestamp_ltz")) -
                       F.unix_micros(F.col("started_at").cast("timestamp_ltz"))).alias("_us"))
    joined = counts.join(failures, "run_id", "left").join(log, "run_id", "left")
    return joined.select(
        "run_id", "state", "started_at",
        (F.col("_us") / F.lit(1000000.0)).alias("duration_sec"),
        "responses", "ok_pages", "records", "unreadable_pages",
        F.coalesce(F.col("failed_responses"), F.lit(0)).cast("bigint").alias("failed_responses"),
        F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint").alias("recovered"))


def page_fetch_latency(pages: DataFrame, bucket_width_us: int = 3_600_000_000) -> DataFrame:
    """Per run and entity: responses, chains, and the mean and largest gap in seconds
    between consecutive responses of the same chain (a throttling signal).

    The previous response of a chain comes from the bucketed previous-row operator
    (buckets of one hour of fetch time), so a chain holding most responses still
    spreads over many tasks. Ties in fetch time give zero gaps whichever comes first.
    """
    rows = distinct_digests(digested(pages)).select(
        "run_id", "entity_type", "seed_url",
        F.unix_micros(F.col("fetched_at").cast("timestamp_ltz")).alias("t"))
    marked = with_previous(rows, ["run_id", "seed_url"], "t", "t", bucket_width_us)
    gap = F.when(F.col("has_prev"), F.col("t") - F.col("prev_t"))
    per_run = marked.groupBy("run_id", "entity_type").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("seed_url").alias("chains"),
        F.avg(gap).alias("_avg"), F.max(gap).alias("_max"))
    return per_run.select("run_id", "entity_type", F.col("responses").cast("bigint"),
                          F.col("chains").cast("bigint"),
                          F.round(F.col("_avg") / F.lit(1e6), 3).alias("avg_gap_sec"),
                          (F.col("_max") / F.lit(1e6)).alias("max_gap_sec"))


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_DISTINCT_PAGES = "(SELECT DISTINCT * FROM feed_pages)"
_VALID_RESULTS = "(CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'"

PAGE_BODY_AUDIT_SQL = f"""
SELECT run_id, page_url, fetched_at,
       CASE WHEN NOT json_valid(body) OR body IS NULL THEN 'malformed' ELSE 'no results' END AS problem
FROM {_DISTINCT_PAGES} WHERE status_code = 200 AND NOT coalesce({_VALID_RESULTS}, false)
"""

FAILED_FETCHES_SQL = f"""
WITH d AS {_DISTINCT_PAGES}
SELECT f.run_id, f.page_url, f.fetched_at, f.status_code,
       EXISTS (SELECT 1 FROM d o WHERE o.run_id = f.run_id AND o.page_url = f.page_url
               AND o.status_code = 200 AND o.fetched_at > f.fetched_at) AS recovered
FROM d f WHERE f.status_code <> 200
"""

_RECORDS = f"""
(SELECT run_id, entity_type, seed_url, page_no, page_url, fetched_at, pos,
        json_extract(body, '$.results[' || pos || ']') AS rec
 FROM (SELECT *, unnest(range(CAST(json_array_length(CASE WHEN json_valid(body) THEN body END, '$.results') AS BIGINT))) AS pos
       FROM {{pages}} WHERE status_code = 200 AND coalesce({_VALID_RESULTS}, false)))
"""

_KEY = "regexp_extract(regexp_replace(json_extract_string(rec, '$.url'), '/+$', ''), '[^/]*$')"

RUN_COUNTS_SQL = f"""
WITH d AS {_DISTINCT_PAGES},
p AS (SELECT run_id, entity_type, count(*) AS responses, count(*) FILTER (WHERE status_code = 200) AS ok_pages,
        sum(CASE WHEN status_code = 200 AND coalesce({_VALID_RESULTS}, false)
                 THEN json_array_length(CASE WHEN json_valid(body) THEN body END, '$.results') ELSE 0 END) AS records,
        count(*) FILTER (WHERE status_code = 200 AND NOT coalesce({_VALID_RESULTS}, false)) AS unreadable_pages
      FROM d GROUP BY ALL),
k AS (SELECT run_id, entity_type, count(DISTINCT {_KEY}) AS distinct_keys
      FROM {_RECORDS.format(pages='d')} WHERE json_extract_string(rec, '$.url') IS NOT NULL GROUP BY ALL)
SELECT p.run_id, p.entity_type, CAST(responses AS BIGINT) AS responses, CAST(ok_pages AS BIGINT) AS ok_pages,
       CAST(records AS BIGINT) AS records, CAST(coalesce(distinct_keys, 0) AS BIGINT) AS distinct_keys,
       CAST(unreadable_pages AS BIGINT) AS unreadable_pages
FROM p LEFT JOIN k USING (run_id, entity_type)
"""

DUPLICATE_RECORDS_IN_RUN_SQL = f"""
SELECT run_id, entity_type, {_KEY} AS record_key, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT page_url) AS BIGINT) AS pages
FROM {_RECORDS.format(pages=_DISTINCT_PAGES)} WHERE json_extract_string(rec, '$.url') IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

_KEY_ID = f"CASE WHEN regexp_matches({_KEY}, '^[0-9]+$') THEN TRY_CAST({_KEY} AS BIGINT) END"

RECORD_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH r AS (
  SELECT run_id, {_KEY_ID} AS source_id, fetched_at, page_no, pos, rec
  FROM {_RECORDS.format(pages="(SELECT * FROM feed_pages WHERE entity_type = 'people' AND run_id IN (SELECT run_id FROM ingest_runs WHERE state = 'success'))")}),
l AS (SELECT run_id, source_id, arg_max(rec, (fetched_at, page_no, pos)) AS rec
      FROM r WHERE source_id IS NOT NULL GROUP BY ALL),
f AS (SELECT run_id, source_id,
        {", ".join(f"json_extract_string(rec, '$.{c}') AS {c}" for c in COMPARED_FIELDS)} FROM l),
w AS (SELECT *, lag(run_id) OVER k AS prev_run,
        {", ".join(f"lag({c}) OVER k AS p_{c}" for c in COMPARED_FIELDS)}
      FROM f WINDOW k AS (PARTITION BY source_id ORDER BY run_id))
SELECT source_id, prev_run, run_id,
  concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in COMPARED_FIELDS)}) AS changed_fields
FROM w WHERE prev_run IS NOT NULL
"""

_LATEST_PEOPLE_RUN = """(SELECT max(f.run_id) FROM feed_pages f JOIN ingest_runs r USING (run_id)
  WHERE r.state = 'success' AND f.entity_type = 'people')"""

STALE_PEOPLE_SQL = f"""
SELECT source_id, name, updated_at AS last_updated FROM people
WHERE source_id NOT IN (
  SELECT {_KEY_ID} FROM {_RECORDS.format(pages=f"(SELECT * FROM feed_pages WHERE entity_type = 'people' AND run_id = {_LATEST_PEOPLE_RUN})")}
  WHERE {_KEY_ID} IS NOT NULL)
"""

INGEST_RUN_HEALTH_SQL = f"""
WITH c AS ({RUN_COUNTS_SQL}),
f AS ({FAILED_FETCHES_SQL})
SELECT c.run_id, r.state, r.started_at, epoch_us(r.ended_at - r.started_at) / 1000000.0 AS duration_sec,
       CAST(sum(responses) AS BIGINT) AS responses, CAST(sum(ok_pages) AS BIGINT) AS ok_pages,
       CAST(sum(records) AS BIGINT) AS records, CAST(sum(unreadable_pages) AS BIGINT) AS unreadable_pages,
       CAST(coalesce((SELECT count(*) FROM f WHERE f.run_id = c.run_id), 0) AS BIGINT) AS failed_responses,
       CAST(coalesce((SELECT count(*) FILTER (WHERE recovered) FROM f WHERE f.run_id = c.run_id), 0) AS BIGINT) AS recovered
FROM c LEFT JOIN ingest_runs r USING (run_id)
GROUP BY c.run_id, r.state, r.started_at, r.ended_at
"""


FLATTEN_PAGES_SQL = f"""
SELECT run_id, entity_type, seed_url, page_no, fetched_at, CAST(pos AS INTEGER) AS pos,
       CAST(json_extract(body, '$.results[' || pos || ']') AS VARCHAR) AS record_json
FROM (SELECT *, unnest(range(CAST(json_array_length(CASE WHEN json_valid(body) THEN body END, '$.results') AS BIGINT))) AS pos
      FROM (SELECT DISTINCT * FROM feed_pages WHERE status_code = 200 AND run_id = {_LATEST_PEOPLE_RUN}))
"""

PAGE_FETCH_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_pages),
g AS (SELECT run_id, entity_type, seed_url,
             epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY run_id, seed_url ORDER BY fetched_at) AS gap
      FROM d)
SELECT run_id, entity_type, CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT seed_url) AS BIGINT) AS chains,
       round(avg(gap) / 1e6, 3) AS avg_gap_sec, max(gap) / 1e6 AS max_gap_sec
FROM g GROUP BY run_id, entity_type
"""
