"""Properties of queries whose results are approximate or free in form."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.plans import batch as batch_plans
from feedmart.plans import feeds
from feedmart.plans.staging import staged_field_values
from feedmart.sources.tables import read_input
from tests.conftest import duck


def test_surrogate_ids_are_new_unique_and_stable(spark, small):
    people = read_input(spark, small, "people")
    batch = read_input(spark, small, "people_batch")
    ids = batch_plans.assign_surrogate_ids(people, batch).checkpoint()
    rows = ids.collect()
    top = people.agg(F.max("id")).first()[0]
    existing = {r.id for r in people.select("id").collect()}
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.id > top and r.id not in existing for r in rows)
    again = batch_plans.assign_surrogate_ids(people.repartition(5), batch.repartition(3))
    assert {(r.source_id, r.id) for r in again.collect()} == {(r.source_id, r.id) for r in rows}
    grown = people.unionByName(ids.select("id", "source_id").join(
        batch.select("source_id", "name").dropDuplicates(["source_id"]), "source_id").select(
        "id", "source_id", "name", *[F.lit(None).cast(people.schema[c].dataType).alias(c)
                                     for c in people.columns if c not in ("id", "source_id", "name")]
    ).select(*people.columns))
    assert batch_plans.assign_surrogate_ids(grown, batch).count() == 0


def test_height_quantiles_are_close_in_rank(spark, small):
    got = {r.gender: r for r in jobs.approx_height_quantiles(spark, small).collect()}
    rows = duck(small).execute("""
        SELECT gender, CAST(trim(height) AS DOUBLE) AS h FROM people
        WHERE gender IS NOT NULL AND height IS NOT NULL AND height <> 'unknown'""").fetchall()
    by_gender = {}
    for g, h in rows:
        by_gender.setdefault(g, []).append(h)
    assert set(got) == set(by_gender)
    for g, values in by_gender.items():
        values.sort()
        n = len(values)
        assert got[g].n == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_distinct_key_estimates_are_close(spark, small):
    got = {(r.run_id, r.entity_type): r.distinct_keys for r in jobs.approx_distinct_keys_per_run(spark, small).collect()}
    exact = dict(((r[0], r[1]), r[2]) for r in duck(small).execute(f"""
        SELECT run_id, entity_type, count(DISTINCT k) FROM (
          SELECT run_id, entity_type,
                 regexp_extract(regexp_replace(json_extract_string(rec, '$.url'), '/+$', ''), '[^/]*$') AS k
          FROM (SELECT run_id, entity_type, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS rec
                FROM feed_pages WHERE status_code = 200 AND
                     coalesce((CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY', false)))
        WHERE k IS NOT NULL GROUP BY ALL""").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) / n <= 0.05


def test_flattened_records_parse_to_the_page_elements(spark, small):
    pages = read_input(spark, small, "feed_pages")
    runs = read_input(spark, small, "ingest_runs")
    run = feeds.latest_run_with_pages(pages, runs)
    got = {(r.seed_url, r.page_no, r.pos): json.loads(r.record_json)
           for r in feeds.flatten_pages(pages, run).collect()}
    want = {}
    for seed, page_no, body in duck(small).execute(
            f"SELECT DISTINCT seed_url, page_no, body FROM feed_pages WHERE run_id = {run} AND status_code = 200").fetchall():
        for pos, rec in enumerate(json.loads(body)["results"]):
            want[(seed, page_no, pos)] = rec
    assert got == want


def test_field_text_of_any_json_value(spark):
    # made-up payloads covering every JSON value kind
    rows = [(1, 10, "people", '{"f": "a\\"b ü"}'), (2, 11, "people", '{"f": [1, "ü", {"x": null}]}'),
            (3, 12, "people", '{"f": 1.5}'), (4, 13, "people", '{"f": true}'), (5, 14, "people", '{"g": 1}'),
            (6, 15, "people", '[1, 2]'), (7, 16, "people", '{"f": null}')]
    df = spark.createDataFrame(rows, "source_id long, staging_id long, entity_type string, raw_json string")
    got = {r.source_id: r.value for r in staged_field_values(df, "people", "f").collect()}
    assert got == {1: 'a"b ü', 2: '[1,"ü",{"x":null}]', 3: "1.5", 4: "true",
                   5: None, 6: None, 7: None}


def test_incremental_export_from_the_beginning(spark, small):
    people = read_input(spark, small, "people")
    everything = jobs.incremental_people_export(spark, small, since=F.lit("1970-01-01").cast("timestamp_ntz"))
    assert everything.count() == people.filter(F.col("updated_at").isNotNull()).count()


def test_loadable_runs_are_those_without_violations(spark, small):
    batch = read_input(spark, small, "people_batch")
    loadable = {r.run_id for r in batch_plans.loadable_runs(batch).collect()}
    violating = {r.run_id for r in batch_plans.validate_people_batch(batch).select("run_id").distinct().collect()}
    every = {r.run_id for r in batch.select("run_id").distinct().collect()}
    assert loadable == every - violating


def test_fetch_latency_with_narrow_buckets(spark, small):
    from tests.helpers import assert_same_rows
    pages = read_input(spark, small, "feed_pages")
    narrow = feeds.page_fetch_latency(pages, bucket_width_us=10_000_000)
    assert_same_rows(narrow, duck(small).execute(feeds.PAGE_FETCH_LATENCY_SQL).fetchall())
