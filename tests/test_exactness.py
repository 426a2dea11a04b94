"""Hand-worked cases: measures with many digits, odd page bodies, rare keys, and shared landings."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedmart.functions.json import page_problem
from feedmart.operators.profile import grouped_profile
from feedmart.operators.sketches import heavy_hitters
from feedmart.plans import ingest, marts
from feedmart.sources.pages import  read_chains
from feedmart.specs import INPUT_TABLES, PEOPLE, PLANETS


def run_ts():
    return F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz")


def people(spark, heights):
    return spark.createDataFrame([(i, f"n{i}", h, None, "g") for i, h in enumerate(heights)],
                                 "source_id bigint, name string, height string, mass string, gender string")


def test_measures_keep_all_digits(spark):
    top = marts.measure_top_k(people(spark, ["180.0000001", "180.0000002"]), "height", "desc", 2).collect()
    assert [r.source_id for r in top] == [1, 0]
    row = grouped_profile(people(spark, ["0.0049999999", "0.0049999999"]), "gender").first()
    assert (row.avg_height, row.max_height) == (Decimal("0.00"), Decimal("0.00"))
    row = grouped_profile(people(spark, ["-0.005", "-0.005"]), "gender").first()
    assert row.avg_height == Decimal("-0.01")
    assert [r.source_id for r in marts.measure_top_k(people(spark, ["1e19", "7", "8"]), "height", "asc", 2).collect()] == [1, 2]


def test_text_after_the_document_is_malformed(spark):
    bodies = {'{"results": []}': None, '{"results": []} tail': "malformed", '{"results": []}{"results": []}': "malformed",
              '{"results": [], "a": 1, "a": 2}': None, '{"results": []}, 1': "malformed",
              '{"results": []}] tail': "malformed", '{"results": []}, 1] tail': "malformed", '{"results": []}, "a": 1': "malformed", "": "malformed", "[]": "no results", ' {"results": []}\n': None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", page_problem(F.col("body")).alias("p"))
    assert {r.body: r.p for r in rows.collect()} == bodies


def test_rare_key_is_found(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") == 7, -1).otherwise(F.col("id") % 10).alias("k"))
    found = {r.k: r.share for r in heavy_hitters(rows, ["k"], 4e-5).collect()}
    assert found[-1] == 5e-5 and len(found) == 11


def record(entity, key, **fields):
    return {"name": f"{entity} {key}", "url": f"https://api.example.test/{entity}/{key}/"} | fields


def feed(spark, rows):
    """Page rows from (run, entity, records)."""
    pages = [(run, entity, f"https://api.example.test/{entity}/", 1, f"https://api.example.test/{entity}/", dt.datetime(2026, 1, run), 200,
              json.dumps({"next": None, "results": records})) for run, entity, records in rows]
    return spark.createDataFrame(pages, INPUT_TABLES["feed_pages"].schema)


def run_log(spark, ids):
    return spark.createDataFrame([(i, "ingest", dt.datetime(2026, 1, i), None, "success") for i in ids], INPUT_TABLES["ingest_runs"].schema)


def names(warehouse, spec):
    return sorted(r.name for r in warehouse.read(spec.name, spec).collect())


def test_landing_history(spark):
    pages = feed(spark, [(2, "people", [record("people", 1, mass="2")]), (1, "people", [record("people", 1), record("people", "01"), record("people", 1)])])
    found = ingest.landing_history_by_key(pages.union(pages), run_log(spark, [1, 2]), "people", "1").collect()
    assert [(r.version, r.run_id, json.loads(r.raw_json).get("mass")) for r in found] == [(1, 1, None), (2, 1, None), (3, 2, "2")]


def test_many_chains_share_a_task(spark):
    """A made-up API of 500 empty pages."""
    seeds = [("people", f"https://host/{i}") for i in range(500)]
    fetched = read_chains(spark, seeds, lambda url: (200, '{"results": []}'), retries=0)
    assert fetched.rdd.getNumPartitions() <= 16 * spark.sparkContext.defaultParallelism
    assert {(r.seed_url, r.status_code) for r in fetched.collect()} == {(url, 200) for _, url in seeds}
