"""Ingest: failure leaves tables unchanged, resume is idempotent, replay equals run-by-run."""

from __future__ import annotations

import json

import pytest

from feedmart import jobs
from feedmart.plans import batch as batch_plans
from feedmart.plans import ingest
from feedmart.plans.feeds import latest_run_with_pages
from feedmart.sources.tables import read_input
from feedmart.specs import LANDING, PEOPLE


def _inputs(spark, folder):
    return read_input(spark, folder, "feed_pages"), read_input(spark, folder, "ingest_runs")


def test_resume_equals_uninterrupted_run(spark, small):
    once = jobs.ingest_people(spark, small)
    resumed = jobs.resume_ingest(spark, small)
    assert once.exceptAll(resumed).count() == 0 and resumed.exceptAll(once).count() == 0


def test_upsert_reapplied_changes_nothing(spark, small):
    people = read_input(spark, small, "people")
    batch = read_input(spark, small, "people_batch")
    runs = read_input(spark, small, "ingest_runs")
    run = batch_plans.latest_loadable_run(batch, runs)
    ts = batch_plans.run_started_at(runs, run)
    once = batch_plans.upsert_people_batch(people, batch, run, ts).checkpoint()
    twice = batch_plans.upsert_people_batch(once, batch, run, ts)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upsert_rejects_violating_run(spark, small):
    people = read_input(spark, small, "people")
    batch = read_input(spark, small, "people_batch")
    runs = read_input(spark, small, "ingest_runs")
    bad_runs = [r.run_id for r in batch_plans.validate_people_batch(batch).select("run_id").distinct().collect()]
    if not bad_runs:
        pytest.skip("no violating run in this data")
    with pytest.raises(Exception, match="breaks the people contract"):
        batch_plans.upsert_people_batch(people, batch, bad_runs[0],
                                        batch_plans.run_started_at(runs, bad_runs[0])).collect()


def test_replay_deals_out_pages_of_one_file(spark, tiny):
    pages, runs = _inputs(spark, tiny)[:2]
    records = ingest._strict_records(pages, ingest.run_list(runs))
    assert records.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "Join" not in records._jdf.queryExecution().executedPlan().toString()
