"""Streams over files that arrive in several parts, including a restart in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmart.plans.staging import latest_payload_per_key
from feedmart.sources.tables import read_input
from feedmart.streaming.fetch_rate import stream_fetch_rate_windows
from feedmart.streaming.gender_profile import merge_people
from feedmart.streaming.ingest_pages import merge_landing_state, refresh_people, stream_ingest_pages
from feedmart.streaming.latest_payloads import stream_latest_payloads
from feedmart.plans.ingest import fetched_records, replayed_table
from feedmart.specs import PEOPLE


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``; returns the file folders in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    dirs = []
    for p in range(1, parts + 1):
        d = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(d)
        dirs.append(d)
    return dirs


def _arrive(dirs, inbox):
    os.makedirs(inbox, exist_ok=True)
    for d in dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(inbox, f"{os.path.basename(d)}-{f}"))


def test_merging_a_batch_does_not_sort_its_rows_again(spark, tiny):
    people, batch, runs = (read_input(spark, tiny, name) for name in ("people", "people_batch", "ingest_runs"))
    flags = batch.select("run_id").distinct().withColumn("bad", F.lit(0))
    merged = merge_people(people, people, batch, flags, batch.select("source_id").distinct(), runs)
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()


def test_refreshing_people_sorts_records_once(spark, tiny):
    people, pages, runs = (read_input(spark, tiny, name) for name in ("people", "feed_pages", "ingest_runs"))
    state = merge_landing_state(None, fetched_records(pages, runs.select("run_id"), None, "people")).checkpoint()
    touched = state.select(F.col("record_key").try_cast("bigint").alias("source_id")).dropna().distinct()
    refreshed = refresh_people(people, people, state, touched, runs, PEOPLE)
    assert "SortAggregate" not in refreshed._jdf.queryExecution().executedPlan().toString()
