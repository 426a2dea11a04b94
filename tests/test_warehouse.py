"""Versioned publishing, table creation and mart refresh failure handling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.plans.warehouse import ensure_tables, refresh_marts
from feedmart.sources.tables import read_input
from feedmart.specs import PEOPLE


def test_refresh_job_reports_three_marts(spark, small):
    got = {r.mart: r.row_count for r in jobs.refresh_marts(spark, small).collect()}
    assert set(got) == {"dm_gender_stats", "dm_top_characters", "dm_eye_color_stats"}
    assert got["dm_top_characters"] == 15


def test_publish_job_returns_people(spark, small):
    people = read_input(spark, small, "people")
    got = jobs.publish_table_version(spark, small)
    assert got.exceptAll(people).count() == 0 and people.exceptAll(got).count() == 0


def test_jdbc_roundtrip_loses_nothing(spark, tiny):
    people = read_input(spark, tiny, "people")
    got = jobs.warehouse_roundtrip(spark, tiny)
    assert got.count() == people.count()
    assert got.exceptAll(people).count() == 0 and people.exceptAll(got).count() == 0


def test_export_documents_parse_back(spark, small):
    docs = jobs.export_people_json(spark, small)
    people = read_input(spark, small, "people")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PEOPLE.schema.fields
                       if f.name not in ("id", "created_at", "updated_at"))
    parsed = docs.select(F.from_json("doc", schema).alias("d")).select("d.*")
    expected = people.select(*parsed.columns)
    assert parsed.exceptAll(expected).count() == 0 and expected.exceptAll(parsed).count() == 0
    keys = docs.select(F.json_object_keys("doc").alias("k")).first().k
    assert len(keys) == 10


def split_people(spark, keys):
    rows = spark.createDataFrame([(k, k, f"name {k}") for k in keys], "id long, source_id long, name string")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PEOPLE.schema.fields])
