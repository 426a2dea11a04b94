"""The staging tables: lookups that skip files, and archiving replaced payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart.functions.json import field_text
from feedmart.plans import staging
from feedmart.specs import RAW_STAGING, RAW_STAGING_ARCHIVE


def staged(spark, ids, keys=1000):
    """Made-up payloads; every key comes again with the next ``keys`` ids."""
    return ids.select(F.col("id").alias("staging_id"), F.lit("people").alias("entity_type"), (F.col("id") * 7919 % keys).alias("source_id"),
                      F.concat(F.lit('{"n": '), "id", F.lit("}")).alias("raw_json"),
                      (F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval((F.col("id") / keys).cast("int"))).alias("loaded_at"))


def rows_scanned(df) -> int:
    """How many rows a table scan has handed on, after it skipped row groups and pages."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), []
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if "AdaptiveSparkPlan" in node.nodeName():
            node = node.executedPlan()
        if node.nodeName().startswith("Scan"):
            found.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert found
    return sum(found)


@pytest.fixture()
def several_files(spark):
    """As with large tables, small ones are not put into a single file."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def archived_ids(warehouse):
    return sorted(r[0] for r in warehouse.read(RAW_STAGING_ARCHIVE.name, RAW_STAGING_ARCHIVE).select("staging_id").collect())


FIELDS = """{"it's": "a", "a.b[0]": "[1, 2]", "n": 123456789012345678901234567890.5, "o": {"x": [1, null, "é \\u00e9"]}, "l": [ 1, "b c" ],
             "t": true, "z": null, "?": "q", "N": 1.50, "e": ""}"""


@pytest.mark.parametrize("field,value", [
    ("it's", "a"), ("a.b[0]", "[1, 2]"), ("n", "123456789012345678901234567890.5"), ("o", '{"x":[1,null,"é é"]}'), ("l", '[1,"b c"]'),
    ("t", "true"), ("z", None), ("?", "q"), ("N", "1.50"), ("e", ""), ("absent", None), ("T", None)])
def test_any_field_is_read_exactly(spark, field, value):
    docs = spark.createDataFrame([(FIELDS,), ("[1]",), ("text",), (None,)], "doc string")
    assert [r[0] for r in docs.select(field_text(F.col("doc"), field)).collect()] == [value, None, None, None]
