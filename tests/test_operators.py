"""Operators checked against brute force on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmart.operators.dedupe import last_per_key
from feedmart.operators.sequence import drop_repeats
from feedmart.operators.sketches import approx_distinct, heavy_hitters
from feedmart.operators.surrogate import dense_positions


def _staging_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        key = 1 if rnd.random() < 0.35 else rnd.randint(2, 20)  # one hot key
        rows.append((i, "people", key, rnd.choice(['{"a": 1}', '{"a": 2}', "[]", "null"])))
    return rows


def test_drop_repeats_matches_plain_lag(spark):
    df = spark.createDataFrame(_staging_rows(), "staging_id long, entity_type string, source_id long, raw_json string")
    w = Window.partitionBy("entity_type", "source_id").orderBy("staging_id")
    plain = df.withColumn("p", F.lag("raw_json").over(w)).filter(
        F.col("p").isNull() | (F.col("p") != F.col("raw_json"))).drop("p")
    for width in (3, 17, 1 << 20):
        got = drop_repeats(df, ["entity_type", "source_id"], "staging_id", "raw_json", width)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_last_per_key_picks_greatest_order(spark):
    rows = [(k, o, f"v{k}-{o}") for k in range(5) for o in (3, 1, 2)]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = {r.k: r.v for r in last_per_key(df, ["k"], ["o"], count_as="n").collect()}
    assert got == {k: f"v{k}-3" for k in range(5)}


def test_dense_positions_ignore_partitioning(spark):
    keys = random.Random(3).sample(range(10**6), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 11):
        got = dense_positions(df.repartition(parts), ["k"], partitions=parts + 2).collect()
        assert {r.k: r.pos for r in got} == expected


def test_heavy_hitters_are_exact_keys_over_threshold(spark):
    rows = [("people", 1)] * 120 + [("people", 2)] * 15 + [("films", i) for i in range(865)]
    df = spark.createDataFrame(rows, "entity_type string, source_id long")
    got = {(r.entity_type, r.source_id): r.share for r in heavy_hitters(df, ["entity_type", "source_id"], 0.01).collect()}
    assert got == {("people", 1): 0.12, ("people", 2): 0.015}


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([("a", str(i % 90)) for i in range(500)], "g string, k string")
    assert approx_distinct(small, ["g"], "k", "n").first().n == 90.0
    big = spark.range(0, 50000).select(F.lit("b").alias("g"), F.col("id").cast("string").alias("k"))
    n = approx_distinct(big, ["g"], "k", "n").first().n
    assert abs(n - 50000) / 50000 < 0.05


def test_upsert_on_made_up_rows(spark):
    import datetime as dt

    from feedmart.operators.merge import upsert
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    target = spark.createDataFrame(
        [(10, 1, "Ada", "50", t0, t0), (11, 2, "Bo", "60", t0, t0), (15, 3, "Cy", None, t0, t0)],
        "id long, source_id long, name string, mass string, created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([(2, "Bo", None), (7, "Dee", "70"), (4, "Eli", "unknown")],
                                  "source_id long, name string, mass string")
    got = {r.source_id: r for r in upsert(target, batch, ["name", "mass"],
                                          F.lit(t1).cast("timestamp_ntz"), with_action=True).collect()}
    assert got[1].action == "retain" and got[1].updated_at == t0 and got[1].mass == "50"
    assert got[2].action == "update" and got[2].mass is None  # an incoming null overwrites
    assert (got[2].id, got[2].created_at, got[2].updated_at) == (11, t0, t1)
    assert (got[4].id, got[7].id) == (16, 17)  # new keys above the old maximum, in key order
    assert got[4].created_at == got[4].updated_at == t1
