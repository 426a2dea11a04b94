"""Marts: a hand-checked ten-character case, edge cases, and the SQL statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from feedmart import jobs
from feedmart.plans import marts
from feedmart.specs import PEOPLE
from tests.conftest import duck
from tests.helpers import assert_same_rows

RUN_TS = dt.datetime(2024, 1, 2)

# Ten made-up characters with hand-derived mart results.
GOLDEN = [
    (1, "Ada", "172", "77", "blue", "female"),
    (2, "Bo", "96", "32", "red", "n/a"),
    (3, "Cy", "202", "136", "yellow", "male"),
    (4, "Dee", "150", "49", "brown", "female"),
    (5, "Eli", "175", "1,358", "orange", "unknown"),
    (6, "Fay", "unknown", "unknown", "unknown", "none"),
    (7, "Gus", "202", "78.25", "blue", "male"),
    (8, "Hal", None, None, None, None),
    (9, "Ivo", "66", "unknown", "red, blue", "male"),
    (10, "Zoë", "180", "80", "blue", None),
]


def people_df(spark, rows):
    full = [(i, sid, name, h, m, None, None, eye, None, g, None, RUN_TS, RUN_TS)
            for i, (sid, name, h, m, eye, g) in enumerate(rows, start=100)]
    return spark.createDataFrame(full, PEOPLE.schema)


def test_gender_profile_golden(spark):
    got = marts.gender_profile(people_df(spark, GOLDEN), RUN_TS)
    assert_same_rows(got, [
        ("male", 3, D("156.67"), D("107.13"), D("66.00"), D("202.00"), RUN_TS),
        ("female", 2, D("161.00"), D("63.00"), D("150.00"), D("172.00"), RUN_TS),
        ("n/a", 1, D("96.00"), D("32.00"), D("96.00"), D("96.00"), RUN_TS),
        ("none", 1, None, None, None, None, RUN_TS),
        ("unknown", 1, D("175.00"), D("1358.00"), D("175.00"), D("175.00"), RUN_TS),
    ])


def test_leaderboards_golden(spark):
    got = marts.character_leaderboards(people_df(spark, GOLDEN), RUN_TS).drop("updated_at")
    assert_same_rows(got, [
        ("tallest", 1, "Cy", D("202.00"), "male"), ("tallest", 2, "Gus", D("202.00"), "male"),
        ("tallest", 3, "Zoë", D("180.00"), None), ("tallest", 4, "Eli", D("175.00"), "unknown"),
        ("tallest", 5, "Ada", D("172.00"), "female"),
        ("heaviest", 1, "Eli", D("1358.00"), "unknown"), ("heaviest", 2, "Cy", D("136.00"), "male"),
        ("heaviest", 3, "Zoë", D("80.00"), None), ("heaviest", 4, "Gus", D("78.25"), "male"),
        ("heaviest", 5, "Ada", D("77.00"), "female"),
        ("shortest", 1, "Ivo", D("66.00"), "male"), ("shortest", 2, "Bo", D("96.00"), "n/a"),
        ("shortest", 3, "Dee", D("150.00"), "female"), ("shortest", 4, "Ada", D("172.00"), "female"),
        ("shortest", 5, "Eli", D("175.00"), "unknown"),
    ])


def test_eye_color_golden(spark):
    got = marts.eye_color_shares(people_df(spark, GOLDEN), RUN_TS).drop("updated_at")
    assert_same_rows(got, [("blue", 3, D("37.50")), ("brown", 1, D("12.50")), ("orange", 1, D("12.50")),
                           ("red", 1, D("12.50")), ("red, blue", 1, D("12.50")), ("yellow", 1, D("12.50"))])


def test_ranks_are_dense_and_short_boards(spark):
    rows = [(1, "A", "10", "unknown", "x", "f"), (2, "B", "unknown", "5", "x", "m")]
    got = marts.character_leaderboards(people_df(spark, rows), RUN_TS).collect()
    assert sorted((r.category, r.rank) for r in got) == [("heaviest", 1), ("shortest", 1), ("tallest", 1)]


def test_empty_people_gives_empty_marts(spark):
    empty = people_df(spark, [])
    assert marts.gender_profile(empty, RUN_TS).count() == 0
    assert marts.character_leaderboards(empty, RUN_TS).count() == 0
    assert marts.eye_color_shares(empty, RUN_TS).count() == 0


@pytest.mark.parametrize("height", ["n/a", "", "Unknown", "1,358"])
def test_bad_height_fails_the_mart(spark, height):
    rows = GOLDEN + [(11, "Odd", height, "50", "blue", "male")]
    with pytest.raises(Exception, match="not a decimal number"):
        marts.gender_profile(people_df(spark, rows), RUN_TS).collect()


def test_value_beyond_storage_fails(spark):
    rows = GOLDEN + [(11, "Big", "170", "100000000", "blue", "male")]
    with pytest.raises(Exception):
        marts.character_leaderboards(people_df(spark, rows), RUN_TS).collect()


def test_bad_value_in_dropped_row_is_ignored(spark):
    rows = GOLDEN + [(11, "NoGender", "n/a", "n/a", "blue", None)]
    assert marts.gender_profile(people_df(spark, rows), RUN_TS).count() == 5


def test_profile_by_gender_equals_gender_mart(spark, small):
    a = jobs.profile_by_category(spark, small, "gender")
    b = jobs.gender_profile(spark, small).drop("updated_at").withColumnRenamed("gender", "category")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_share_by_eye_color_equals_eye_mart(spark, small):
    a = jobs.share_by_category(spark, small, "eye_color")
    b = jobs.eye_color_shares(spark, small).drop("updated_at").withColumnRenamed("eye_color", "category")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job,sql", [
    (jobs.gender_profile, marts.GENDER_PROFILE_SQL),
    (jobs.character_leaderboards, marts.CHARACTER_LEADERBOARDS_SQL),
    (jobs.eye_color_shares, marts.EYE_COLOR_SHARES_SQL),
    (jobs.measure_top_k, marts.LIGHTEST_10_SQL),
    (jobs.profile_by_category, marts.PROFILE_BY_EYE_COLOR_SQL),
    (jobs.share_by_category, marts.SHARE_BY_HAIR_COLOR_SQL),
    (jobs.read_leaderboard, marts.READ_HEAVIEST_BOARD_SQL),
    (jobs.planet_climate_profile, marts.PLANET_CLIMATE_PROFILE_SQL),
])
def test_marts_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small).execute(sql).fetchall())


def test_read_leaderboard_unknown_category(spark, small):
    assert jobs.read_leaderboard(spark, small, "lightest").count() == 0
    rows = jobs.read_leaderboard(spark, small, "tallest").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]


def test_marts_plan_has_no_python_and_no_global_window(spark, small):
    people = spark.read.parquet(f"{small}/people.parquet")
    for df in (marts.gender_profile(people, RUN_TS), marts.eye_color_shares(people, RUN_TS),
               marts.character_leaderboards(people, RUN_TS)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
        assert "TakeOrderedAndProject" in plan or "HashAggregate" in plan or "SortAggregate" in plan


def test_group_counts_add_up(spark, small):
    people = spark.read.parquet(f"{small}/people.parquet")
    profile = marts.gender_profile(people, RUN_TS)
    assert profile.agg({"total_count": "sum"}).first()[0] == people.filter("gender IS NOT NULL").count()
    shares = marts.eye_color_shares(people, RUN_TS)
    known = people.filter("eye_color IS NOT NULL AND eye_color <> 'unknown'").count()
    assert shares.agg({"total_count": "sum"}).first()[0] == known


def test_marts_do_not_depend_on_partitioning(spark, small):
    people = spark.read.parquet(f"{small}/people.parquet")
    for build in (marts.gender_profile, marts.character_leaderboards, marts.eye_color_shares):
        a = build(people, RUN_TS)
        b = build(people.repartition(7, "name"), RUN_TS)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
