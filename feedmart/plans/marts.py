"""Reporting marts over the people table.

* gender profile: per gender, count, exact mean height and mass, height range;
* leaderboards: the five tallest, heaviest and shortest characters, stacked;
* eye-colour shares: per known eye colour, count and percentage share.

Each builder is a pure ``people -> DataFrame`` plan stamped with one ``run_ts`` passed
in by the caller, so all boards of one refresh share the same time. The SQL constants
state the same results for DuckDB, over the input tables as views, with the refresh
time taken as the start of the latest successful mart run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.profile import grouped_profile
from feedmart.operators.ranking import BOARDS, measure_candidates, top_k
from feedmart.operators.shares import share_by_value
from feedmart.functions.measures import strict_decimal, to_money
from feedmart.functions.rounding import exact_mean_2dp, round_2dp

CATEGORY_COLUMNS = ("hair_color", "skin_color", "eye_color", "birth_year", "gender")


def as_timestamp(value: Column | dt.datetime | str) -> Column:
    """A refresh time as a ``timestamp_ntz`` column."""
    col = value if isinstance(value, Column) else F.lit(value)
    return col.cast("timestamp_ntz")


def latest_mart_run_ts(runs: DataFrame) -> Column:
    """Start of the latest successful mart run, as a one-value subquery."""
    ok = runs.filter((F.col("dag_id") == "marts") & (F.col("state") == "success"))
    return ok.select(F.max("started_at")).scalar()


def profile_by_category(people: DataFrame, column: str) -> DataFrame:
    """Grouped profile of people by one text attribute."""
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"column must be one of {CATEGORY_COLUMNS}, not {column!r}")
    return grouped_profile(people, column, "category")


def gender_profile(people: DataFrame, run_ts) -> DataFrame:
    """The gender mart (``dm_gender_stats``)."""
    prof = grouped_profile(people, "gender", "gender")
    return prof.withColumn("updated_at", as_timestamp(run_ts))


def measure_top_k(people: DataFrame, measure: str, direction: str, k: int) -> DataFrame:
    """The k characters with the greatest or least known height or mass."""
    cands = measure_candidates(people, measure, ["source_id", "name", "gender"])
    best = top_k(cands, "value", direction, k)
    return best.select("rank", "source_id", "name", "gender", to_money(F.col("value")).alias("value"))


def leaderboard(people: DataFrame, board: str, run_ts, k: int = 5) -> DataFrame:
    """One board of the top-characters mart."""
    measure, direction = BOARDS[board]
    cands = measure_candidates(people, measure, ["source_id", "name", "gender"])
    best = top_k(cands, "value", direction, k)
    return best.select(F.lit(board).alias("category"), "rank", "name",
                       to_money(F.col("value")).alias("value"), "gender",
                       as_timestamp(run_ts).alias("updated_at"))


def character_leaderboards(people: DataFrame, run_ts, k: int = 5) -> DataFrame:
    """Tallest, heaviest and shortest boards stacked (``dm_top_characters``)."""
    boards = [leaderboard(people, b, run_ts, k) for b in ("tallest", "heaviest", "shortest")]
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


def read_leaderboard(people: DataFrame, category: str, run_ts) -> DataFrame:
    """One board in rank order; an unknown category gives no rows."""
    if category not in BOARDS:
        return character_leaderboards(people, run_ts).limit(0)
    return leaderboard(people, category, run_ts).orderBy("rank")


def share_by_category(people: DataFrame, column: str, sentinel: str = "unknown") -> DataFrame:
    """Count and percentage share of each known value of one text attribute."""
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"column must be one of {CATEGORY_COLUMNS}, not {column!r}")
    return share_by_value(people, column, sentinel, "category")


def eye_color_shares(people: DataFrame, run_ts) -> DataFrame:
    """The eye-colour mart (``dm_eye_color_stats``)."""
    shares = share_by_value(people, "eye_color", "unknown", "eye_color")
    return shares.withColumn("updated_at", as_timestamp(run_ts))


# Texts meaning "not known" in planet measures.
PLANET_MISSING = ("unknown", "N/A")


def planet_climate_profile(planets: DataFrame) -> DataFrame:
    """Per known climate: planet count, exact mean and greatest known diameter.

    Climates are grouped by exact text; null and 'unknown' climates are left out. A
    diameter is known when it is not null, 'unknown' or 'N/A'; any other text must be
    a decimal number, or the job fails.
    """
    d = F.col("diameter")
    known = d.isNotNull() & ~d.isin(*PLANET_MISSING)
    rows = planets.filter(F.col("climate").isNotNull() & (F.col("climate") != "unknown")).select(
        "climate", F.when(known, strict_decimal(d, "diameter")).alias("d"))
    grouped = rows.groupBy("climate").agg(F.count(F.lit(1)).alias("planet_count"),
                                          F.sum("d").alias("s"), F.count("d").alias("n"),
                                          F.max("d").alias("mx"))
    return grouped.select("climate", F.col("planet_count").cast("bigint"),
                          exact_mean_2dp(F.col("s"), F.col("n"), "decimal(12,2)").alias("avg_diameter"),
                          round_2dp(F.col("mx"), "decimal(12,2)").alias("max_diameter"))


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the mart results. Measures become integers in
# millionths so every mean and share is computed and rounded exactly.

_RUN_TS = "(SELECT max(started_at) FROM ingest_runs WHERE dag_id = 'marts' AND state = 'success')"

_PROFILE_TEMPLATE = """
WITH p AS (
  SELECT {col} AS {out},
    CASE WHEN height IS NOT NULL AND height <> 'unknown'
         THEN CAST(CAST(trim(height) AS DECIMAL(24,6)) * 1000000 AS HUGEINT) END AS h,
    CASE WHEN replace(mass, ',', '') <> 'unknown'
         THEN CAST(CAST(trim(replace(mass, ',', '')) AS DECIMAL(24,6)) * 1000000 AS HUGEINT) END AS m
  FROM {table} WHERE {col} IS NOT NULL),
g AS (
  SELECT {out}, count(*) AS total_count, sum(h) AS sh, count(h) AS nh, sum(m) AS sm,
         count(m) AS nm, min(h) AS mnh, max(h) AS mxh
  FROM p GROUP BY {out})
SELECT {out}, CAST(total_count AS BIGINT) AS total_count,
  CAST(CAST(CASE WHEN nh > 0 THEN (CASE WHEN sh < 0 THEN -1 ELSE 1 END)
       * ((2 * abs(sh) + 10000 * nh) // (20000 * nh)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_height,
  CAST(CAST(CASE WHEN nm > 0 THEN (CASE WHEN sm < 0 THEN -1 ELSE 1 END)
       * ((2 * abs(sm) + 10000 * nm) // (20000 * nm)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_mass,
  CAST(CAST((CASE WHEN mnh < 0 THEN -1 ELSE 1 END) * ((abs(mnh) + 5000) // 10000) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS min_height,
  CAST(CAST((CASE WHEN mxh < 0 THEN -1 ELSE 1 END) * ((abs(mxh) + 5000) // 10000) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS max_height
  {extra}
FROM g
"""

GENDER_PROFILE_SQL = _PROFILE_TEMPLATE.format(
    table="people", col="gender", out="gender", extra=f", CAST({_RUN_TS} AS TIMESTAMP) AS updated_at")

PROFILE_BY_EYE_COLOR_SQL = _PROFILE_TEMPLATE.format(table="people", col="eye_color", out="category",
                                                    extra="")


def profile_sql(table: str, col: str, out: str) -> str:
    """Grouped-profile SQL over a table or CTE with people's columns, to follow other CTEs."""
    body = _PROFILE_TEMPLATE.format(table=table, col=col, out=out, extra="").strip()
    return ", " + body[len("WITH "):]

_BOARD_TEMPLATE = """
SELECT '{board}' AS category, CAST(rank AS INTEGER) AS rank, name,
       CAST(round(v, 2) AS DECIMAL(10,2)) AS value, gender, CAST({run_ts} AS TIMESTAMP) AS updated_at
FROM (
  SELECT name, gender, v, row_number() OVER (ORDER BY v {direction}, source_id) AS rank
  FROM (SELECT source_id, name, gender, CAST(trim({expr}) AS DECIMAL(24,6)) AS v
        FROM people WHERE {expr} IS NOT NULL AND {expr} <> 'unknown'))
WHERE rank <= 5
"""

_BOARD_EXPR = {"height": "height", "mass": "replace(mass, ',', '')"}


def _board_sql(board: str) -> str:
    measure, direction = BOARDS[board]
    return _BOARD_TEMPLATE.format(board=board, expr=_BOARD_EXPR[measure],
                                  direction=direction.upper(), run_ts=_RUN_TS)


TALLEST_TOP5_SQL = _board_sql("tallest")
HEAVIEST_TOP5_SQL = _board_sql("heaviest")
SHORTEST_TOP5_SQL = _board_sql("shortest")
CHARACTER_LEADERBOARDS_SQL = "\nUNION ALL\n".join(
    [TALLEST_TOP5_SQL, HEAVIEST_TOP5_SQL, SHORTEST_TOP5_SQL])
READ_HEAVIEST_BOARD_SQL = HEAVIEST_TOP5_SQL

LIGHTEST_10_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, source_id, name, gender, CAST(round(v, 2) AS DECIMAL(10,2)) AS value
FROM (
  SELECT source_id, name, gender, v, row_number() OVER (ORDER BY v ASC, source_id) AS rank
  FROM (SELECT source_id, name, gender, CAST(trim(replace(mass, ',', '')) AS DECIMAL(24,6)) AS v
        FROM people WHERE replace(mass, ',', '') IS NOT NULL AND replace(mass, ',', '') <> 'unknown'))
WHERE rank <= 10
"""

_SHARE_TEMPLATE = """
WITH g AS (
  SELECT {col} AS {out}, count(*) AS n FROM people
  WHERE {col} IS NOT NULL AND {col} <> 'unknown' GROUP BY {col}),
t AS (SELECT sum(n) AS total FROM g)
SELECT {out}, CAST(n AS BIGINT) AS total_count,
  CAST(CAST((20000 * n + total) // (2 * total) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS percentage
  {extra}
FROM g, t
"""

EYE_COLOR_SHARES_SQL = _SHARE_TEMPLATE.format(
    col="eye_color", out="eye_color", extra=f", CAST({_RUN_TS} AS TIMESTAMP) AS updated_at")
SHARE_BY_HAIR_COLOR_SQL = _SHARE_TEMPLATE.format(col="hair_color", out="category", extra="")

PLANET_CLIMATE_PROFILE_SQL = """
WITH p AS (
  SELECT climate, CASE WHEN diameter IS NOT NULL AND diameter NOT IN ('unknown', 'N/A')
                       THEN CAST(CAST(trim(diameter) AS DECIMAL(24,6)) * 1000000 AS HUGEINT) END AS d
  FROM planets WHERE climate IS NOT NULL AND climate <> 'unknown'),
g AS (SELECT climate, count(*) AS planet_count, sum(d) AS s, count(d) AS n, max(d) AS mx FROM p GROUP BY climate)
SELECT climate, CAST(planet_count AS BIGINT) AS planet_count,
  CAST(CAST(CASE WHEN n > 0 THEN (CASE WHEN s < 0 THEN -1 ELSE 1 END)
       * ((2 * abs(s) + 10000 * n) // (20000 * n)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2)) AS avg_diameter,
  CAST(CAST((CASE WHEN mx < 0 THEN -1 ELSE 1 END) * ((abs(mx) + 5000) // 10000) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2)) AS max_diameter
FROM g
"""
