"""Questions about the people table and the planets they come from.

Lookups push their equality filter into the Parquet scan. Joins against planets
first reduce planets to one row per natural key (so a repeated planet key can never
multiply people rows), then let adaptive execution choose the strategy: planets is
broadcast when it turns out small at runtime, and otherwise a sort-merge join with
skew splitting absorbs a homeworld that holds a large share of people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.json import to_json_keep_nulls
from feedmart.functions.measures import bad_measure_text, parse_height, parse_mass
from feedmart.functions.rounding import exact_mean_2dp
from feedmart.operators.dedupe import last_per_key
from feedmart.specs import PEOPLE_ATTRIBUTES

PEOPLE_LOOKUP_COLUMNS = ["id", "source_id", "name", "height", "mass", "gender"]
PLANET_LOOKUP_COLUMNS = ["id", "source_id", "name", "climate", "terrain", "population"]


def people_listing(people: DataFrame) -> DataFrame:
    """Name, height, mass and gender of every character, as stored."""
    return people.select("name", "height", "mass", "gender")


def first_name_by_id(rows: DataFrame) -> Column:
    """Name of the row with the smallest id, as a one-value subquery."""
    return rows.select(F.min_by("name", "id")).scalar()


def people_by_name(people: DataFrame, name) -> DataFrame:
    """Characters whose name equals ``name`` exactly."""
    return people.filter(F.col("name") == name).select(*PEOPLE_LOOKUP_COLUMNS)


def planets_by_name(planets: DataFrame, name) -> DataFrame:
    """Planets whose name equals ``name`` exactly."""
    return planets.filter(F.col("name") == name).select(*PLANET_LOOKUP_COLUMNS)


def planet_per_key(planets: DataFrame, columns: list[str]) -> DataFrame:
    """One planets row per source_id (the latest written), with the given columns."""
    slim = planets.select("source_id", *columns, "updated_at", "id")
    return last_per_key(slim, ["source_id"], ["updated_at", "id"]).select("source_id", *columns)


def people_with_homeworld(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Every character with the name, climate and terrain of its homeworld.

    A planet's source_id is unique, so planets are joined as they are. Nothing stands
    between the shuffle and the join, and Spark can split a crowded homeworld.
    """
    worlds = planets.select(
        F.col("source_id").alias("homeworld_id"), F.col("name").alias("planet_name"),
        "climate", "terrain")
    base = people.select("source_id", "name", "gender", "homeworld_id")
    return base.join(worlds, "homeworld_id", "left").select(
        "source_id", "name", "gender", "homeworld_id", "planet_name", "climate", "terrain")


def dangling_homeworlds(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Characters whose homeworld id matches no planet."""
    linked = people.filter(F.col("homeworld_id").isNotNull()).select("source_id", "homeworld_id")
    keys = planets.select(F.col("source_id").alias("homeworld_id"))
    return linked.join(keys, "homeworld_id", "left_anti").select("source_id", "homeworld_id")


def homeworld_profile(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Per homeworld: planet name, resident count and exact mean known height.

    People are aggregated first (partial aggregation absorbs a crowded homeworld), so
    the join sees one row per homeworld.
    """
    grouped = people.filter(F.col("homeworld_id").isNotNull()).select(
        "homeworld_id", parse_height(F.col("height")).alias("h")
    ).groupBy("homeworld_id").agg(F.count(F.lit(1)).alias("resident_count"),
                                  F.sum("h").alias("sum_h"), F.count("h").alias("n_h"))
    names = planet_per_key(planets, ["name"]).select(
        F.col("source_id").alias("homeworld_id"), F.col("name").alias("planet_name"))
    return grouped.join(names, "homeworld_id", "left").select(
        "homeworld_id", "planet_name", F.col("resident_count").cast("bigint"),
        exact_mean_2dp(F.col("sum_h"), F.col("n_h")).alias("avg_height"))


def parse_measures(people: DataFrame) -> DataFrame:
    """Height and mass of every character as exact numbers; bad text fails the job."""
    return people.select("source_id", parse_height(F.col("height")).cast("decimal(24,6)").alias("height_value"),
                         parse_mass(F.col("mass")).cast("decimal(24,6)").alias("mass_value"))


def measure_parse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Measure texts that would abort a mart build, per table and column, with counts."""
    parts = []
    for table, rows in tables.items():
        for column, strip in (("height", False), ("mass", True)):
            bad = rows.filter(bad_measure_text(F.col(column), strip)).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("value"))
            parts.append(bad)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def recent_changes_since(people: DataFrame, days: int = 30) -> Column:
    """``days`` before the latest write to people, as a one-value subquery."""
    latest = people.select(F.max("updated_at")).scalar()
    return latest - F.make_dt_interval(F.lit(days))


def incremental_people_export(people: DataFrame, since) -> DataFrame:
    """People rows written strictly after ``since``."""
    return people.filter(F.col("updated_at") > since)


EXPORT_FIELDS = ["source_id", *PEOPLE_ATTRIBUTES, "homeworld_id"]


def people_documents(people: DataFrame) -> DataFrame:
    """One JSON document per character; null fields kept, text unchanged."""
    return people.select("source_id", to_json_keep_nulls(F.struct(*EXPORT_FIELDS)).alias("doc"))


def approx_height_quantiles(people: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of known height per gender.

    ``percentile_approx`` keeps a mergeable quantile sketch per task; with the
    default accuracy the rank error is at most n / 10000.
    """
    rows = people.filter(F.col("gender").isNotNull()).select(
        "gender", parse_height(F.col("height")).alias("h")).filter(F.col("h").isNotNull())
    q = rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("h").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return q.select("gender", F.col("n").cast("bigint"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB). Parameters are derived the same way as in the jobs.

PEOPLE_LISTING_SQL = "SELECT name, height, mass, gender FROM people"

PEOPLE_BY_NAME_SQL = """
SELECT id, source_id, name, height, mass, gender FROM people
WHERE name = (SELECT arg_min(name, id) FROM people)
"""

PLANETS_BY_NAME_SQL = """
SELECT id, source_id, name, climate, terrain, population FROM planets
WHERE name = (SELECT arg_min(name, id) FROM planets)
"""

_PLANET_PER_KEY = """
(SELECT source_id, arg_max_null(name, (updated_at, id)) AS name,
        arg_max_null(climate, (updated_at, id)) AS climate, arg_max_null(terrain, (updated_at, id)) AS terrain
 FROM planets GROUP BY source_id)
"""

PEOPLE_WITH_HOMEWORLD_SQL = f"""
SELECT p.source_id, p.name, p.gender, p.homeworld_id, w.name AS planet_name, w.climate, w.terrain
FROM people p LEFT JOIN {_PLANET_PER_KEY} w ON p.homeworld_id = w.source_id
"""

DANGLING_HOMEWORLDS_SQL = """
SELECT source_id, homeworld_id FROM people p
WHERE homeworld_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM planets w WHERE w.source_id = p.homeworld_id)
"""

HOMEWORLD_PROFILE_SQL = f"""
WITH g AS (
  SELECT homeworld_id, count(*) AS resident_count,
         sum(CASE WHEN height IS NOT NULL AND height <> 'unknown'
                  THEN CAST(CAST(trim(height) AS DECIMAL(24,6)) * 1000000 AS HUGEINT) END) AS sh,
         count(CASE WHEN height IS NOT NULL AND height <> 'unknown' THEN 1 END) AS nh
  FROM people WHERE homeworld_id IS NOT NULL GROUP BY homeworld_id)
SELECT g.homeworld_id, w.name AS planet_name, CAST(resident_count AS BIGINT) AS resident_count,
  CAST(CAST(CASE WHEN nh > 0 THEN (CASE WHEN sh < 0 THEN -1 ELSE 1 END)
       * ((2 * abs(sh) + 10000 * nh) // (20000 * nh)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_height
FROM g LEFT JOIN {_PLANET_PER_KEY} w ON g.homeworld_id = w.source_id
"""

PARSE_MEASURES_SQL = """
SELECT source_id,
  CASE WHEN height IS NOT NULL AND height <> 'unknown' THEN CAST(trim(height) AS DECIMAL(24,6)) END AS height_value,
  CASE WHEN replace(mass, ',', '') <> 'unknown' THEN CAST(trim(replace(mass, ',', '')) AS DECIMAL(24,6)) END AS mass_value
FROM people
"""

_BAD = r"NOT regexp_matches({e}, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')"

MEASURE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n
        FROM {t} WHERE {e} IS NOT NULL AND {e} <> 'unknown' AND {_BAD.format(e=e)} GROUP BY {c}"""
    for t in ("people", "people_batch")
    for c, e in (("height", "height"), ("mass", "replace(mass, ',', '')")))

INCREMENTAL_PEOPLE_EXPORT_SQL = """
SELECT * FROM people
WHERE updated_at > (SELECT max(updated_at) - INTERVAL 30 DAY FROM people)
"""

EXPORT_PEOPLE_JSON_SQL = """
SELECT source_id, CAST(to_json({'source_id': source_id, 'name': name, 'height': height, 'mass': mass,
  'hair_color': hair_color, 'skin_color': skin_color, 'eye_color': eye_color, 'birth_year': birth_year,
  'gender': gender, 'homeworld_id': homeworld_id}) AS VARCHAR) AS doc
FROM people
"""
