"""Warehouse maintenance: creating missing tables and refreshing the marts.

A refresh pins one version of people, rebuilds each mart from it and publishes each
mart atomically. A mart whose build fails keeps its previous contents; the refresh
still rebuilds the others and then reports the failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.plans import marts
from feedmart.plans.ingest import counted_sql, ingest_sql, land_run, landing_sql, latest_run_sql, load_run, records_sql
from feedmart.plans.staging import PARTITION_BY
from feedmart.sources.warehouse import Warehouse
from feedmart.specs import (
    DM_EYE_COLOR_STATS, DM_GENDER_STATS, DM_TOP_CHARACTERS, MART_TABLES, PEOPLE, PLANETS, RAW_STAGING,
    WAREHOUSE_TABLES, TableSpec,
)

PARTITIONING = {RAW_STAGING.name: PARTITION_BY}


class MartRefreshError(RuntimeError):
    """Raised after a refresh in which at least one mart could not be rebuilt."""


def ensure_tables(warehouse: Warehouse, tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Create each missing table empty; report whether it existed and its row count."""
    existed = {t.name: warehouse.ensure(t, PARTITIONING.get(t.name)) for t in tables}
    parts = [warehouse.read(t.name, t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t.name).alias("table_name"), F.lit(existed[t.name]).alias("existed"),
        F.col("row_count").cast("bigint")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MART_BUILDERS = {
    DM_GENDER_STATS.name: (DM_GENDER_STATS, marts.gender_profile),
    DM_TOP_CHARACTERS.name: (DM_TOP_CHARACTERS, marts.character_leaderboards),
    DM_EYE_COLOR_STATS.name: (DM_EYE_COLOR_STATS, marts.eye_color_shares),
}


def refresh_marts(warehouse: Warehouse, run_ts) -> DataFrame:
    """Rebuild the three marts from the current people version; report row counts."""
    for spec in MART_TABLES:
        warehouse.ensure(spec)
    pinned = warehouse.current_version(PEOPLE.name)
    people = warehouse.read(PEOPLE.name, PEOPLE, version=pinned)
    failures = {}
    for name, (spec, build) in MART_BUILDERS.items():
        try:
            warehouse.publish(name, build(people, run_ts), spec=spec)
        except Exception as exc:  # the mart keeps its previous version
            failures[name] = str(exc).splitlines()[0]
    if failures:
        raise MartRefreshError(f"marts not rebuilt (previous contents kept): {failures}")
    parts = [warehouse.read(name, spec).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("mart"), F.col("row_count").cast("bigint"))
        for name, (spec, _) in MART_BUILDERS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_warehouse(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, run_id: int, run_ts) -> DataFrame:
    """Ingest a run's people and planets, rebuild the marts, and report what each step handled.

    Both entities are landed and checked before either table changes. Each table's report is
    saved with its new version. All tables change in one commit, or none does.
    """
    with warehouse.together():
        return _refreshed(warehouse, pages, runs, run_id, run_ts)


def _refreshed(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, run_id: int, run_ts) -> DataFrame:
    entities = (PEOPLE, PLANETS)
    landed = {spec.name: land_run(warehouse, pages, runs, run_id, spec) for spec in entities}
    steps = ("fetched", "landed", "transformed", "loaded")
    parts = []
    for spec in entities:
        counts = load_run(warehouse, warehouse.read(spec.name, spec), spec, run_id, run_ts, landed[spec.name]).counts
        parts.append(warehouse.read(spec.name, spec).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), *[F.lit(counts[s]).cast("bigint").alias(s) for s in steps], "row_count"))
    built = refresh_marts(warehouse, run_ts).select(
        F.col("mart").alias("table_name"), *[F.lit(None).cast("bigint").alias(s) for s in steps], "row_count")
    return parts[0].unionByName(parts[1]).unionByName(built)


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the given tables exist, the three marts are created empty.

ENSURE_TABLES_SQL = """
SELECT 'people' AS table_name, true AS existed, CAST(count(*) AS BIGINT) AS row_count FROM people
UNION ALL SELECT 'planets', true, CAST(count(*) AS BIGINT) FROM planets
UNION ALL SELECT 'raw_staging', true, CAST(count(*) AS BIGINT) FROM raw_staging
UNION ALL SELECT 'dm_gender_stats', false, CAST(0 AS BIGINT)
UNION ALL SELECT 'dm_top_characters', false, CAST(0 AS BIGINT)
UNION ALL SELECT 'dm_eye_color_stats', false, CAST(0 AS BIGINT)
"""


def _count_sql(sql: str) -> str:
    return f"SELECT CAST(count(*) AS BIGINT) FROM ({sql})"


REFRESH_MARTS_SQL = f"""
SELECT 'dm_gender_stats' AS mart, ({_count_sql(marts.GENDER_PROFILE_SQL)}) AS row_count
UNION ALL SELECT 'dm_top_characters', ({_count_sql(marts.CHARACTER_LEADERBOARDS_SQL)})
UNION ALL SELECT 'dm_eye_color_stats', ({_count_sql(marts.EYE_COLOR_SHARES_SQL)})
"""

_RUN = latest_run_sql("people")


def _entity_report_sql(spec: TableSpec) -> str:
    own = f"entity_type = '{spec.name}' AND run_id = {_RUN}"
    fetched = f"(SELECT count(*) FROM {records_sql(own).replace('FROM feed_pages', 'FROM (SELECT DISTINCT * FROM feed_pages)')})"
    keys = f"(SELECT count(*) FROM {landing_sql(counted_sql(spec, _RUN))})"
    return (f"SELECT '{spec.name}' AS table_name, {fetched} AS fetched, {fetched} AS landed, {keys} AS transformed, "
            f"{keys} AS loaded, ({_count_sql(ingest_sql(spec, _RUN))}) AS row_count")


REFRESH_WAREHOUSE_SQL = f"""
WITH new_people AS ({ingest_sql(PEOPLE, _RUN)})
{_entity_report_sql(PEOPLE)} UNION ALL {_entity_report_sql(PLANETS)}
UNION ALL SELECT 'dm_gender_stats', NULL, NULL, NULL, NULL, count(DISTINCT gender) FROM new_people
UNION ALL SELECT 'dm_top_characters', NULL, NULL, NULL, NULL,
  2 * least(5, count(nullif(height, 'unknown'))) + least(5, count(nullif(replace(mass, ',', ''), 'unknown'))) FROM new_people
UNION ALL SELECT 'dm_eye_color_stats', NULL, NULL, NULL, NULL, count(DISTINCT nullif(eye_color, 'unknown')) FROM new_people
"""

PUBLISH_TABLE_VERSION_SQL = "SELECT * FROM people"
