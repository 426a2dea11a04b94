"""The raw staging history: append-only JSON payloads keyed by (entity_type, source_id).

Keys repeat freely and one key can hold a large share of all rows, so every per-key
result here is an aggregation with map-side combining (``max_by``, counts, sketches)
or the bucketed previous-row operator, never a plain per-key window.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.json import field_text, is_json_object
from feedmart.functions.keys import link_id, url_key, url_key_id
from feedmart.operators.dedupe import last_per_key
from feedmart.operators.sequence import DEFAULT_BUCKET_WIDTH, drop_repeats
from feedmart.operators.sketches import heavy_hitters
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.warehouse import Conflict, Warehouse
from feedmart.specs import PEOPLE_ATTRIBUTES, RAW_STAGING, RAW_STAGING_ARCHIVE

STAGING_COLUMNS = ["staging_id", "entity_type", "source_id", "raw_json", "loaded_at"]
KEY = ["entity_type", "source_id"]
PARTITION_BY = ["entity_type"]

# Fields read from a staged person payload.
PERSON_RECORD = ", ".join(f"{f} string" for f in (*PEOPLE_ATTRIBUTES, "homeworld", "url"))
PERSON_RECORD_SCHEMA = f"struct<{PERSON_RECORD}>"


def latest_payload_per_key(staging: DataFrame) -> DataFrame:
    """Per key: the row with the greatest staging_id, and how many versions it has."""
    latest = last_per_key(staging.select(*STAGING_COLUMNS), KEY, ["staging_id"], count_as="versions")
    return latest.select("entity_type", "source_id", "staging_id", "raw_json", "loaded_at",
                         F.col("versions").cast("bigint"))


def dedupe_staging(staging: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Drop deliveries whose payload equals the previous version of the same key."""
    return drop_repeats(staging.select(*STAGING_COLUMNS), KEY, "staging_id", "raw_json",
                        bucket_width)


def staged_payload_lookup(staging: DataFrame, entity: str, keys: Iterable[int]) -> DataFrame:
    """Full history of the given keys of one entity (the filter reaches the scan)."""
    wanted = sorted(set(int(k) for k in keys))
    rows = staging.filter((F.col("entity_type") == entity) & F.col("source_id").isin(wanted))
    return rows.select("staging_id", "source_id", "loaded_at", "raw_json")


def archive_staging(warehouse: Warehouse, cutoff: Column) -> bool:
    """Move payloads that were loaded before ``cutoff`` and replaced since to the archive table.

    The newest payload of every key stays, however old it is, and so do rows without a load
    time. Both tables change in one commit, so a job that stops on the way has moved nothing,
    and one that runs again moves only what is left; False if that is nothing. If rows
    are staged meanwhile, the job starts over with them.
    """
    ensure_checkpoint_dir(warehouse.spark)
    row = [*KEY, "staging_id"]
    while True:
        try:
            with warehouse.together():
                staging = warehouse.read(RAW_STAGING.name, RAW_STAGING)
                newest = staging.groupBy(*KEY).agg(F.max("staging_id").alias("staging_id"))
                # rows are matched by their own id, so a key with very many versions is no hot spot
                replaced = staging.filter(F.col("loaded_at") < cutoff).select(*row).join(newest, row, "left_anti").distinct().checkpoint()
                warehouse.ensure(RAW_STAGING_ARCHIVE, PARTITION_BY)
                if replaced.isEmpty():
                    return False
                warehouse.extend(RAW_STAGING_ARCHIVE.name, staging.join(replaced, row, "left_semi"), RAW_STAGING_ARCHIVE, partition_by=PARTITION_BY)
                warehouse.publish(RAW_STAGING.name, staging.join(replaced, row, "left_anti"), PARTITION_BY, spec=RAW_STAGING)
            return True
        except Conflict:
            continue


def staging_daily_volume(staging: DataFrame) -> DataFrame:
    """Rows, distinct keys and payload bytes per load day and entity type."""
    day = F.to_date(F.col("loaded_at")).alias("day")
    return staging.groupBy(day, "entity_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("source_id").cast("bigint").alias("distinct_keys"),
        F.sum(F.octet_length("raw_json")).cast("bigint").alias("payload_bytes"))


def frequent_staging_keys(staging: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys taking at least ``min_share`` of all staged rows, with their share."""
    return heavy_hitters(staging, KEY, min_share).select("entity_type", "source_id", "share")


def latest_of_entity(staging: DataFrame, entity: str) -> DataFrame:
    """The latest staged row of every key of one entity type."""
    rows = staging.filter(F.col("entity_type") == entity).select("source_id", "staging_id", "raw_json")
    return last_per_key(rows, ["source_id"], ["staging_id"])


def staged_field_values(staging: DataFrame, entity: str, field: str) -> DataFrame:
    """One top-level field of every latest payload of an entity type."""
    latest = latest_of_entity(staging, entity)
    return latest.select("source_id", "staging_id", field_text(F.col("raw_json"), field).alias("value"))


def _person(raw: str = "raw_json"):
    return F.from_json(F.col(raw), PERSON_RECORD_SCHEMA)


def normalize_people(staging: DataFrame) -> DataFrame:
    """Latest staged people payloads as typed ten-column rows; unloadable ones left out."""
    latest = latest_of_entity(staging, "people")
    parsed = latest.select("staging_id", is_json_object(F.col("raw_json")).alias("obj"),
                           _person().alias("r"))
    keyed = parsed.filter(F.col("obj") & F.col("r.url").isNotNull() & F.col("r.name").isNotNull()).select(
        "staging_id", url_key_id(F.col("r.url")).alias("source_id"),
        *[F.col(f"r.{a}").alias(a) for a in PEOPLE_ATTRIBUTES],
        link_id(F.col("r.homeworld")).alias("homeworld_id"))
    keyed = keyed.filter(F.col("source_id").isNotNull())
    return last_per_key(keyed, ["source_id"], ["staging_id"]).select(
        "source_id", *PEOPLE_ATTRIBUTES, "homeworld_id")


def find_missing_required(staging: DataFrame) -> DataFrame:
    """Staged people payloads that cannot load: not a record, or url / name missing."""
    rows = staging.filter(F.col("entity_type") == "people").select(
        "staging_id", "source_id", is_json_object(F.col("raw_json")).alias("obj"), _person().alias("r"))
    problems = F.when(~F.col("obj"), F.array(F.lit("payload"))).otherwise(
        F.filter(F.array(F.when(F.col("r.url").isNull(), F.lit("url")),
                         F.when(F.col("r.name").isNull(), F.lit("name"))), lambda x: x.isNotNull()))
    tagged = rows.select("staging_id", "source_id", problems.alias("p"))
    return tagged.filter(F.size("p") > 0).select("staging_id", "source_id", F.explode("p").alias("field"))


def parse_record_ids(staging: DataFrame) -> DataFrame:
    """Record key, integer id and homeworld id from each staged person payload."""
    rows = staging.filter(F.col("entity_type") == "people").select(
        "staging_id", F.col("source_id").alias("staged_id"),
        is_json_object(F.col("raw_json")).alias("obj"), _person().alias("r"))
    rows = rows.filter(F.col("obj") & F.col("r.url").isNotNull())
    sid = url_key_id(F.col("r.url"))
    return rows.select(
        "staging_id", url_key(F.col("r.url")).alias("record_key"), sid.alias("source_id"),
        link_id(F.col("r.homeworld")).alias("homeworld_id"),
        F.coalesce(sid == F.col("staged_id"), F.lit(False)).alias("key_matches"))


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

LATEST_PAYLOAD_PER_KEY_SQL = """
SELECT entity_type, source_id, max(staging_id) AS staging_id,
       arg_max_null(raw_json, staging_id) AS raw_json, arg_max_null(loaded_at, staging_id) AS loaded_at,
       CAST(count(*) AS BIGINT) AS versions
FROM raw_staging GROUP BY entity_type, source_id
"""

DEDUPE_STAGING_SQL = """
SELECT staging_id, entity_type, source_id, raw_json, loaded_at FROM (
  SELECT *, lag(raw_json) OVER w AS prev, row_number() OVER w AS k FROM raw_staging
  WINDOW w AS (PARTITION BY entity_type, source_id ORDER BY staging_id))
WHERE k = 1 OR raw_json IS DISTINCT FROM prev
"""

STAGED_PAYLOAD_LOOKUP_SQL = """
SELECT staging_id, source_id, loaded_at, raw_json FROM raw_staging
WHERE entity_type = 'people' AND source_id IN (1, 2, 3)
"""

ARCHIVE_STAGING_SQL = """
SELECT *, coalesce(loaded_at < (SELECT date_trunc('day', max(loaded_at)) FROM raw_staging), false)
          AND staging_id < max(staging_id) OVER (PARTITION BY entity_type, source_id) AS archived
FROM raw_staging
"""

STAGING_DAILY_VOLUME_SQL = """
SELECT CAST(loaded_at AS DATE) AS day, entity_type, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT source_id) AS BIGINT) AS distinct_keys,
       CAST(sum(strlen(raw_json)) AS BIGINT) AS payload_bytes
FROM raw_staging GROUP BY ALL
"""

FREQUENT_STAGING_KEYS_SQL = """
SELECT entity_type, source_id, count(*) / (SELECT count(*) FROM raw_staging) AS share
FROM raw_staging GROUP BY entity_type, source_id
HAVING count(*) / (SELECT count(*) FROM raw_staging) >= 0.01
"""

STAGED_FIELD_VALUES_SQL = """
SELECT source_id, max(staging_id) AS staging_id,
       json_extract_string(arg_max_null(raw_json, staging_id), '$.eye_color') AS value
FROM raw_staging WHERE entity_type = 'people' GROUP BY source_id
"""

_KEY = "regexp_extract(regexp_replace({u}, '/+$', ''), '[^/]*$')"
_KEY_ID = f"CASE WHEN regexp_matches({_KEY}, '^[0-9]+$') THEN TRY_CAST({_KEY} AS BIGINT) END"


def _key_id(expr: str) -> str:
    return _KEY_ID.format(u=expr)


PARSE_RECORD_IDS_SQL = f"""
WITH r AS (
  SELECT staging_id, source_id AS staged_id, json_extract_string(raw_json, '$.url') AS url,
         json_extract_string(raw_json, '$.homeworld') AS home
  FROM raw_staging WHERE entity_type = 'people' AND json_type(raw_json) = 'OBJECT')
SELECT staging_id, {_KEY.format(u='url')} AS record_key, {_key_id('url')} AS source_id,
       CASE WHEN home <> '' THEN {_key_id('home')} END AS homeworld_id,
       coalesce({_key_id('url')} = staged_id, false) AS key_matches
FROM r WHERE url IS NOT NULL
"""

FIND_MISSING_REQUIRED_SQL = """
WITH r AS (
  SELECT staging_id, source_id, json_type(raw_json) = 'OBJECT' AS obj,
         json_extract_string(raw_json, '$.url') AS url, json_extract_string(raw_json, '$.name') AS name
  FROM raw_staging WHERE entity_type = 'people')
SELECT staging_id, source_id, 'payload' AS field FROM r WHERE NOT obj
UNION ALL SELECT staging_id, source_id, 'url' FROM r WHERE obj AND url IS NULL
UNION ALL SELECT staging_id, source_id, 'name' FROM r WHERE obj AND name IS NULL
"""

NORMALIZE_PEOPLE_SQL = f"""
WITH latest AS (
  SELECT max(staging_id) AS staging_id, arg_max_null(raw_json, staging_id) AS raw_json
  FROM raw_staging WHERE entity_type = 'people' GROUP BY source_id),
r AS (
  SELECT staging_id, {_key_id("json_extract_string(raw_json, '$.url')")} AS source_id,
    {", ".join(f"json_extract_string(raw_json, '$.{a}') AS {a}" for a in PEOPLE_ATTRIBUTES)},
    json_extract_string(raw_json, '$.homeworld') AS home
  FROM latest
  WHERE json_type(raw_json) = 'OBJECT' AND json_extract_string(raw_json, '$.url') IS NOT NULL
    AND json_extract_string(raw_json, '$.name') IS NOT NULL)
SELECT source_id, {", ".join(f"arg_max_null({a}, staging_id) AS {a}" for a in PEOPLE_ATTRIBUTES)},
       arg_max_null(CASE WHEN home <> '' THEN {_key_id('home')} END, staging_id) AS homeworld_id
FROM r WHERE source_id IS NOT NULL GROUP BY source_id
"""
