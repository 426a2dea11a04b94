"""Declared schemas and contracts of the warehouse tables and the raw inputs.

One ``TableSpec`` drives reading, normalisation, contract checks and the upsert, so
``people`` and ``planets`` share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType, DataType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()


def schema(*cols: tuple[str, DataType]) -> StructType:
    """A nullable struct schema from (name, type) pairs."""
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """Schema plus the constraints a relational warehouse would enforce."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    # Entity tables only: the record fields copied into the table, and the record
    # field holding a link whose id fills a bigint column.
    attributes: tuple[str, ...] = ()
    links: dict[str, str] = field(default_factory=dict)
    # Columns by whose values single rows are looked up; files are laid out for that.
    lookup_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Text limits of the people table, in characters.
PEOPLE_LENGTHS = {
    "name": 255, "height": 20, "mass": 20, "hair_color": 50, "skin_color": 50,
    "eye_color": 50, "birth_year": 20, "gender": 20,
}

# Text limits of the planets table, in characters.
PLANETS_LENGTHS = {
    "name": 255, "rotation_period": 20, "orbital_period": 20, "diameter": 20,
    "climate": 100, "gravity": 100, "terrain": 255, "population": 50,
}

PEOPLE_ATTRIBUTES = ("name", "height", "mass", "hair_color", "skin_color", "eye_color",
                     "birth_year", "gender")
PLANETS_ATTRIBUTES = ("name", "rotation_period", "orbital_period", "diameter", "climate",
                      "gravity", "terrain", "population")

PEOPLE = TableSpec(
    name="people",
    schema=schema(("id", L), ("source_id", L), *[(a, S) for a in PEOPLE_ATTRIBUTES],
                  ("homeworld_id", L), ("created_at", TS), ("updated_at", TS)),
    key=("source_id",),
    required=("id", "source_id", "name"),
    lengths=PEOPLE_LENGTHS,
    attributes=PEOPLE_ATTRIBUTES,
    links={"homeworld_id": "homeworld"},
)

PLANETS = TableSpec(
    name="planets",
    schema=schema(("id", L), ("source_id", L), *[(a, S) for a in PLANETS_ATTRIBUTES],
                  ("created_at", TS), ("updated_at", TS)),
    key=("source_id",),
    required=("id", "source_id", "name"),
    lengths=PLANETS_LENGTHS,
    attributes=PLANETS_ATTRIBUTES,
)

RAW_STAGING = TableSpec(
    name="raw_staging",
    schema=schema(("staging_id", L), ("entity_type", S), ("source_id", L), ("raw_json", S),
                  ("loaded_at", TS)),
    key=("staging_id",),
    required=("staging_id", "entity_type", "source_id", "raw_json"),
    lengths={"entity_type": 50},
    lookup_by=("source_id",),
)
# Staged payloads that newer ones have replaced.
RAW_STAGING_ARCHIVE = replace(RAW_STAGING, name="raw_staging_archive")

PEOPLE_BATCH = TableSpec(
    name="people_batch",
    schema=schema(("run_id", L), ("seq", L), ("source_id", L),
                  *[(a, S) for a in PEOPLE_ATTRIBUTES], ("homeworld_id", L)),
    key=("run_id", "seq"),
    required=("run_id", "seq", "source_id", "name"),
    lengths=PEOPLE_LENGTHS,
)

FEED_PAGES = TableSpec(
    name="feed_pages",
    schema=schema(("run_id", L), ("entity_type", S), ("seed_url", S), ("page_no", I),
                  ("page_url", S), ("fetched_at", TS), ("status_code", I), ("body", S)),
)

INGEST_RUNS = TableSpec(
    name="ingest_runs",
    schema=schema(("run_id", L), ("dag_id", S), ("started_at", TS), ("ended_at", TS),
                  ("state", S)),
    key=("run_id",),
)

DM_GENDER_STATS = TableSpec(
    name="dm_gender_stats",
    schema=schema(("gender", S), ("total_count", L), ("avg_height", DecimalType(10, 2)),
                  ("avg_mass", DecimalType(10, 2)), ("min_height", DecimalType(10, 2)),
                  ("max_height", DecimalType(10, 2)), ("updated_at", TS)),
    key=("gender",),
    lengths={"gender": 20},
)

DM_TOP_CHARACTERS = TableSpec(
    name="dm_top_characters",
    schema=schema(("category", S), ("rank", I), ("name", S), ("value", DecimalType(10, 2)),
                  ("gender", S), ("updated_at", TS)),
    key=("category", "rank"),
    lengths={"category": 50, "name": 255, "gender": 20},
)

DM_EYE_COLOR_STATS = TableSpec(
    name="dm_eye_color_stats",
    schema=schema(("eye_color", S), ("total_count", L), ("percentage", DecimalType(5, 2)),
                  ("updated_at", TS)),
    key=("eye_color",),
    lengths={"eye_color": 50},
)

# The landing area: one stored JSON document per entity and record key.
LANDING = TableSpec(
    name="landing",
    schema=schema(("entity_type", S), ("record_key", S), ("object_key", S), ("raw_json", S),
                  ("run_id", L), ("fetched_at", TS), ("page_no", I), ("pos", I)),
    key=("entity_type", "record_key"),
)

WAREHOUSE_TABLES = (PEOPLE, PLANETS, RAW_STAGING, DM_GENDER_STATS, DM_TOP_CHARACTERS,
                    DM_EYE_COLOR_STATS)
MART_TABLES = (DM_GENDER_STATS, DM_TOP_CHARACTERS, DM_EYE_COLOR_STATS)
INPUT_TABLES = {t.name: t for t in (FEED_PAGES, RAW_STAGING, PEOPLE, PEOPLE_BATCH, PLANETS,
                                    INGEST_RUNS)}
ENTITY_SPECS = {"people": PEOPLE, "planets": PLANETS}

BOOLEAN = BooleanType()
