"""Characters over time, and their links, from the records of all successful fetches.

The people table keeps only each character's current attributes. The fetched pages still
hold what came before: which attributes changed when, how the gender mart stood after
each fetch, and the films, species, vehicles and starships that the table has no column
for. Records are first reduced to one per character and run, with partial results on
every task, so windows over a character never hold more rows than there are runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.keys import integer_key, link_id, url_key_id
from feedmart.functions.measures import parse_height, parse_mass
from feedmart.functions.rounding import exact_mean_2dp, round_2dp
from feedmart.operators.dedupe import last_per_key
from feedmart.operators.surrogate import dense_positions
from feedmart.plans.ingest import fetched_records, int_key_sql, record_schema, records_sql
from feedmart.specs import PEOPLE, PEOPLE_ATTRIBUTES

LINK_TYPES = ("films", "species", "vehicles", "starships")
IN_RUN = ["fetched_at", "page_no", "pos"]


def people_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of people with an integer key (``source_id``) from all successful runs."""
    succeeded = runs.filter(F.col("state") == "success").select("run_id")
    records = fetched_records(pages, succeeded, None, PEOPLE.name)
    return records.withColumn("source_id", integer_key(F.col("record_key"))).filter(F.col("source_id").isNotNull())


def people_history(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per version of a character's attributes, with the time it was valid.

    A version begins with the first run whose record differs from the run before that
    held the character. A return to earlier values is a new version.
    """
    last = last_per_key(people_records(pages, runs), ["source_id", "run_id"], IN_RUN, payload=["raw_json"])
    parsed = last.withColumn("r", F.from_json("raw_json", record_schema(PEOPLE)))
    values = parsed.select("source_id", "run_id", F.struct(
        *[F.col(f"r.{a}").alias(a) for a in PEOPLE_ATTRIBUTES], link_id(F.col("r.homeworld")).alias("homeworld_id")).alias("v"))
    by_run = Window.partitionBy("source_id").orderBy("run_id")
    changed = values.withColumn("before", F.lag("v").over(by_run)).filter(~F.col("v").eqNullSafe(F.col("before")))
    started = changed.join(runs.select("run_id", F.col("started_at").cast("timestamp_ntz").alias("valid_from")), "run_id")
    return started.select("source_id", F.row_number().over(by_run).cast("bigint").alias("version"), "v.*", "valid_from",
                          F.lead("valid_from").over(by_run).alias("valid_to"))


def people_links(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """(source_id, link_type, linked_id): what each character's last record links to."""
    # of key texts that give one integer the greater counts, and of its records the last
    last = last_per_key(people_records(pages, runs), ["source_id"], ["record_key", "run_id", *IN_RUN], payload=["raw_json"])
    lists = last.select("source_id", F.from_json(
        "raw_json", "struct<" + ", ".join(f"{t} array<string>" for t in LINK_TYPES) + ">").alias("r"))
    typed = lists.select("source_id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("link_type"), F.col(f"r.{t}").alias("urls")) for t in LINK_TYPES])).alias("l"))
    links = typed.select("source_id", "l.link_type", F.explode("l.urls").alias("url"))
    return links.select("source_id", "link_type", url_key_id(F.col("url")).alias("linked_id")).filter(
        F.col("linked_id").isNotNull()).distinct()


def gender_profile_history(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """The gender mart's figures as they stood after every successful people fetch.

    A record counts from its run until the character's next one. Its coming and going
    are summed per gender and height first, so what is repeated for every run is one row
    for each height that occurs, not one for each character.
    """
    fetched = pages.filter((F.col("entity_type") == PEOPLE.name) & (F.col("status_code") == 200)).select("run_id").distinct()
    counted = dense_positions(fetched.join(runs.filter(F.col("state") == "success"), "run_id", "left_semi"), ["run_id"], "place")
    last = last_per_key(people_records(pages, runs), ["source_id", "run_id"], ["record_key", *IN_RUN],
                        payload=["record_key", "raw_json"]).join(counted, "run_id")
    by_run = Window.partitionBy("source_id").orderBy("place")
    # a smaller key text of the same integer no longer counts once a greater one has come
    valid = last.withColumn("greatest", F.max("record_key").over(by_run)).filter(F.col("record_key") == F.col("greatest"))
    spans = valid.select("place", F.lead("place").over(by_run).alias("until"),
                         F.from_json("raw_json", record_schema(PEOPLE)).alias("r")).filter(F.col("r.gender").isNotNull())
    measured = spans.select("place", "until", F.col("r.gender").alias("gender"), parse_height(F.col("r.height")).alias("height"),
                            parse_mass(F.col("r.mass")).alias("mass"))
    steps = measured.select("gender", "height", "mass", F.explode(F.array(
        F.struct("place", F.lit(1).alias("step")), F.struct(F.col("until").alias("place"), F.lit(-1).alias("step")))).alias("s")
    ).select("gender", "height", "mass", "s.*").filter(F.col("place").isNotNull())

    def signed(column: str):
        return F.sum(F.when(F.col("step") > 0, F.col(column)).otherwise(-F.col(column)))

    changes = steps.groupBy("gender", "height", "place").agg(
        F.sum("step").alias("people"), signed("height").alias("heights"), signed("mass").alias("masses"),
        F.sum(F.when(F.col("mass").isNotNull(), F.col("step"))).alias("weighed"))
    by_place = Window.partitionBy("gender", "height").orderBy("place")
    ends = F.coalesce(F.lead("place").over(by_place), counted.select(F.max("place") + 1).scalar())
    standing = changes.select("gender", "height", "place", ends.alias("until"), *[
        F.sum(c).over(by_place).alias(c) for c in ("people", "heights", "masses", "weighed")]).filter(F.col("people") > 0)
    after = standing.withColumn("place", F.explode(F.sequence("place", F.col("until") - 1)))
    grouped = after.groupBy("place", "gender").agg(
        F.sum("people").alias("total_count"), F.sum("heights").alias("heights"),
        F.sum(F.when(F.col("height").isNotNull(), F.col("people")).otherwise(0)).alias("tall"),
        F.sum("masses").alias("masses"), F.coalesce(F.sum("weighed"), F.lit(0)).alias("weighed"),
        F.min("height").alias("least"), F.max("height").alias("most"))
    return grouped.join(counted, "place").select(
        "run_id", "gender", F.col("total_count").cast("bigint"), exact_mean_2dp(F.col("heights"), F.col("tall")).alias("avg_height"),
        exact_mean_2dp(F.col("masses"), F.col("weighed")).alias("avg_mass"),
        round_2dp(F.col("least")).alias("min_height"), round_2dp(F.col("most")).alias("max_height"))


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_SUCCEEDED = "run_id IN (SELECT run_id FROM ingest_runs WHERE state = 'success')"
_RECORDS = f"""
r AS (SELECT * FROM (SELECT *, {int_key_sql('record_key')} AS source_id
                     FROM {records_sql("entity_type = 'people' AND " + _SUCCEEDED)}) WHERE source_id IS NOT NULL)"""
_VALUES = ", ".join(f"json_extract_string(rec, '$.{a}') AS {a}" for a in PEOPLE_ATTRIBUTES)
_HOME = "regexp_extract(regexp_replace(json_extract_string(rec, '$.homeworld'), '/+$', ''), '[^/]*$')"
_COLUMNS = ", ".join((*PEOPLE_ATTRIBUTES, "homeworld_id"))

PEOPLE_HISTORY_SQL = f"""
WITH {_RECORDS},
l AS (SELECT source_id, run_id, arg_max(rec, (fetched_at, page_no, pos)) AS rec FROM r GROUP BY ALL),
a AS (SELECT source_id, run_id, {_VALUES}, {int_key_sql(_HOME)} AS homeworld_id FROM l),
b AS (SELECT *, row({_COLUMNS}) AS v, lag(row({_COLUMNS})) OVER w AS p, row_number() OVER w AS k
      FROM a WINDOW w AS (PARTITION BY source_id ORDER BY run_id))
SELECT source_id, row_number() OVER w AS version, {_COLUMNS}, started_at AS valid_from, lead(started_at) OVER w AS valid_to
FROM b JOIN ingest_runs USING (run_id) WHERE k = 1 OR v IS DISTINCT FROM p
WINDOW w AS (PARTITION BY source_id ORDER BY run_id)
"""

_LINKS = " UNION ALL ".join(
    f"SELECT source_id, '{t}' AS link_type, unnest(json_extract_string(rec, '$.{t}[*]')) AS url FROM l "
    f"WHERE json_type(rec, '$.{t}') = 'ARRAY'" for t in LINK_TYPES)

PEOPLE_LINKS_SQL = f"""
WITH {_RECORDS},
l AS (SELECT source_id, arg_max(rec, (record_key, run_id, fetched_at, page_no, pos)) AS rec FROM r GROUP BY ALL),
k AS (SELECT source_id, link_type, regexp_extract(regexp_replace(url, '/+$', ''), '[^/]*$') AS key FROM ({_LINKS}))
SELECT * FROM (SELECT DISTINCT source_id, link_type, {int_key_sql('key')} AS linked_id FROM k) WHERE linked_id IS NOT NULL
"""

# All characters as they stood after each counted run, measured anew every time.
GENDER_PROFILE_HISTORY_SQL = f"""
WITH {_RECORDS},
c AS (SELECT DISTINCT run_id AS counted FROM feed_pages WHERE entity_type = 'people' AND status_code = 200 AND {_SUCCEEDED}),
l AS (SELECT counted, source_id, arg_max(rec, (record_key, run_id, fetched_at, page_no, pos)) AS rec
      FROM r JOIN c ON run_id <= counted GROUP BY ALL),
a AS (SELECT counted, {_VALUES} FROM l),
m AS (SELECT counted, gender, CAST(nullif(trim(height), 'unknown') AS DECIMAL(24,6)) AS h,
             CAST(nullif(trim(replace(mass, ',', '')), 'unknown') AS DECIMAL(24,6)) AS m FROM a WHERE gender IS NOT NULL),
s AS (SELECT counted, gender, count(*) AS n, CAST(sum(h) * 1000000 AS HUGEINT) AS sh, count(h) AS nh,
             CAST(sum(m) * 1000000 AS HUGEINT) AS sm, count(m) AS nm, min(h) AS lo, max(h) AS hi FROM m GROUP BY ALL)
SELECT counted AS run_id, gender, n AS total_count,
       CAST(CAST(CASE WHEN nh > 0 THEN (2 * sh + 10000 * nh) // (20000 * nh) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_height,
       CAST(CAST(CASE WHEN nm > 0 THEN (2 * sm + 10000 * nm) // (20000 * nm) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_mass,
       CAST(round(lo, 2) AS DECIMAL(10,2)) AS min_height, CAST(round(hi, 2) AS DECIMAL(10,2)) AS max_height
FROM s
"""
