"""Expected-result SQL (DuckDB) for the final results of the streaming jobs."""

from __future__ import annotations

from feedmart.plans.ingest import landing_sql, _normalized_sql, records_sql, int_key_sql
from feedmart.plans.marts import profile_sql
from feedmart.plans.staging import LATEST_PAYLOAD_PER_KEY_SQL
from feedmart.specs import PEOPLE, PEOPLE_LENGTHS

STREAM_LATEST_PAYLOADS_SQL = LATEST_PAYLOAD_PER_KEY_SQL

FETCH_RATE_WINDOWS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(fetched_at) / 600000000) * 600000000 AS BIGINT)) AS window_start,
       entity_type, CAST(count(*) FILTER (WHERE status_code = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status_code <> 200) AS BIGINT) AS failed
FROM (SELECT DISTINCT * FROM feed_pages) GROUP BY ALL
"""

_COUNTED = ("entity_type = 'people' AND run_id IN (SELECT run_id FROM ingest_runs WHERE state = 'success')")
_COLS = [*PEOPLE.attributes, "homeworld_id"]

STREAM_INGEST_PAGES_SQL = f"""
WITH n AS {_normalized_sql(PEOPLE, landing_sql(_COUNTED))},
rec AS {records_sql(_COUNTED)},
f AS (SELECT {int_key_sql('record_key')} AS source_id, min(run_id) AS first_run FROM rec GROUP BY 1),
lr AS (SELECT max(run_id) AS r FROM (SELECT arg_max(run_id, (run_id, fetched_at, page_no, pos)) AS run_id
                                     FROM rec GROUP BY record_key)),
b AS (SELECT n.*, f.first_run, i.started_at AS first_ts FROM n JOIN f USING (source_id)
      JOIN ingest_runs i ON i.run_id = f.first_run),
mx AS (SELECT coalesce(max(id), 0) AS m FROM people),
j AS (SELECT t.id AS tid, t.source_id AS tsid, b.source_id AS bsid, t.created_at AS tc, t.updated_at AS tu,
             b.first_run, b.first_ts, {", ".join(f"t.{c} AS t_{c}, b.{c} AS b_{c}" for c in _COLS)}
      FROM people t FULL OUTER JOIN b ON t.source_id = b.source_id)
SELECT CAST(CASE WHEN tid IS NOT NULL THEN tid
            ELSE (SELECT m FROM mx) + row_number() OVER (PARTITION BY tid IS NULL ORDER BY first_run, bsid) END AS BIGINT) AS id,
  coalesce(tsid, bsid) AS source_id,
  {", ".join(f"CASE WHEN bsid IS NOT NULL THEN b_{c} ELSE t_{c} END AS {c}" for c in _COLS)},
  CASE WHEN tid IS NOT NULL THEN tc ELSE first_ts END AS created_at,
  CASE WHEN bsid IS NOT NULL THEN (SELECT started_at FROM ingest_runs WHERE run_id = (SELECT r FROM lr)) ELSE tu END AS updated_at
FROM j
"""

_BAD_ROW = " OR ".join(["name IS NULL"] + [f"length({c}) > {n}" for c, n in PEOPLE_LENGTHS.items()])

STREAM_GENDER_PROFILE_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM people_batch),
bad AS (SELECT DISTINCT run_id FROM h WHERE {_BAD_ROW}),
ok AS (SELECT * FROM h WHERE run_id NOT IN (SELECT run_id FROM bad)),
l AS (SELECT source_id, {", ".join(f"arg_max_null({c}, (run_id, seq)) AS {c}" for c in _COLS)}
      FROM ok GROUP BY source_id),
merged AS (
  SELECT p.source_id, {", ".join(f"CASE WHEN l.source_id IS NOT NULL THEN l.{c} ELSE p.{c} END AS {c}" for c in _COLS)}
  FROM people p LEFT JOIN l ON p.source_id = l.source_id
  UNION ALL
  SELECT l.source_id, {", ".join(f"l.{c}" for c in _COLS)} FROM l
  WHERE l.source_id NOT IN (SELECT source_id FROM people))
{profile_sql("merged", "gender", "gender")}
"""
