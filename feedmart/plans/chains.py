"""Following ``next`` links through fetched page chains, and where to resume them.

A chain is the pages one run fetched from one seed URL. Its walk starts at the
status-200 page whose URL is the seed and moves to the status-200 page of the same
run and seed whose URL is the current body's ``next`` text. It ends complete when
``next`` is null, empty or absent, and incomplete when the next page was never
fetched, a body is malformed or has no ``results``, or the links loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.json import next_link, parse_page
from feedmart.operators.chains import jump_tables, walk_nodes
from feedmart.operators.dedupe import last_per_key
from feedmart.session import ensure_checkpoint_dir

GROUP = ["run_id", "seed_url"]


def chain_pages(pages: DataFrame) -> DataFrame:
    """One node per (run, seed, page URL) fetched with status 200: readability, records, next."""
    ok = pages.filter(F.col("status_code") == 200)
    page = parse_page(F.col("body"))
    readable = page["results"].isNotNull()
    # parse where the rows are read; only small facts reach the shuffle
    facts = ok.select(*GROUP, F.col("page_url").alias("node"), "fetched_at",
                      F.xxhash64("body").alias("_body_hash"), readable.alias("readable"),
                      F.when(readable, F.size(page["results"])).otherwise(0).cast("int").alias("records"),
                      F.when(readable, next_link(page)).alias("nxt"))
    latest = last_per_key(facts, [*GROUP, "node"], ["fetched_at", "_body_hash"])
    return latest.select(*GROUP, "node", "readable", "records", "nxt")


def walk_page_chains(pages: DataFrame) -> DataFrame:
    """One row per page reached by each (run, seed) walk, numbered from 1."""
    ensure_checkpoint_dir(pages.sparkSession)
    nodes = chain_pages(pages).checkpoint(eager=True)
    targets = nodes.select(*GROUP, F.col("node").alias("to"))
    linked = nodes.filter(F.col("nxt").isNotNull()).select(*GROUP, "node", F.col("nxt").alias("to"))
    edges = linked.join(targets, [*GROUP, "to"], "left_semi")
    biggest = nodes.groupBy(*GROUP).count().agg(F.max("count")).first()[0] or 1
    jumps = jump_tables(edges, GROUP, biggest)
    starts = nodes.filter(F.col("node") == F.col("seed_url")).select(*GROUP, F.col("node").alias("start"))
    walked = walk_nodes(starts, jumps)
    info = nodes.select(*GROUP, "node", "records", "readable", "nxt")
    last = info.select(*GROUP, F.col("node").alias("last"), F.col("readable").alias("_last_ok"),
                       F.col("nxt").alias("_last_next"))
    done = walked.join(info, [*GROUP, "node"]).join(last, [*GROUP, "last"])
    complete = ~F.col("looped") & F.col("_last_ok") & F.col("_last_next").isNull()
    return done.select(*GROUP, "hop", F.col("node").alias("page_url"), "records",
                       complete.alias("chain_complete"), "looped", "readable", "nxt")


def walk_table(walk: DataFrame) -> DataFrame:
    """The public columns of a walk."""
    return walk.select(*GROUP, "hop", "page_url", "records", "chain_complete")


def resume_points(pages: DataFrame, walk: DataFrame, run_id: int) -> DataFrame:
    """For each incomplete chain of a run: the last page reached and where to resume.

    ``resume_url`` is null when the last page is unreadable, or links back to a page that
    the chain already holds, since following that link would fetch pages again.
    """
    seeds = pages.filter(F.col("run_id") == run_id).select(*GROUP).distinct()
    run_walk = walk.filter(F.col("run_id") == run_id)
    ends = run_walk.groupBy(*GROUP).agg(
        F.max_by(F.struct("page_url", "looped", "readable", "nxt", "chain_complete"), "hop").alias("e"),
        F.max("hop").alias("hops"))
    joined = seeds.join(ends, GROUP, "left")
    reached = F.col("e").isNotNull()
    resume = (F.when(~reached, F.col("seed_url"))
               .when(F.col("e.readable") & ~F.col("e.looped"), F.col("e.nxt")))
    return joined.filter(~F.coalesce(F.col("e.chain_complete"), F.lit(False))).select(
        "seed_url", F.col("e.page_url").alias("last_page_url"), resume.alias("resume_url"),
        F.coalesce(F.col("hops"), F.lit(0)).cast("int").alias("hops"))


def newest_run_to_resume(pages: DataFrame, walk: DataFrame) -> int:
    """The newest run with a chain left incomplete (or the newest run when none is)."""
    seeds = pages.select(*GROUP).distinct()
    status = seeds.join(walk.groupBy(*GROUP).agg(F.min(F.col("chain_complete").cast("int")).alias("ok")),
                        GROUP, "left")
    row = status.filter(F.coalesce(F.col("ok"), F.lit(0)) == 0).agg(F.max("run_id")).first()
    if row[0] is None:
        row = pages.agg(F.max("run_id")).first()
    return int(row[0])


# ---------------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the same walk as a recursive query.

_NODES = """
n AS (
  SELECT run_id, seed_url, page_url AS node,
         coalesce((CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY', false) AS readable,
         body
  FROM (SELECT run_id, seed_url, page_url, arg_max_null(body, (fetched_at, body)) AS body
        FROM feed_pages WHERE status_code = 200 GROUP BY ALL)),
m AS (
  SELECT run_id, seed_url, node, readable,
         CASE WHEN readable THEN CAST(json_array_length(CASE WHEN readable THEN body END, '$.results') AS INTEGER) ELSE 0 END AS records,
         CASE WHEN readable AND json_extract_string(CASE WHEN readable THEN body END, '$.next') <> ''
              THEN json_extract_string(CASE WHEN readable THEN body END, '$.next') END AS nxt
  FROM n)"""

WALK_PAGE_CHAINS_SQL = f"""
WITH RECURSIVE {_NODES.strip()},
w(run_id, seed_url, hop, node, seen) AS (
  SELECT run_id, seed_url, 1, node, [node] FROM m WHERE node = seed_url
  UNION ALL
  SELECT w.run_id, w.seed_url, w.hop + 1, t.node, list_append(w.seen, t.node)
  FROM w JOIN m c ON c.run_id = w.run_id AND c.seed_url = w.seed_url AND c.node = w.node
         JOIN m t ON t.run_id = w.run_id AND t.seed_url = w.seed_url AND t.node = c.nxt
  WHERE NOT list_contains(w.seen, t.node)),
e AS (SELECT w.run_id, w.seed_url, arg_max(w.node, w.hop) AS last FROM w GROUP BY ALL),
s AS (SELECT e.run_id, e.seed_url,
        (c.readable AND c.nxt IS NULL) AS complete
      FROM e JOIN m c ON c.run_id = e.run_id AND c.seed_url = e.seed_url AND c.node = e.last)
SELECT w.run_id, w.seed_url, CAST(w.hop AS INTEGER) AS hop, w.node AS page_url, m.records,
       s.complete AS chain_complete
FROM w JOIN m ON m.run_id = w.run_id AND m.seed_url = w.seed_url AND m.node = w.node
       JOIN s ON s.run_id = w.run_id AND s.seed_url = w.seed_url
"""

RESUME_POINTS_SQL = f"""
WITH RECURSIVE {_NODES.strip()},
w(run_id, seed_url, hop, node, seen) AS (
  SELECT run_id, seed_url, 1, node, [node] FROM m WHERE node = seed_url
  UNION ALL
  SELECT w.run_id, w.seed_url, w.hop + 1, t.node, list_append(w.seen, t.node)
  FROM w JOIN m c ON c.run_id = w.run_id AND c.seed_url = w.seed_url AND c.node = w.node
         JOIN m t ON t.run_id = w.run_id AND t.seed_url = w.seed_url AND t.node = c.nxt
  WHERE NOT list_contains(w.seen, t.node)),
e AS (SELECT run_id, seed_url, arg_max(node, hop) AS last, max(hop) AS hops, list(node) AS seen FROM w GROUP BY ALL),
s AS (SELECT e.*, c.readable, c.nxt, (c.readable AND c.nxt IS NULL) AS complete
      FROM e JOIN m c ON c.run_id = e.run_id AND c.seed_url = e.seed_url AND c.node = e.last),
st AS (SELECT d.run_id, d.seed_url, s.last, s.hops, s.readable, s.nxt, s.seen, coalesce(s.complete, false) AS complete
       FROM (SELECT DISTINCT run_id, seed_url FROM feed_pages) d LEFT JOIN s USING (run_id, seed_url)),
r AS (SELECT coalesce((SELECT max(run_id) FROM st WHERE NOT complete), (SELECT max(run_id) FROM feed_pages)) AS run)
SELECT seed_url, last AS last_page_url,
       CASE WHEN last IS NULL THEN seed_url WHEN readable AND NOT list_contains(seen, nxt) THEN nxt END AS resume_url,
       CAST(coalesce(hops, 0) AS INTEGER) AS hops
FROM st WHERE run_id = (SELECT run FROM r) AND NOT complete
"""
