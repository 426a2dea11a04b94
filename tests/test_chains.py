"""Chain walking against a brute-force walk over small made-up page sets."""

from __future__ import annotations

import datetime as dt
import json

from feedmart.plans.chains import resume_points, walk_page_chains
from feedmart.specs import FEED_PAGES

T0 = dt.datetime(2026, 1, 1)


def page(run, seed, url, nxt, n=2, status=200, body=None, at=0):
    text = body if body is not None else json.dumps({"next": nxt, "results": [{"url": f"{url}/{i}"} for i in range(n)]})
    return (run, "people", seed, 0, url, T0 + dt.timedelta(seconds=at), status, text)


def made_up_pages():
    """Chains of every kind: complete, missing page, malformed, loop, merge, empty results."""
    rows = []
    s = "s1"  # complete chain a -> b -> c
    rows += [page(1, s, s, "b"), page(1, s, "b", "c"), page(1, s, "c", None)]
    s = "s2"  # next page never fetched
    rows += [page(1, s, s, "x"), page(1, s, "x", "y")]
    s = "s3"  # malformed middle page, plus a failed response
    rows += [page(1, s, s, "m"), page(1, s, "m", None, body='{"results": [{"url"'), page(1, s, "q", None, status=500)]
    s = "s4"  # loop
    rows += [page(1, s, s, "p"), page(1, s, "p", "r"), page(1, s, "r", "p")]
    s = "s5"  # two pages pointing at the same next page, and an empty results page with next
    rows += [page(1, s, s, "e"), page(1, s, "e", "f", n=0), page(1, s, "side", "f"), page(1, s, "f", "")]
    s = "s6"  # seed page never fetched with status 200
    rows += [page(1, s, s, "z", status=429), page(1, s, "z", None)]
    rows += [page(2, "s1", "s1", "b")]  # another run: its chain stops at once
    rows += [page(1, "s1", "s1", "b")]  # an exact copy of a stored row
    return rows


def brute_force(rows):
    nodes = {}
    for run, _, seed, _, url, at, status, body in rows:
        if status != 200:
            continue
        try:
            doc = json.loads(body)
            readable = isinstance(doc, dict) and isinstance(doc.get("results"), list)
        except ValueError:
            doc, readable = None, False
        nxt = doc.get("next") if readable else None
        nodes[(run, seed, url)] = (readable, len(doc["results"]) if readable else 0, nxt or None)
    out = set()
    for (run, seed, url) in list(nodes):
        if url != seed:
            continue
        seen, cur, walk, complete = set(), url, [], False
        while True:
            readable, n, nxt = nodes[(run, seed, cur)]
            walk.append((cur, n))
            seen.add(cur)
            if not readable:
                break
            if nxt is None:
                complete = True
                break
            if (run, seed, nxt) not in nodes or nxt in seen:
                break
            cur = nxt
        for hop, (u, n) in enumerate(walk, start=1):
            out.add((run, seed, hop, u, n, complete))
    return out


def test_walk_matches_brute_force(spark):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, FEED_PAGES.schema)
    walk = walk_page_chains(pages)
    got = {(r.run_id, r.seed_url, r.hop, r.page_url, r.records, r.chain_complete) for r in walk.collect()}
    assert got == brute_force(rows)


def test_resume_points(spark):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, FEED_PAGES.schema)
    walk = walk_page_chains(pages)
    got = {r.seed_url: (r.last_page_url, r.resume_url, r.hops) for r in resume_points(pages, walk, 1).collect()}
    assert got == {"s2": ("x", "y", 2), "s3": ("m", None, 2), "s4": ("r", None, 3), "s6": (None, "s6", 0)}
