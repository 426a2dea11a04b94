"""Fetching page chains with a stand-in fetch function, and scanning per-record files."""

from __future__ import annotations

import json
import os

from feedmart.functions.json import parse_page
from feedmart.sources.objects import scan_objects
from feedmart.sources.pages import fetch_chains


def _site():
    """A made-up paged API: two chains, a throttled page that succeeds on retry, a loop."""
    pages = {
        "a1": {"next": "a2", "results": [{"url": "/people/1/"}]},
        "a2": {"next": None, "results": [{"url": "/people/2/"}]},
        "b1": {"next": "b2", "results": []},
        "b2": {"next": "b1", "results": [{"url": "/people/3/"}]},
    }
    return {k: json.dumps(v) for k, v in pages.items()}


class FlakyFetch:
    """Serves the made-up site; the first request for a2 is throttled."""

    def __init__(self):
        self.site = _site()

    def __call__(self, url):
        marker = f"/tmp/feedmart-test-throttled-{os.getpid()}-{url}"
        if url == "a2" and not os.path.exists(marker):
            open(marker, "w").close()
            return 429, '{"detail": "throttled"}'
        return (200, self.site[url]) if url in self.site else (404, "<html>not found</html>")


def test_fetch_chains_follows_links_and_retries(spark):
    seeds = spark.createDataFrame([("people", "a1"), ("people", "b1")], "entity_type string, seed_url string")
    rows = fetch_chains(seeds, FlakyFetch(), retries=2, backoff=0.0).collect()
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r.seed_url, []).append((r.page_no, r.page_url, r.status_code))
    assert sorted(by_seed["a1"]) == [(1, "a1", 200), (2, "a2", 200), (2, "a2", 429)]
    assert sorted(by_seed["b1"]) == [(1, "b1", 200), (2, "b2", 200)]  # the loop back to b1 stops


def test_fetched_rows_parse_like_stored_pages(spark):
    seeds = spark.createDataFrame([("people", "a1")], "entity_type string, seed_url string")
    rows = fetch_chains(seeds, lambda u: (200, _site()[u]), backoff=0.0)
    parsed = rows.select(parse_page(rows.body).alias("p")).collect()
    assert all(r.p.results is not None for r in parsed)


def test_scan_objects(spark, scratch):
    os.makedirs(f"{scratch}/people")
    for key, doc in (("1", {"name": "A"}), ("007", {"name": "Zoë"})):
        with open(f"{scratch}/people/{key}.json", "w", encoding="utf-8") as fh:
            json.dump(doc, fh, ensure_ascii=False)
    rows = {r.record_key: (r.object_key, json.loads(r.raw_json)) for r in scan_objects(spark, scratch, "people").collect()}
    assert rows == {"1": ("people/1.json", {"name": "A"}), "007": ("people/007.json", {"name": "Zoë"})}
