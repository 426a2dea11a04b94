"""Fetching chains of API pages on the executors.

A chain is followed serially (each page names the next), so parallelism comes from
many seeds: the seed URLs are spread over tasks and every task follows its chains,
emitting one row per HTTP response in the layout of the stored ``feed_pages`` table.
Network I/O is the one place where per-row Python is the right tool; everything
after the fetch (parsing, landing, loading) is built-in Spark.

The fetch function is pluggable: ``http_fetch`` uses the standard library with a
timeout; tests pass their own. Each page is retried with backoff on failure, a chain
stops at a repeated URL, and rows are emitted in bounded chunks so a long chain never
piles up in memory.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCHED_SCHEMA = ("entity_type string, seed_url string, page_no int, page_url string, "
                  "fetched_at timestamp_ntz, status_code int, body string")
_COLUMNS = ["entity_type", "seed_url", "page_no", "page_url", "fetched_at", "status_code", "body"]

TASKS_PER_CORE = 16  # enough that long chains even out

Fetch = Callable[[str], tuple[int, str]]


def http_fetch(timeout: float = 30.0) -> Fetch:
    """A fetch function over HTTP(S): returns (status, body text)."""
    def fetch(url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return fetch


def _next_url(body: str) -> tuple[bool, str | None]:
    """(readable, next link) of a page body."""
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return False, None
    nxt = doc.get("next")
    return True, nxt if isinstance(nxt, str) and nxt else None


def follow_chain(entity: str, seed: str, fetch: Fetch, retries: int, backoff: float) -> Iterator[tuple]:
    """Rows for every response while following one chain."""
    url, page_no, seen = seed, 1, set()
    while url is not None and url not in seen:
        seen.add(url)
        status, body = 0, ""
        for attempt in range(retries + 1):
            try:
                status, body = fetch(url)
            except OSError as err:
                status, body = 599, json.dumps({"detail": str(err)})
            yield (entity, seed, page_no, url, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body)
            if status == 200:
                break
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
        if status != 200:
            return
        readable, url = _next_url(body)
        if not readable:
            return
        page_no += 1


def fetch_chains(seeds: DataFrame, fetch: Fetch, retries: int = 3, backoff: float = 1.0,
                 chunk: int = 500, tasks: int | None = None) -> DataFrame:
    """Follow every chain of ``seeds`` (columns entity_type, seed_url) on the executors.

    A chain ends at a page without a next link, or with one that the chain already fetched.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for entity, seed in zip(pdf["entity_type"], pdf["seed_url"]):
                rows = []
                for row in follow_chain(entity, seed, fetch, retries, backoff):
                    rows.append(row)
                    if len(rows) >= chunk:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=_COLUMNS)

    n = tasks or max(1, int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = seeds.select("entity_type", "seed_url").repartition(n, "seed_url")
    return spread.mapInPandas(run, FETCHED_SCHEMA)


def read_chains(spark: SparkSession, seeds: list[tuple[str, str]], fetch: Fetch, retries: int = 3, backoff: float = 1.0) -> DataFrame:
    """Every response of the chains that begin at ``seeds``, pairs of entity and URL; many chains share a task.

    A chain ends at a page without a next link, or with one that it already fetched. Unlike
    ``fetch_chains``, a page that stays without a good answer fails the job.
    """

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition(seeds[i::tasks]) for i in range(tasks)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            for seed in partition.value:
                row = None
                for row in follow_chain(*seed, fetch, retries, backoff):
                    yield row
                if row[5] != 200:
                    raise RuntimeError(f"no answer for {row[3]}: status {row[5]}")

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return FETCHED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    if not seeds:
        return spark.createDataFrame([], FETCHED_SCHEMA)
    tasks = min(len(seeds), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    spark.dataSource.register(PagedApi)
    return spark.read.format("paged_api").load()


def logged_pages(fetched: DataFrame, run_id: int) -> DataFrame:
    """Fetched responses as rows of the page log: stamped with the run that fetched them."""
    return fetched.select(F.lit(run_id).cast("bigint").alias("run_id"), *_COLUMNS)
