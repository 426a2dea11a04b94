"""Responses per entity type and ten-minute window, from the stream of fetched pages.

Exact duplicate rows count once: the stream drops repeated responses, identified by
all page columns and a 64-bit hash of the body, before counting. Without a
watermark late rows still update their (old) window; the price is that the
duplicate filter remembers every distinct response. A ``lateness`` bound may be
given instead, after which rows later than that are no longer deduplicated or
counted and the state is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.warehouse import Warehouse
from feedmart.specs import FEED_PAGES
from feedmart.streaming.common import file_stream, merge_by_key, run_to_end

TABLE = "fetch_rate_windows"
KEY = ["window_start", "entity_type"]
IDENTITY = ["run_id", "entity_type", "seed_url", "page_no", "page_url", "fetched_at", "status_code",
            "_body_hash"]


def window_counts(pages: DataFrame, minutes: int = 10, lateness: str | None = None) -> DataFrame:
    """Ok and failed responses per window and entity, duplicates counted once."""
    rows = pages.withColumn("_body_hash", F.xxhash64("body")).drop("body")
    if lateness:
        rows = rows.withWatermark("fetched_at", lateness)
    distinct = rows.dropDuplicates(IDENTITY)
    counts = distinct.groupBy(F.window("fetched_at", f"{minutes} minutes").alias("w"), "entity_type").agg(
        F.count_if(F.col("status_code") == 200).alias("ok"),
        F.count_if(F.col("status_code") != 200).alias("failed"))
    return counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "entity_type",
                         F.col("ok").cast("bigint"), F.col("failed").cast("bigint"))


def stream_fetch_rate_windows(spark: SparkSession, source: str, warehouse: Warehouse,
                              checkpoint: str, files_per_batch: int | None = None,
                              minutes: int = 10, lateness: str | None = None) -> DataFrame:
    """Run the stream over everything available and return the current window counts."""
    counts = window_counts(file_stream(spark, FEED_PAGES, source, files_per_batch), minutes, lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(warehouse, TABLE, batch, KEY, tag=str(batch_id))

    run_to_end(counts, handle, checkpoint, "update")
    return warehouse.read(TABLE)
