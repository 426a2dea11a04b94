"""The latest raw payload per (entity_type, source_id), kept current from a stream.

A streaming aggregation keeps, per key, the row with the greatest staging_id and the
number of rows seen, in the checkpointed state store (partial aggregation first, so
a hot key adds one partial row per task). Each batch emits only the keys it changed,
and those rows replace their keys in the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.warehouse import Warehouse
from feedmart.specs import RAW_STAGING
from feedmart.streaming.common import file_stream, merge_by_key, run_to_end

TABLE = "latest_payloads"
KEY = ["entity_type", "source_id"]


def latest_payload_updates(staging: DataFrame) -> DataFrame:
    """Per key: the row with the greatest staging_id and the number of rows seen."""
    agg = staging.groupBy(*KEY).agg(
        F.max_by(F.struct("staging_id", "raw_json", "loaded_at"), "staging_id").alias("l"),
        F.count(F.lit(1)).alias("versions"))
    return agg.select(*KEY, "l.staging_id", "l.raw_json", "l.loaded_at",
                      F.col("versions").cast("bigint"))


def stream_latest_payloads(spark: SparkSession, source: str, warehouse: Warehouse,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the current table."""
    updates = latest_payload_updates(file_stream(spark, RAW_STAGING, source, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(warehouse, TABLE, batch, KEY, tag=str(batch_id))

    run_to_end(updates, handle, checkpoint, "update")
    return warehouse.read(TABLE)
