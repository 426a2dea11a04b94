"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmart.sources.warehouse import Warehouse
from feedmart.specs import TableSpec


def file_stream(spark: SparkSession, spec: TableSpec, source: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``source`` (a folder or a glob), in file order."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def merge_by_key(warehouse: Warehouse, table: str, updates: DataFrame, key: Sequence[str], tag: str | None = None) -> None:
    """Publish ``table`` with the rows of ``updates`` replacing same-key rows; only the parts with such keys are written.

    The batch is written down first, so that its source and state are read once.
    """
    incoming = f"{table}_incoming"
    warehouse.publish(incoming, updates, tag=tag)
    rows = warehouse.read(incoming)
    if warehouse.exists(table):
        replaced = lambda current, whole: current.join(rows.select(*key), list(key), "left_anti").unionByName(rows.select(*current.columns))
        warehouse.update(table, rows, replaced, tag=tag)
    else:
        warehouse.publish_split(table, rows, key, tag=tag)
    warehouse.drop_superseded()
