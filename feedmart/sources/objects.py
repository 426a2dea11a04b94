"""Reading a landing area stored as one JSON file per record (``<entity>/<key>.json``).

The library keeps its own landing area as one keyed table; this reader imports an
existing file-per-record area into that shape. Files are read whole, in parallel,
and the record key is taken from each file's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_objects(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """(entity_type, record_key, object_key, raw_json) for every ``.json`` file of an entity."""
    files = spark.read.option("wholetext", "true").text(f"{root.rstrip('/')}/{entity}/*.json")
    name = F.col("_metadata.file_name")
    key = F.regexp_replace(name, r"\.json$", "")
    return files.select(F.lit(entity).alias("entity_type"), key.alias("record_key"),
                        F.concat(F.lit(f"{entity}/"), name).alias("object_key"),
                        F.col("value").alias("raw_json"))
