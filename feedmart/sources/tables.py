"""Reading the raw input tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.specs import INPUT_TABLES


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Declaring the schema keeps the read independent of whatever the files carry and
    lets Catalyst prune columns and push filters into the Parquet scan.
    """
    spec = INPUT_TABLES.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df
