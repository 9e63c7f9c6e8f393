"""The bronze layer: all ingested rows, including duplicates, partitioned by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from milepost.errors import MissingTableError
from milepost.operators.silver import bronze_rows
from milepost.sources.files import Location
from milepost.sources.tables import (
    append_once,
    gathered,
    read_table,
    require_complete,
    write_table,
)


def write_bronze(events: DataFrame, path: str) -> DataFrame:
    """Overwrite the bronze table, dropping all existing partitions, and read it back."""
    return write_table(bronze_rows(events), path, partition_by="date", gather=gathered)


def append_bronze(events: DataFrame, path: str, batch_id: str) -> None:
    """Append a batch to its date partitions. Repeating the same `batch_id` is a no-op."""
    require_complete(events.sparkSession, path)
    append_once(
        bronze_rows(events), path, batch_id, partition_by="date", gather=gathered
    )


def read_bronze(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the bronze table, inferring `schema` if omitted. Filters on `date` prune partitions."""
    if not Location(spark, path).data_names():
        raise MissingTableError(
            f"bronze has no files at {path}; ingest telemetry first"
        )
    return read_table(spark, path, schema).withColumn("date", col("date").cast("date"))
