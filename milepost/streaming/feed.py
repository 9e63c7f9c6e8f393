"""Telemetry ingestion for the streaming jobs, from incoming files or replayed deliveries."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from milepost.schemas import ARRIVAL
from milepost.sources.files import Location
from milepost.sources.scratch import temporary_folder
from milepost.sources.tables import TABLE_OPTIONS


def read_arrivals(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that appear under `path`, at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(ARRIVAL).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def for_each_delivery(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `handler` with each micro-batch and its delivery ID.

    The ID is unique across streams and stays the same when a batch is retried after a restart.
    """
    checkpoint = f"{folder}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            (Location(batch_df.sparkSession, checkpoint) / "metadata").read_text()
        )
        handler(batch_df, f"{metadata['id']}-{batch_id}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def with_arrival_batch(arrivals: DataFrame, num_batches: int) -> DataFrame:
    """Add `batch` by bucketing `received_at` into equal intervals. Nulls go to batch 0."""
    received = unix_seconds("received_at")
    start, end = (
        bound or 0 for bound in arrivals.agg(F.min(received), F.max(received)).first()
    )
    batch_index = floor((received - start) * num_batches / (end - start + 1))
    return arrivals.withColumn("batch", zeroifnull(batch_index))


def replay(
    inputs: Mapping[str, DataFrame], build_writer: Callable[[], DataStreamWriter]
) -> None:
    """Backfill a streaming job from stored rows that have a `batch` number.

    For each batch in order, move its files into the input directories and run the job to catch up.
    """
    spark = next(iter(inputs.values())).sparkSession
    with temporary_folder(spark) as root:
        staging_dirs = {
            path: Location(spark, root) / str(i) for i, path in enumerate(inputs)
        }
        for path, df in inputs.items():
            writer = df.select(*ARRIVAL.names, "batch").write.options(**TABLE_OPTIONS)
            writer.partitionBy("batch").parquet(staging_dirs[path].path)

        partitions = {
            name for folder in staging_dirs.values() for name in folder.data_names()
        }
        for partition in sorted(
            partitions, key=lambda name: int(name.removeprefix("batch="))
        ):
            for path, folder in staging_dirs.items():
                (folder / partition).move_files_to(Location(spark, path) / partition)
            run_available_now(build_writer())
