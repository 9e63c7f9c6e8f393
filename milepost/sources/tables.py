"""Parquet table I/O: full overwrites, idempotent appends, and reads that reject partial writes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from milepost.errors import IncompleteTableError, MissingTableError
from milepost.session import run_concurrently, create_empty_df
from milepost.sources.files import Location

SUCCESS_MARKER = "_SUCCESS"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_UNCOMMITTED_DIR = "_temporary"
_STATUS = "_STATUS"
_DELIVERIES_DIR = "_deliveries"

# Disable dictionary encoding for high-cardinality columns, where it only adds overhead.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("event_id", "ts", "lat", "lon", "miles_segment")
}
TABLE_OPTIONS = {**PARQUET_OPTIONS, "compression": "zstd"}
# Set explicitly on every write because cluster defaults may differ.
_REPLACE_OPTIONS = {
    **TABLE_OPTIONS,
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Below this average row count per file, a shuffle to compact small files is worth the cost.
_FILE_ROWS = 10_000

# Repartitions a DataFrame before a write that is partitioned by the given columns.
RepartitionFn = Callable[..., DataFrame]

log = logging.getLogger(__name__)


def write_files(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite `path` with `rows` as Parquet, without repartitioning."""
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.mode("overwrite").options(**_REPLACE_OPTIONS).parquet(path)


def rebalanced(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by `partition_by`, if given, to coalesce small partitions and split large ones."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def gathered(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance `rows` only if the current partitioning would produce many small files.

    The check scans the partition columns, so `rows` should be cheap to read.
    """
    partition_key = struct(*partition_by).alias("folder")
    rows_per_file = rows.groupBy(spark_partition_id(), partition_key).count()
    aggregates = count("*"), count_distinct("folder"), zeroifnull(F.sum("count"))
    n_files, n_partitions, n_rows = rows_per_file.agg(*aggregates).first()
    return (
        rows
        if n_files <= n_partitions + n_rows / _FILE_ROWS
        else rebalanced(rows, *partition_by)
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    counted: Observation | None = None,
    gather: RepartitionFn = rebalanced,
) -> DataFrame:
    """Overwrite the table at `path` and read it back. An empty table keeps its schema.

    If `counted` is given or INFO logging is enabled, the write observes a `rows` count metric.
    """
    spark = rows.sparkSession
    partition_cols = [partition_by] if partition_by else []
    counted = counted or (Observation() if log.isEnabledFor(logging.INFO) else None)
    output_df = gather(rows, *partition_cols)
    if counted:
        output_df = output_df.observe(counted, count("*").alias("rows"))
    write_files(output_df, path, *partition_cols)
    if counted:
        log.info("%s: %d rows written", path, counted.get["rows"])
    if partition_by and not Location(spark, path).data_names():
        empty_df = create_empty_df(spark, rows.drop(partition_by).schema)
        write_files(empty_df, f"{path}/{partition_by}={NULL_PARTITION}")
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite multiple tables under `folder` concurrently and read them back."""
    writes = {
        name: partial(write_table, rows, f"{folder}/{name}")
        for name, rows in tables.items()
    }
    return run_concurrently(spark, writes)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. If `schema` is omitted, it is inferred from the files."""
    require_complete(spark, path)
    folder = Location(spark, path)
    if not (folder / SUCCESS_MARKER).exists():
        # Tables from other tools have no success marker; accept them if no write is in progress.
        if (folder / _UNCOMMITTED_DIR).exists():
            raise IncompleteTableError(
                f"the table at {path} is half-written; build it again"
            )
        if not folder.data_names():
            raise MissingTableError(
                f"there are no Parquet files at {path}; build that table first"
            )
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if `path` is missing. An invalid table raises."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return read_table(spark, path, schema)


def delivery_file_name(batch_id: str) -> str:
    """Encode an arbitrary batch ID as a safe file name."""
    return "delivery-" + quote(batch_id, safe="").replace("%", "+")


def append_once(
    rows: DataFrame,
    path: str,
    batch_id: str,
    partition_by: str | None = None,
    gather: RepartitionFn = rebalanced,
) -> None:
    """Append a batch to a table exactly once, even if the write is retried or interrupted.

    Files are staged in a hidden directory inside the table and then moved into place. A retry finds
    its success marker and moves only the remaining files, so it also serves as the commit record.
    """
    table = Location(rows.sparkSession, path)
    staging_dir = table / _DELIVERIES_DIR / delivery_file_name(batch_id)
    if not (staging_dir / SUCCESS_MARKER).exists():
        partition_cols = [partition_by] if partition_by else []
        write_files(gather(rows, *partition_cols), staging_dir.path, *partition_cols)
    staging_dir.move_files_to(table)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it has no data files yet."""
    if not Location(spark, path).data_names():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def rebuilding(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a table or layer as incomplete until the enclosed multi-step write succeeds."""
    status_file = Location(spark, folder) / _STATUS
    status_file.write_text("building")
    yield
    status_file.write_text("complete")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last `rebuilding` block for `folder`, if any, completed."""
    return (Location(spark, folder) / _STATUS).read_text() in (None, "complete")


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise if the last `rebuilding` block did not finish, as `folder` may mix old and new data."""
    if not is_complete(spark, folder):
        raise IncompleteTableError(
            f"the last job to change {folder} did not finish; run it again"
        )
