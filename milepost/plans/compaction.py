"""Compact the small files that appends and late-arriving events leave in bronze."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from milepost.errors import LayoutError, VerificationError
from milepost.schemas import EVENT_FIELDS
from milepost.session import run_concurrently
from milepost.sources.files import Location
from milepost.sources.replacement import StagedOverwrite

TARGET_BYTES = 128 << 20
# The compression ratio is only known after writing, so the file count may need adjusting on retry.
_MAX_ATTEMPTS = 4


def file_sizes(spark: SparkSession, bronze: str) -> dict[str, list[int]]:
    """Return the data file sizes in bytes, keyed by date partition directory name."""
    table = Location(spark, bronze)
    partitions = {name: table / name for name in table.data_names()}
    return {
        name: [(path / file).size() for file in path.data_names()]
        for name, path in partitions.items()
    }


def _is_compact(sizes: Sequence[int], target_bytes: int) -> bool:
    file_count_ok = len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
    return file_count_ok and max(sizes, default=0) <= 2 * target_bytes


def _checksums_match(old: DataFrame, new: DataFrame) -> bool:
    """Compare row counts and sums of row hashes, which avoids shuffling the rows."""
    row_hash = xxhash64(*EVENT_FIELDS, *map(isnull, EVENT_FIELDS)).cast(
        "decimal(20, 0)"
    )
    signed = (
        old.select(lit(1), row_hash)
        .union(new.select(lit(-1), -row_hash))
        .toDF("rows", "hash")
    )
    return not any(signed.agg(F.sum("rows"), F.sum("hash")).first())


def _stage_date(
    replacement: StagedOverwrite, folder: Location, size: int, target_bytes: int
) -> None:
    events = folder.spark.read.option("mergeSchema", True).parquet(folder.path)
    if sorted(events.columns) != sorted(EVENT_FIELDS):
        raise LayoutError(f"{folder.path} has other columns than the event fields")
    # Try coalesce first: it avoids a shuffle, but cannot split or rebalance the old files.
    for partition_fn in [events.coalesce, *[events.repartition] * _MAX_ATTEMPTS]:
        partitioned = partition_fn(math.ceil(size / target_bytes))
        staged = replacement.stage(folder.path, partitioned, same_files=True)
        sizes = [
            Location(folder.spark, unquote(file)).size() for file in staged.inputFiles()
        ]
        if _is_compact(sizes, target_bytes):
            break
        size = sum(sizes)
    else:
        raise VerificationError(
            f"{folder.path} cannot be cut into files of {target_bytes} bytes"
        )
    if not _checksums_match(events, staged):
        raise VerificationError(
            f"the new files of {folder.path} hold other rows than the old ones"
        )


def compact_bronze(
    spark: SparkSession, bronze: str, target_bytes: int = TARGET_BYTES
) -> list[str]:
    """Rewrite the date partitions with too many or oversized files, and return their names.

    Afterwards no file exceeds twice `target_bytes`, and all but one per partition average at least
    half of it. Old files are overwritten only after the new ones have been verified, and the
    receipts of earlier deliveries are preserved. Rerun to recover from an interruption.
    """
    table = Location(spark, bronze)
    if not all(name.startswith("date=") for name in table.data_names()):
        raise LayoutError(
            f"{bronze} holds more than date folders, so it is no bronze layer"
        )
    replacement = StagedOverwrite(spark, bronze)
    rewrites = {
        name: partial(_stage_date, replacement, table / name, sum(sizes), target_bytes)
        for name, sizes in file_sizes(spark, bronze).items()
        if not _is_compact(sizes, target_bytes)
    }
    run_concurrently(spark, rewrites)
    replacement.commit()
    return list(rewrites)
