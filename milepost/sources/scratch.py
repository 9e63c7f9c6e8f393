"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from milepost.errors import MilepostError
from milepost.sources.files import Location, WorkFolder
from milepost.sources.tables import PARQUET_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="milepost-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may leave it unset."""
    context = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not folder:
            if not context.master.startswith("local"):
                raise MilepostError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            folder = _get_local_temp_dir().name
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage to avoid recomputation in downstream steps."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession) -> WorkFolder:
    """Create an empty directory in shared storage for tables that back a returned DataFrame."""
    return WorkFolder(Location(spark, get_checkpoint_dir(spark)))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of an empty directory in shared storage and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder.path
    finally:
        folder.discard()


def materialize_parquet(
    rows: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Materialize `rows` as Parquet, which adds compression and column pruning over `materialize`.

    Writes to the checkpoint directory by default. Pass `folder` to write there instead, so that
    the table is deleted along with that directory.
    """
    spark = rows.sparkSession
    path = f"{folder or get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.options(**PARQUET_OPTIONS, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
