"""SparkSession creation and helpers that work with any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import milepost

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(milepost)

K = TypeVar("K")
V = TypeVar("V")

_CONCURRENT_ACTIONS = 16

# These settings never affect results, so the library also works with externally created sessions.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Both features only add planning overhead here: no job adds JARs or shares its Spark instance.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("milepost")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the original value on exit."""
    original = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable eager shuffle file cleanup for a block in which every step writes to a table."""
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def create_child_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the settings of `spark` plus `overrides`, leaving `spark` unchanged."""
    child = spark.newSession()
    conf = spark.conf
    inherited = {
        key: value for key, value in conf.getAll.items() if conf.isModifiable(key)
    }
    for key, value in {**inherited, **overrides}.items():
        child.conf.set(key, value)
    return child


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently to improve core utilization.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. It runs no job, but is only approximate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of check results or coefficients, without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)
