"""Input table readers, reference timestamps and scratch warehouses shared by the queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.silver import silver_events
from milepost.operators.star import drive_events
from milepost.plans.warehouse import Warehouse, build_gold, store_silver
from milepost.schemas import LOCATION_BUCKET_COLUMNS
from milepost.sources.run_state import RunState
from milepost.sources.scratch import (
    create_scratch_folder,
    materialize_parquet,
    temporary_folder,
)

# Table names for the initial batch, the subsequent delta batch and a batch from faulty devices.
TELEMETRY = "telemetry"
DELTA = "telemetry_delta"
SUSPECT = "telemetry_suspect"

# Processing time of the initial batch.
AS_OF = datetime(2025, 3, 17, 2, tzinfo=timezone.utc)
# Models are trained on events before this cutoff and applied to the remaining events.
TRAINING_CUTOFF = datetime(2025, 3, 14, tzinfo=timezone.utc)
# Updates received before this cutoff form the first registry batch.
FIRST_REGISTRY_LOAD = datetime(2025, 3, 10, tzinfo=timezone.utc)

# Columns required by the safety metrics and the event completeness filter.
SAFETY_FIELDS = (
    "speed_mph",
    "autopilot_engaged",
    "disengagement",
    "weather",
    *LOCATION_BUCKET_COLUMNS,
)


def table(spark: SparkSession, data_dir: str, name: str = TELEMETRY) -> DataFrame:
    """Read an input Parquet table using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def silver(spark: SparkSession, data_dir: str, name: str = TELEMETRY) -> DataFrame:
    """Return the deduplicated events for one batch."""
    return silver_events(table(spark, data_dir, name))


def stored_silver(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Materialize the initial batch's deduplicated events for jobs that scan them repeatedly.

    Selects `event_id`, `vehicle_id`, `ts` and the given fields, or all columns if none are given.
    """
    events = silver(spark, data_dir)
    return materialize_parquet(
        events.select("event_id", "vehicle_id", "ts", *fields) if fields else events
    )


def load_drive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial batch's complete events with their mileage."""
    return drive_events(stored_silver(spark, data_dir, *SAFETY_FIELDS))


def create_persistent_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that outlives the query, so the result can read from it lazily."""
    return Warehouse(create_scratch_folder(spark).path)


@contextmanager
def temporary_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse that is deleted on exit. Materialize any results needed later."""
    with temporary_folder(spark) as root:
        yield Warehouse(root)


@contextmanager
def temporary_gold(
    spark: SparkSession, data_dir: str, name: str = TELEMETRY, by_date: bool = False
) -> Iterator[Warehouse]:
    """Yield a `temporary_warehouse` with silver and gold layers built from one batch."""
    with temporary_warehouse(spark) as warehouse:
        store_silver(table(spark, data_dir, name), warehouse.silver, by_date)
        build_gold(spark, warehouse.silver, warehouse.gold, by_date)
        yield warehouse


def seed_run_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> RunState:
    """Seed a warehouse with the run history and vehicle roster that predate the initial batch."""
    state = RunState(spark, warehouse.state)
    history = table(spark, data_dir, "run_history")
    roster = table(spark, data_dir, "run_vehicles")
    state.import_baseline(history, roster)
    return state
