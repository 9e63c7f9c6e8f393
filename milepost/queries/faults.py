"""Queries that inject faults into real events to verify that monitoring detects them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import faults
from milepost.plans import monitoring
from milepost.plans.warehouse import store_silver
from milepost.queries.inputs import AS_OF, silver, table, temporary_warehouse
from milepost.schemas import EVENT_FIELDS
from milepost.sources.scratch import materialize_parquet


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir).select(*EVENT_FIELDS)


def inject_vehicle_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all events for 20% of the vehicles."""
    return faults.inject_vehicle_drop(materialize_parquet(_events(spark, data_dir)))


def inject_disengagement_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a seeded spike in disengagements into the events."""
    return faults.inject_disengagement_spike(_events(spark, data_dir))


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set speed to null in a seeded 5% sample of the events."""
    return faults.inject_nulls(_events(spark, data_dir))


def inject_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 30% sample of the events."""
    return faults.inject_volume_drop(_events(spark, data_dir))


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each fault's target check before and after injection."""
    with temporary_warehouse(spark) as warehouse:
        return monitoring.fault_drill(
            store_silver(table(spark, data_dir), warehouse.silver), AS_OF
        )
