"""Queries for blocking quality gates, plus audits for issues the gates do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import audits, gates
from milepost.operators.joins import union_all, union_with_label
from milepost.operators.parsing import typed_events
from milepost.plans.warehouse import build_dimensions, store_silver
from milepost.queries.inputs import (
    DELTA,
    SUSPECT,
    TELEMETRY,
    create_persistent_warehouse,
    silver,
    stored_silver,
    table,
    temporary_warehouse,
)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event field in three input tables, flagging missing fields and wrong types."""
    names = TELEMETRY, "telemetry_text", "telemetry_lines"
    results = {name: gates.check_schema(table(spark, data_dir, name)) for name in names}
    return union_with_label(results, "table_name")


def tier1_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, range and uniqueness violations in the initial and faulty batches."""
    names = TELEMETRY, SUSPECT
    results = {
        name: gates.tier1_checks(silver(spark, data_dir, name)) for name in names
    }
    return union_with_label(results, "source")


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delta batch events that fail a lookup against the initial batch's dimensions."""
    with temporary_warehouse(spark) as staging:
        initial_events = store_silver(table(spark, data_dir), staging.silver)
        dimensions = build_dimensions(
            initial_events, create_persistent_warehouse(spark).gold
        )
    return audits.orphan_events(silver(spark, data_dir, DELTA), dimensions)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event IDs and whether their records conflict."""
    return audits.duplicate_audit(table(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows from source to fact table for the initial and faulty batches."""
    feeds = {
        name: typed_events(table(spark, data_dir, name))
        for name in (TELEMETRY, SUSPECT)
    }
    results = {name: audits.layer_reconciliation(feed) for name, feed in feeds.items()}
    return union_with_label(results, "source")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative completeness of each event date by arrival delay in days."""
    arrivals = union_all(table(spark, data_dir, name) for name in (TELEMETRY, DELTA))
    return audits.late_arrival_profile(arrivals)


def position_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly fast position changes, which suggest GPS errors or shared vehicle IDs."""
    return audits.position_jump_audit(stored_silver(spark, data_dir, "lat", "lon"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive events where a moving vehicle reports the same speed."""
    return audits.stuck_sensor_runs(stored_silver(spark, data_dir, "speed_mph"))
