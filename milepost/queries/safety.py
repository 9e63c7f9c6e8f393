"""The safety metric and its breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.models import attribution
from milepost.models.bootstrap import compute_bootstrap_intervals
from milepost.operators import safety
from milepost.plans.publishing import build_metric
from milepost.queries.inputs import (
    SAFETY_FIELDS,
    load_drive_events,
    silver,
    stored_silver,
    table,
    temporary_gold,
)
from milepost.sources.scratch import materialize


def metric_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute miles per disengagement and interventions per 1,000 miles from the star schema."""
    with temporary_gold(spark, data_dir) as warehouse:
        return materialize(build_metric(spark, warehouse.gold))


def safety_without_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric excluding miles attributed to parked time or telemetry gaps."""
    return safety.safety_without_gaps(load_drive_events(spark, data_dir))


def safety_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric for every combination of model, mode, weather and time of day."""
    return safety.safety_cube(load_drive_events(spark, data_dir))


def safety_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric by vehicle firmware and sensor kit as of event time."""
    updates = table(spark, data_dir, "vehicle_updates")
    return safety.safety_by_firmware(
        stored_silver(spark, data_dir, *SAFETY_FIELDS), updates
    )


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's safety measures with those of its model."""
    return safety.vehicle_scorecard(silver(spark, data_dir))


def adjusted_vehicle_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected disengagements per vehicle, adjusted for weather and speed."""
    return attribution.compute_adjusted_vehicle_rates(silver(spark, data_dir))


def safety_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vehicles to get a 95% confidence interval for each slice's intervention rate."""
    return compute_bootstrap_intervals(load_drive_events(spark, data_dir))
