"""Queries for trips, autopilot stints and disengagement context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.models.corridors import compare_corridors, find_corridors
from milepost.models.unusual_trips import score_trip_anomalies
from milepost.operators import trips
from milepost.plans.intake import recover_events
from milepost.plans.warehouse import store_silver
from milepost.queries.inputs import (
    create_persistent_warehouse,
    silver,
    stored_silver,
    table,
    temporary_warehouse,
)

_DRIVING = ("speed_mph", "autopilot_engaged", "disengagement")


def trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events into trips, splitting on gaps longer than five minutes."""
    return trips.trip_sessions(stored_silver(spark, data_dir, *_DRIVING, "hard_brake"))


def autopilot_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period of autopilot driving with its distance and end reason."""
    return trips.autopilot_stints(stored_silver(spark, data_dir, *_DRIVING, "weather"))


def disengagement_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for autopilot duration in clear, poor and unknown weather."""
    return trips.disengagement_survival(autopilot_stints(spark, data_dir))


def disengagement_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 30 seconds before each disengagement and the time until re-engagement."""
    return trips.disengagement_context(silver(spark, data_dir))


def recover_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing positions and weather within each trip, then write and return the events."""
    with temporary_warehouse(spark) as warehouse:
        store_silver(table(spark, data_dir), warehouse.silver)
        return recover_events(
            spark, warehouse.silver, create_persistent_warehouse(spark).recovered
        )


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips into route corridors and compare their intervention rates with the fleet's."""
    return compare_corridors(find_corridors(stored_silver(spark, data_dir)))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trips by driving anomaly score, with a separate score for sensor anomalies."""
    return score_trip_anomalies(stored_silver(spark, data_dir))
