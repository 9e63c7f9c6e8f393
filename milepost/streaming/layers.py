"""Streaming bronze and silver layers, and the mileage aggregates derived from silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.clock import SECONDS_PER_HOUR, seconds_between
from milepost.functions.measures import (
    zero_filled_rate,
    miles_on_autopilot,
    sum_columns,
)
from milepost.functions.predicates import is_true
from milepost.operators.dashboard import autopilot_hours
from milepost.operators.joins import null_safe_semi_join
from milepost.plans.incremental import SilverChangeSet, merge_delivery
from milepost.plans.warehouse import Warehouse
from milepost.schemas import BIGINT, BRONZE, DOUBLE, SILVER, STRING, TIMESTAMP, record
from milepost.session import run_concurrently
from milepost.sources.bronze import append_bronze
from milepost.sources.daily_table import DailyTable
from milepost.sources.merge_table import MergeTable, compute_changes
from milepost.sources.tables import append_once, read_appended
from milepost.streaming.feed import for_each_delivery

ODOMETERS = record(
    vehicle_id=STRING,
    event_count=BIGINT,
    last_ts=TIMESTAMP,
    total_miles=DOUBLE,
    autopilot_miles=DOUBLE,
    disengagement_count=BIGINT,
)
TREND = record(
    hour=TIMESTAMP, autopilot_miles=DOUBLE, disengagements=BIGINT, rate=DOUBLE
)


def live_bronze(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Append every incoming row to bronze exactly once."""
    bronze = Warehouse(folder).bronze
    return for_each_delivery(
        arrivals, folder, lambda df, delivery_id: append_bronze(df, bronze, delivery_id)
    )


def read_live_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bronze table written by `live_bronze`."""
    return read_appended(spark, Warehouse(folder).bronze, BRONZE)


def live_silver(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert into silver. A higher-ranked duplicate replaces the stored event, however late."""
    silver = Warehouse(folder).silver
    return for_each_delivery(
        arrivals,
        folder,
        lambda df, delivery_id: merge_delivery(df, silver, delivery_id),
    )


def read_live_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the silver table written by `live_silver`."""
    return read_appended(spark, Warehouse(folder).silver, SILVER).select(*SILVER.names)


def _get_odometer_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the odometer table: one row per vehicle, partitioned by its last event date."""
    return MergeTable(spark, f"{folder}/vehicle_miles", ODOMETERS)


def _upsert_odometers(revision: SilverChangeSet, folder: str) -> None:
    daily_totals = revision.events.groupBy("vehicle_id", "date").agg(
        count("*").alias("event_count"),
        F.max("ts").alias("last_ts"),
        F.sum("miles_segment").alias("total_miles"),
        F.sum(miles_on_autopilot("miles_segment")).alias("autopilot_miles"),
        count_if("disengagement").alias("disengagement_count"),
    )
    history = revision.restate(f"{folder}/vehicle_days", daily_totals)
    odometers = _get_odometer_table(history.spark, folder)
    vehicles = revision.vehicle_days.select("vehicle_id")

    def find_changes() -> DataFrame:
        totals = (
            null_safe_semi_join(history.read(), vehicles, ["vehicle_id"])
            .groupBy("vehicle_id")
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.max("date").alias("date"),
                *sum_columns(
                    "event_count",
                    "total_miles",
                    "autopilot_miles",
                    "disengagement_count",
                ),
            )
        )
        return compute_changes(
            null_safe_semi_join(odometers.read(), vehicles, ["vehicle_id"]), totals
        )

    odometers.upsert(revision.delivery, ["vehicle_id"], find_changes)


def live_vehicle_miles(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain an odometer per vehicle, corrected for late and resent events.

    Totals are stored per vehicle and day, so a correction reprocesses one day of events rather
    than the full history. Each batch updates only the odometers of the vehicles it affects.
    """
    silver = Warehouse(folder).silver
    callbacks = [partial(_upsert_odometers, folder=folder)]
    return for_each_delivery(
        arrivals,
        folder,
        lambda df, delivery_id: merge_delivery(df, silver, delivery_id, callbacks),
    )


def read_vehicle_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current odometers written by `live_vehicle_miles`."""
    return _get_odometer_table(spark, folder).read().select(*ODOMETERS.names)


def live_hourly_trend(
    arrivals: DataFrame, folder: str, punctual_seconds: float = SECONDS_PER_HOUR
) -> DataStreamWriter:
    """Maintain the hourly trend of rows received within `punctual_seconds` of their event time.

    All other rows go to the `set_aside` table for the batch rebuild. Lateness is evaluated per
    row, not against a watermark, so the trend does not depend on micro-batch boundaries.
    """
    is_on_time = is_true(
        F.abs(seconds_between("ts", "received_at")) <= punctual_seconds
    )
    silver = Warehouse(folder).silver

    def update_trend(revision: SilverChangeSet) -> None:
        vehicle_hours = autopilot_hours(revision.events, "vehicle_id", "date")
        fleet = revision.restate(f"{folder}/vehicle_hours", vehicle_hours).read(
            revision.dates
        )
        totals = fleet.groupBy("date", "hour").agg(
            *sum_columns("autopilot_miles", "disengagements")
        )
        trend = DailyTable(revision.silver.spark, f"{folder}/hourly_trend", TREND)
        trend.replace(totals.withColumn("rate", zero_filled_rate()), revision.dates)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            {
                "late": lambda: append_once(
                    batch_df.filter(~is_on_time), f"{folder}/set_aside", delivery_id
                ),
                "punctual": lambda: merge_delivery(
                    batch_df.filter(is_on_time), silver, delivery_id, [update_trend]
                ),
            },
        )

    return for_each_delivery(arrivals, folder, process_batch)


def read_hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current trend written by `live_hourly_trend`."""
    return read_appended(spark, f"{folder}/hourly_trend", TREND).drop("date")
