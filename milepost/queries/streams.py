"""Streaming jobs, backfilled from stored deliveries.

A delivery is replayed in order of arrival as several batches of files. The job is stopped after
each batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from milepost.operators.joins import union_all
from milepost.queries.inputs import DELTA, SUSPECT, TELEMETRY, table
from milepost.session import create_child_session
from milepost.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from milepost.streaming import alerts, layers, sessions
from milepost.streaming.feed import read_arrivals, replay, with_arrival_batch

BATCHES = 3

LiveJob = Callable[[DataFrame, str], DataStreamWriter]
LiveResult = Callable[[SparkSession, str], DataFrame]


def _arrival_batches(
    spark: SparkSession, data_dir: str, name: str = TELEMETRY
) -> DataFrame:
    return with_arrival_batch(table(spark, data_dir, name), BATCHES)


def _backfill(job: LiveJob, batches: DataFrame, folder: str) -> None:
    spark = batches.sparkSession
    with temporary_folder(spark) as input_dir:
        replay(
            {input_dir: batches}, lambda: job(read_arrivals(spark, input_dir), folder)
        )


def _run_streaming_job(
    job: LiveJob, read_result: LiveResult, batches: DataFrame
) -> DataFrame:
    """Run a streaming job on all batches and return its result, discarding intermediate tables."""
    spark = batches.sparkSession
    with temporary_folder(spark) as folder:
        _backfill(job, batches, folder)
        return materialize(read_result(spark, folder))


def _bronze_counts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return (
        layers.read_live_bronze(spark, folder)
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_events"),
            count_if("disengagement").alias("disengagement_count"),
        )
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two deliveries into bronze, with a restart between them, and count rows per date."""
    deliveries = union_all(
        table(spark, data_dir, name).withColumn("batch", lit(batch_number))
        for batch_number, name in enumerate([TELEMETRY, DELTA])
    )
    return _run_streaming_job(layers.live_bronze, _bronze_counts_by_date, deliveries)


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into silver and return the resulting table."""
    folder = create_scratch_folder(spark).path
    _backfill(layers.live_silver, _arrival_batches(spark, data_dir), folder)
    return layers.read_live_silver(spark, folder)


def stream_vehicle_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's running mileage and disengagement count."""
    batches = _arrival_batches(spark, data_dir)
    return _run_streaming_job(
        layers.live_vehicle_miles, layers.read_vehicle_miles, batches
    )


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly intervention rate from rows that arrived within an hour of event time."""
    batches = _arrival_batches(spark, data_dir)
    return _run_streaming_job(
        layers.live_hourly_trend, layers.read_hourly_trend, batches
    )


def stream_scenario_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per event and mining rule matched by any copy of that event."""
    batches = _arrival_batches(spark, data_dir)
    return _run_streaming_job(
        alerts.live_scenario_alerts, alerts.read_scenario_alerts, batches
    )


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of out-of-order events into trips."""
    batches = _arrival_batches(spark, data_dir)
    return _run_streaming_job(sessions.live_trips, sessions.read_trips, batches)


def stream_vehicle_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vehicle's telemetry gaps longer than a day, including ongoing gaps."""
    batches = _arrival_batches(spark, data_dir)
    return _run_streaming_job(sessions.live_silences, sessions.read_silences, batches)


def stream_brake_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hard brakes followed within ten seconds by a disengagement in the same vehicle."""
    batches = _arrival_batches(spark, data_dir)
    return _run_streaming_job(
        alerts.live_brake_takeovers, alerts.read_brake_takeovers, batches
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null and range checks per arrival hour on a valid and an invalid feed."""
    folder = create_scratch_folder(spark).path
    # Each state partition writes files in every batch, and hourly counts need only a few partitions.
    stream_spark = create_child_session(spark, {"spark.sql.shuffle.partitions": "4"})
    with temporary_folder(spark) as root:
        input_dirs = {name: f"{root}/{name}" for name in (TELEMETRY, SUSPECT)}

        def build_writer() -> DataStreamWriter:
            feeds = {
                name: read_arrivals(stream_spark, path)
                for name, path in input_dirs.items()
            }
            return alerts.live_quality_monitor(feeds, folder)

        replay(
            {
                path: _arrival_batches(spark, data_dir, name)
                for name, path in input_dirs.items()
            },
            build_writer,
        )
    return alerts.read_quality_verdicts(spark, folder)
