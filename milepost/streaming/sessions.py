"""Streaming sessionization of vehicle trips and contact gaps. Late rows extend or merge sessions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.clock import SECONDS_PER_DAY, seconds_between, utc_date
from milepost.functions.predicates import is_true, all_not_null
from milepost.operators import timeline
from milepost.operators.joins import build_range_filter, union_all
from milepost.operators.silver import with_date
from milepost.rules import TRIP_GAP_SECONDS
from milepost.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, record
from milepost.sources.daily_table import DailyTable, Dates, distinct_dates
from milepost.sources.merge_table import MergeTable, compute_changes
from milepost.sources.scratch import materialize
from milepost.sources.tables import append_once, read_optional, write_table
from milepost.streaming.feed import for_each_delivery

SPANS = record(vehicle_id=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP)
TRIPS = record(SPANS, reading_count=BIGINT, disengaged_readings=BIGINT)
READINGS = record(vehicle_id=STRING, ts=TIMESTAMP, disengaged=BOOLEAN)
CONTACT_GAPS = record(
    vehicle_id=STRING,
    last_contact=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_seconds=DOUBLE,
)


def _merge_sessions(
    sessions: MergeTable,
    delivery_id: str,
    spans: DataFrame,
    dates: Dates,
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> None:
    """Merge new spans on `dates` into the stored sessions, replacing those within the session gap.

    Sessions are partitioned by end date, so older partitions can be pruned.
    """

    def find_changes() -> DataFrame:
        min_date = min(dates)
        lookback = math.ceil(gap_seconds / SECONDS_PER_DAY)
        stored = sessions.read(
            {day for day in sessions.dates() if (min_date - day).days <= lookback}
        )
        stored = stored.join(spans.select("vehicle_id").distinct(), "vehicle_id")
        combined = union_all(
            [stored, spans.drop(timeline.SLICE).withColumn("is_new", lit(True))]
        )
        has_new_spans = F.max("is_new").over(
            Window.partitionBy("vehicle_id", "session")
        )
        sessionized = timeline.number_sessions(combined, gap_seconds, "session")
        affected = materialize(
            sessionized.withColumn("has_news", has_new_spans).filter("has_news")
        )
        merged = timeline.merge_spans(affected, gap_seconds, sum_cols)
        superseded = affected.filter(isnull("is_new"))
        return compute_changes(
            superseded, merged.withColumn("date", utc_date("end_ts"))
        )

    if dates:
        sessions.upsert(delivery_id, ["vehicle_id", "start_ts"], find_changes)


def live_trips(
    arrivals: DataFrame, folder: str, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataStreamWriter:
    """Sessionize readings into trips in any arrival order, deduplicating by vehicle and time."""
    keys = ["vehicle_id", "ts"]

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        readings = DailyTable(batch_df.sparkSession, f"{folder}/readings", READINGS)
        incoming = materialize(
            with_date(batch_df.filter(all_not_null(*keys)))
            .groupBy(*keys, "date")
            .agg(bool_or(is_true("disengagement")).alias("disengaged"))
        )
        dates = distinct_dates(incoming)
        existing = (
            readings.read(dates)
            .filter(build_range_filter(incoming, "ts"))
            .join(incoming.select(*keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.max("disengaged").alias("was"))
        )
        # Keep new readings, and existing ones that are flagged as disengaged for the first time.
        is_new = isnull("was")
        newly_flagged = col("disengaged") & ~col("was")
        updates = materialize(
            incoming.join(existing, keys, "left").filter(is_new | newly_flagged)
        )
        spans = timeline.slice_spans(
            timeline.with_time_slice(updates, gap_seconds),
            count_if(is_new).alias("reading_count"),
            count_if("disengaged").alias("disengaged_readings"),
        )
        # Write the readings last so that a batch retried before then produces the same updates.
        trips = MergeTable(batch_df.sparkSession, f"{folder}/trips", TRIPS)
        _merge_sessions(
            trips,
            delivery_id,
            spans,
            dates,
            gap_seconds,
            ["reading_count", "disengaged_readings"],
        )
        append_once(
            updates.drop("was"), readings.folder.path, delivery_id, partition_by="date"
        )

    return for_each_delivery(
        arrivals.select(*keys, "disengagement"), folder, process_batch
    )


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current trips written by `live_trips`, including those still in progress."""
    return MergeTable(spark, f"{folder}/trips", TRIPS).read().select(*TRIPS.names)


def _find_contact_gaps(sessions: DataFrame, limit_seconds: int) -> DataFrame:
    latest_micros = sessions.agg(unix_micros(F.max("end_ts"))).first()[0]
    next_start = lead("start_ts").over(
        Window.partitionBy("vehicle_id").orderBy("start_ts")
    )
    gap_end = coalesce(
        "resumed_at", timestamp_micros(lit(latest_micros).cast("bigint"))
    )
    return (
        sessions.withColumns({"last_contact": col("end_ts"), "resumed_at": next_start})
        .withColumn("silent_seconds", seconds_between("last_contact", gap_end))
        .filter(col("silent_seconds") > limit_seconds)
        .select(*CONTACT_GAPS.names)
    )


def live_silences(
    arrivals: DataFrame, folder: str, limit_seconds: int = SECONDS_PER_DAY
) -> DataStreamWriter:
    """Report vehicles that sent no data for more than `limit_seconds`, and when they resumed.

    The latest arrival across all vehicles serves as the current time, so ongoing gaps are reported.
    The only state is one row per session of continuous contact with a vehicle.
    """

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        sessions = MergeTable(batch_df.sparkSession, f"{folder}/presence", SPANS)
        spans = materialize(
            timeline.slice_spans(timeline.with_time_slice(batch_df, limit_seconds))
        )
        dates = distinct_dates(spans.select(utc_date("start_ts").alias("date")))
        _merge_sessions(sessions, delivery_id, spans, dates, limit_seconds)
        write_table(
            _find_contact_gaps(sessions.read(), limit_seconds), f"{folder}/silences"
        )

    contacts = arrivals.select("vehicle_id", col("received_at").alias("ts"))
    return for_each_delivery(contacts, folder, process_batch)


def read_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current contact gaps written by `live_silences`."""
    return read_optional(spark, f"{folder}/silences", CONTACT_GAPS)
