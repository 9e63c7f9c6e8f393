"""Audits of ingested data, rows dropped between layers, and issues the quality gates miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    equal_null,
    explode,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.clock import SECONDS_PER_HOUR, utc_date
from milepost.functions.geo import METRES_PER_MILE, distance_m, is_valid_coordinate
from milepost.functions.measures import sum_columns
from milepost.functions.predicates import is_finite, all_not_null
from milepost.operators.joins import lookup_join, union_all
from milepost.operators.silver import dedup_events
from milepost.operators.star import DIMENSIONS, Dimensions
from milepost.operators.timeline import (
    track_order_struct,
    summarize_runs,
    build_tracks,
    with_previous,
)
from milepost.rules import SPEED
from milepost.schemas import EVENT_FIELDS
from milepost.session import create_local_df

# Reasons a silver event is excluded from the fact table, by precedence, with the fields checked.
_NULL_DROP_REASONS = {
    "null_vehicle_id": ["vehicle_id"],
    "null_ts": ["ts"],
    "null_weather": ["weather"],
    "null_location": ["lat", "lon"],
}
ROW_OUTCOMES = ("duplicate", *_NULL_DROP_REASONS, "in_fact")


def ingest_profile(bronze: DataFrame) -> DataFrame:
    """Profile bronze, returning one row per date (`scope` 'date') and one overall row ('all')."""
    vehicle_counts = bronze.groupBy("date", "vehicle_id").agg(
        count("*").alias("event_count"),
        count_if("disengagement").alias("disengagement_count"),
        count_if("hard_brake").alias("hard_brake_count"),
        count_if("autopilot_engaged").alias("engaged"),
        count("autopilot_engaged").alias("mode_known"),
    )

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name)).alias(name)

    profile_aggs = [
        sum_or_zero("event_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        count_distinct("date").alias("date_count"),
        sum_or_zero("disengagement_count"),
        sum_or_zero("hard_brake_count"),
        try_divide(F.sum("engaged"), F.sum("mode_known")).alias("autopilot_share"),
    ]
    per_date = vehicle_counts.groupBy(lit("date").alias("scope"), "date").agg(
        *profile_aggs
    )
    return union_all(
        [per_date, vehicle_counts.agg(lit("all").alias("scope"), *profile_aggs)]
    )


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Return duplicated event ids with their number of copies and distinct versions."""
    return (
        bronze.groupBy(*EVENT_FIELDS)
        .agg(count("*").alias("copies"))
        .groupBy("event_id")
        .agg(
            *sum_columns("copies"),
            count("*").alias("versions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_distinct(utc_date("ts")).alias("date_count"),
        )
        .filter("copies > 1")
    )


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Count bronze rows and disengagements for each outcome in `ROW_OUTCOMES`."""
    count_cols = ("row_count", "disengagement_count")
    count_aggs = count("*").alias(count_cols[0]), count_if("disengagement").alias(
        count_cols[1]
    )
    drop_reasons = [
        when(~all_not_null(*fields), outcome)
        for outcome, fields in _NULL_DROP_REASONS.items()
    ]
    outcome = coalesce(*drop_reasons, lit("in_fact")).alias("fate")

    # Count every row as a duplicate, then reassign rows kept by deduplication to their outcome.
    bronze_counts = bronze.agg(lit("duplicate").alias("fate"), *count_aggs)
    sign_by_outcome = create_map("fate", lit(1), lit("duplicate"), lit(-1))
    adjustments = (
        dedup_events(bronze)
        .groupBy(outcome)
        .agg(*count_aggs)
        .select(explode(sign_by_outcome).alias("fate", "sign"), *count_cols)
        .select("fate", *((col(name) * col("sign")).alias(name) for name in count_cols))
    )
    zero_counts = create_local_df(
        bronze.sparkSession,
        [(name, 0, 0) for name in ROW_OUTCOMES],
        bronze_counts.schema,
    )
    return (
        union_all([zero_counts, bronze_counts, adjustments])
        .groupBy("fate")
        .agg(*sum_columns(*count_cols))
    )


def late_arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Count events by event date and days until first arrival, with cumulative completeness."""
    date_window = Window.partitionBy("event_date")
    cumulative_count = F.sum("event_count").over(date_window.orderBy("days_late"))
    return (
        arrivals.filter(all_not_null("event_id", "ts", "received_at"))
        .groupBy("event_id")
        .agg(
            utc_date(F.min("ts")).alias("event_date"),
            utc_date(F.min("received_at")).alias("arrival_date"),
        )
        .groupBy(
            "event_date", datediff("arrival_date", "event_date").alias("days_late")
        )
        .agg(count("*").alias("event_count"))
        .withColumn(
            "complete_share", cumulative_count / F.sum("event_count").over(date_window)
        )
    )


def orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose `key` is null or missing from the dimension."""
    return lookup_join(fact, dimension.select(key), [key], "left_anti")


def orphan_events(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per event and failed dimension lookup, with the `reason`."""
    map_entries = []
    for dimension in DIMENSIONS:
        silver = dimension.attach_key(silver, dimensions[dimension], "left")
        reason = when(~all_not_null(*dimension.natural_key.values()), "null_value")
        map_entries += [
            lit(dimension.name),
            reason.when(isnull(dimension.key), "unknown_value"),
        ]
    lookup_results = explode(create_map(*map_entries)).alias("dimension", "reason")
    return silver.select("event_id", lookup_results).filter(all_not_null("reason"))


def position_jump_audit(
    silver: DataFrame, top_speed_mph: float = SPEED.high, tolerance_m: float = 100.0
) -> DataFrame:
    """Return events further from the vehicle's previous position than it could have driven."""
    max_distance_m = (
        col("gap_seconds") * (top_speed_mph * METRES_PER_MILE / SECONDS_PER_HOUR)
        + tolerance_m
    )
    displacement_m = distance_m("previous_lat", "previous_lon", "lat", "lon").alias(
        "distance_m"
    )
    return (
        with_previous(
            build_tracks(silver.filter(is_valid_coordinate())),
            ["event_id", "lat", "lon"],
        )
        .select(
            "event_id",
            "vehicle_id",
            "ts",
            "previous_event_id",
            "gap_seconds",
            displacement_m,
        )
        .filter(col("distance_m") > max_distance_m)
    )


def stuck_sensor_runs(silver: DataFrame, min_events: int = 10) -> DataFrame:
    """Find runs of at least `min_events` events where a moving vehicle's speed is constant."""
    is_moving = is_finite("speed_mph") & (col("speed_mph") > 0)
    runs = summarize_runs(
        with_previous(build_tracks(silver), ["speed_mph"]).filter(is_moving),
        starts=~equal_null("speed_mph", "previous_speed_mph"),
        number="run",
        measures={
            "first": (F.min, track_order_struct("speed_mph")),
            "end_ts": (F.max, "ts"),
        },
        min_events=min_events,
    )
    return runs.select(
        col("first.event_id").alias("first_event_id"),
        "vehicle_id",
        col("first.ts").alias("start_ts"),
        "end_ts",
        "event_count",
        "first.speed_mph",
    )
