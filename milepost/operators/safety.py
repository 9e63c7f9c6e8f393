"""The safety metric: autopilot miles per disengagement, and interventions per 1,000 such miles.

Events are always pre-aggregated by group, so labels, slices and cubes expand only the few
aggregated rows, never the raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from milepost.functions.clock import day_part, period_index, utc_date
from milepost.functions.measures import (
    RATIO_COLUMNS,
    TOTAL_COLUMNS,
    driving_mode,
    event_totals,
    rate_per_1k,
    safety_ratios,
    sum_columns,
)
from milepost.functions.predicates import in_range
from milepost.functions.text import vehicle_model
from milepost.operators.distributions import exact_median
from milepost.operators.joins import union_all
from milepost.operators.star import TIME, WEATHER, Star, complete_events, drive_events
from milepost.operators.timeline import (
    SKEW_THRESHOLD_EVENTS,
    SLICE_SECONDS,
    as_of_join_backward,
)
from milepost.rules import SPEED, TRIP_GAP_SECONDS
from milepost.session import create_local_df
from milepost.sources.scratch import materialize, materialize_parquet

SLICE_COLUMNS = ("slice_dimension", "slice_value")
SLICE_DIMENSIONS = ("mode", "weather", "time_of_day")
OVERALL = ("overall", "all")


def with_slice_labels(events: DataFrame) -> DataFrame:
    """Add the `mode` and `time_of_day` slice labels; `weather` is already present."""
    return events.withColumns({"mode": driving_mode(), "time_of_day": day_part("ts")})


def metric_base(star: Star) -> DataFrame:
    """Return every fact row with the three labels used to slice the metric."""
    return with_slice_labels(star.with_members(WEATHER))


def safety_by(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the six safety measures from events with mileage, per group or overall."""
    return events.groupBy(*group_cols).agg(*event_totals()).withColumns(safety_ratios())


def explode_slices(labelled: DataFrame) -> DataFrame:
    """Explode each labelled row into one row for each of its four slices."""
    slices = [lit(part) for part in OVERALL]
    for dimension in SLICE_DIMENSIONS:
        slices += [lit(dimension), col(dimension)]
    exploded = labelled.select(explode(create_map(*slices)).alias(*SLICE_COLUMNS), "*")
    return exploded.drop(*SLICE_DIMENSIONS)


def _sliced_metric(totals: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    # This zero-count row ensures the overall slice exists even when there are no events.
    placeholder = create_local_df(
        totals.sparkSession,
        [(*OVERALL, 0, 0)],
        "slice_dimension string, slice_value string, disengagement_count long, event_count long",
    )
    return (
        union_all([explode_slices(totals), placeholder])
        .groupBy(*SLICE_COLUMNS)
        .agg(*sum_columns(*TOTAL_COLUMNS, *extra_cols))
        .withColumns(safety_ratios())
        .select(*SLICE_COLUMNS, *TOTAL_COLUMNS, *RATIO_COLUMNS, *extra_cols)
    )


def metric_safety(star: Star) -> DataFrame:
    """Compute the headline metric: one row overall and one per mode, weather and time of day."""
    weather_dim = star.dimensions[WEATHER].select(
        WEATHER.key, col("condition").alias("weather")
    )
    time_dim = star.dimensions[TIME].select(TIME.key, "time_of_day")
    totals = (
        star.fact.groupBy(WEATHER.key, TIME.key, "autopilot_engaged")
        .agg(*event_totals())
        .withColumn("mode", driving_mode())
        .join(weather_dim, WEATHER.key)
        .join(time_dim, TIME.key)
    )
    return _sliced_metric(totals)


def is_slice(dimension: str, value: str) -> Column:
    """Return a predicate that matches the metric row for the given slice."""
    return (col("slice_dimension") == dimension) & (col("slice_value") == value)


def metric_slice(metric: DataFrame, dimension: str, value: str) -> DataFrame:
    """Filter the metric to one slice; the result is empty if the slice does not exist."""
    return metric.filter(is_slice(dimension, value))


def safety_without_gaps(
    events: DataFrame, gap_seconds: float = TRIP_GAP_SECONDS
) -> DataFrame:
    """Compute the metric from `drive_events`, excluding parked time and reporting gaps.

    The miles attributed to those gaps are reported separately as `gap_miles`.
    """
    is_gap = col("gap_seconds") > gap_seconds
    miles = col("miles_segment")
    adjusted = events.withColumns(
        {
            "miles_segment": when(is_gap, 0.0).otherwise(miles),
            "gap_miles": when(is_gap, miles).otherwise(0.0),
        }
    )
    grouped = with_slice_labels(adjusted).groupBy(*SLICE_DIMENSIONS)
    return _sliced_metric(
        grouped.agg(*event_totals(), *sum_columns("gap_miles")), ["gap_miles"]
    )


def safety_cube(events: DataFrame) -> DataFrame:
    """Cube the measures of `drive_events` by model and slice labels; null means all values."""
    return (
        with_slice_labels(events)
        # Grouping by vehicle first parses each id a few times instead of once per event.
        .groupBy("vehicle_id", *SLICE_DIMENSIONS)
        .agg(*event_totals())
        .withColumn("model", vehicle_model("vehicle_id"))
        .cube("model", *SLICE_DIMENSIONS)
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .withColumns(safety_ratios())
    )


def vehicle_day_totals(events: DataFrame) -> DataFrame:
    """Aggregate `drive_events` into totals per vehicle, weather and UTC `date`."""
    grouped = events.groupBy("vehicle_id", "weather", utc_date("ts").alias("date"))
    return grouped.agg(*event_totals())


def daily_safety(totals: DataFrame) -> DataFrame:
    """Compute the safety measures per `day` and weather from `vehicle_day_totals`."""
    grouped = totals.groupBy(col("date").alias("day"), "weather")
    return grouped.agg(*sum_columns(*TOTAL_COLUMNS)).withColumns(safety_ratios())


def safety_by_firmware(
    silver: DataFrame, updates: DataFrame, crowded_events: int = SKEW_THRESHOLD_EVENTS
) -> DataFrame:
    """Compute the safety measures by the firmware and sensor kit in use at event time.

    `registered` is false for events that precede their vehicle's first registry entry.
    """
    registry_entries = updates.select(
        "vehicle_id",
        col("changed_at").alias("ts"),
        struct("changed_at", "update_id", "firmware", "sensor_kit").alias("entry"),
    )
    # Events in a period with no update share one entry, so aggregate them before the as-of join.
    period = period_index("ts", SLICE_SECONDS).alias("period")
    update_periods = registry_entries.select(
        "vehicle_id", period, lit(True).alias("changing")
    ).distinct()
    partial_totals = materialize_parquet(
        drive_events(silver, update_periods, crowded_events)
        .groupBy("vehicle_id", period, when(col("changing"), col("ts")))
        .agg(F.min("ts").alias("ts"), *event_totals())
        .select("vehicle_id", "ts", *TOTAL_COLUMNS)
    )
    return (
        as_of_join_backward(partial_totals, registry_entries, "entry", crowded_events)
        .select(
            "*",
            isnotnull("entry").alias("registered"),
            "entry.firmware",
            "entry.sensor_kit",
        )
        .groupBy("registered", "firmware", "sensor_kit")
        .agg(
            count_distinct("vehicle_id").alias("vehicle_count"),
            *sum_columns(*TOTAL_COLUMNS),
        )
        .withColumns(safety_ratios())
    )


def vehicle_scorecard(silver: DataFrame) -> DataFrame:
    """Compute each vehicle's measures, usage stats and intervention rate relative to its model."""
    silver = materialize_parquet(silver.drop("accel", "lat", "lon", "ts_hour"))
    vehicle_stats = materialize(
        drive_events(silver)
        .groupBy("vehicle_id")
        .agg(
            *event_totals(),
            count_distinct(utc_date("ts")).alias("active_days"),
            count_if("hard_brake").alias("hard_brake_count"),
        )
        .withColumns({"model": vehicle_model("vehicle_id"), **safety_ratios()})
    )
    model_rate = rate_per_1k(
        F.sum("disengagement_count"), F.sum("total_autopilot_miles")
    )
    # Safe to broadcast: one row for each of the four models.
    model_stats = broadcast(
        vehicle_stats.groupBy("model").agg(model_rate.alias("model_rate_per_1k"))
    )
    valid_speeds = complete_events(silver).filter(in_range(SPEED))
    median_speeds = exact_median(valid_speeds, "vehicle_id", "speed_mph")
    return (
        vehicle_stats.join(model_stats, "model")
        .join(median_speeds, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "model",
            *TOTAL_COLUMNS,
            *RATIO_COLUMNS,
            "active_days",
            "hard_brake_count",
            "median_speed_mph",
            "model_rate_per_1k",
            try_divide("intervention_rate_per_1k", "model_rate_per_1k").alias(
                "relative_rate"
            ),
        )
    )
