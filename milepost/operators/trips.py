"""Trip sessionization, autopilot stints and disengagement analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    product,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from milepost.functions.clock import MICROS_PER_SECOND, period_index, seconds_between
from milepost.functions.measures import miles_driven, miles_on_autopilot
from milepost.functions.predicates import is_true, poor_weather, all_not_null
from milepost.operators import timeline
from milepost.operators.joins import union_all
from milepost.rules import FAIR_WEATHER, TRIP_GAP_SECONDS
from milepost.sources.scratch import materialize_parquet

TRIP_KEY = ["vehicle_id", "trip_number"]

# The aggregate function for each metric in the lookback window before a disengagement.
_LEAD_UP_AGGREGATES = {
    "events": F.sum,
    "hard_brakes": F.sum,
    "speed_sum": F.sum,
    "speeds": F.sum,
    "min_accel": F.min,
}


def trip_tracks(
    silver: DataFrame,
    gap_seconds: int,
    crowded_events: int = timeline.SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """Build tracks with slices no longer than `gap_seconds`, so that no slice spans two trips."""
    return timeline.build_tracks(
        silver, min(gap_seconds, timeline.SLICE_SECONDS), crowded_events
    )


def trip_numbers(tracks: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the `trip_number` of each slice from `trip_tracks`."""
    numbered_spans = timeline.number_sessions(
        timeline.slice_spans(tracks), gap_seconds, "trip_number"
    )
    return numbered_spans.select(*timeline.SLICE_KEY, "trip_number")


def _trip_steps(tracks: DataFrame, gap_seconds: int, *fields: str) -> DataFrame:
    continues_trip = is_true(col("gap_seconds") <= gap_seconds)
    miles = miles_driven(when(continues_trip, col("gap_seconds")))
    steps = timeline.with_previous(tracks, fields)
    return steps.withColumns({"continues_trip": continues_trip, "miles": miles})


def trip_events(
    silver: DataFrame, *fields: str, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Add each event's `trip_number`, `continues_trip` flag and `miles` within the trip.

    Also adds `previous_<field>` for `fields`. `silver` is scanned three times, so persist it first.
    """
    tracks = trip_tracks(silver, gap_seconds)
    numbered_slices = trip_numbers(tracks, gap_seconds)
    return _trip_steps(tracks, gap_seconds, *fields).join(
        numbered_slices, timeline.SLICE_KEY
    )


def trip_sessions(silver: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Return one row per trip: a vehicle's consecutive events at most `gap_seconds` apart."""
    totals = {
        "event_count": count("*"),
        "miles": F.sum("miles"),
        "autopilot_miles": F.sum(miles_on_autopilot("miles")),
        "disengagement_count": count_if("disengagement"),
        "hard_brake_count": count_if("hard_brake"),
    }
    steps = _trip_steps(trip_tracks(silver, gap_seconds), gap_seconds)
    spans = timeline.slice_spans(
        steps, *(total.alias(name) for name, total in totals.items())
    )
    return timeline.merge_spans(spans, gap_seconds, list(totals), "trip_number")


def autopilot_stints(
    silver: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Return one row per continuous period on autopilot within a trip, with its `end_reason`."""
    tracks = trip_tracks(silver, gap_seconds)
    steps = _trip_steps(tracks, gap_seconds, "autopilot_engaged", "disengagement")
    engaged = is_true("autopilot_engaged")
    stint_is_open = (
        col("continues_trip")
        & is_true("previous_autopilot_engaged")
        & ~is_true("previous_disengagement")
    )
    # A manual event that ends an open stint is kept in its run to determine `end_reason`.
    stints = timeline.summarize_runs(
        steps.filter(engaged | stint_is_open),
        starts=~stint_is_open,
        number="stint_number",
        measures={
            "start_ts": (F.min, "ts"),
            "end_ts": (F.max, when(engaged, col("ts"))),
            "miles": (F.sum, miles_on_autopilot("miles")),
            "start_weather": (F.max, when(~stint_is_open, col("weather"))),
            "disengaged": (F.max, engaged & is_true("disengagement")),
            "switched_off": (F.max, ~engaged),
        },
    )
    end_reason = when(col("disengaged"), "disengagement").when(
        col("switched_off"), "manual"
    )
    return stints.select(
        "vehicle_id",
        "stint_number",
        "start_ts",
        "end_ts",
        (col("event_count") - col("switched_off").cast("int")).alias("event_count"),
        "miles",
        "start_weather",
        end_reason.otherwise("trip_end").alias("end_reason"),
    )


def disengagement_survival(stints: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves of autopilot stint duration per weather group.

    Stints that end without a disengagement are right-censored. The windows run over distinct
    whole-second durations, not over individual stints.
    """
    weather_group = when(poor_weather(), "poor").when(
        all_not_null("weather"), FAIR_WEATHER
    )
    window = Window.partitionBy("weather_group")
    conditional_survival = 1 - col("disengaged") / col("at_risk")
    return (
        stints.withColumnRenamed("start_weather", "weather")
        .groupBy(
            weather_group.otherwise("unknown").alias("weather_group"),
            floor(seconds_between("start_ts", "end_ts")).alias("seconds"),
        )
        .agg(
            count("*").alias("ended"),
            count_if(col("end_reason") == "disengagement").alias("disengaged"),
        )
        .withColumn("at_risk", F.sum("ended").over(window.orderBy(desc("seconds"))))
        .filter("disengaged > 0")
        .withColumn(
            "survival", product(conditional_survival).over(window.orderBy("seconds"))
        )
        .select("weather_group", "seconds", "at_risk", "disengaged", "survival")
    )


def _aggregate_lead_ups(
    readings: DataFrame,
    disengagements: DataFrame,
    lookback_seconds: int,
    crowded_events: int,
) -> DataFrame:
    """Aggregate the readings in the `lookback_seconds` before each disengagement, in linear time.

    A sliding frame costs O(events * events per frame), which is prohibitive for a hot key. Instead,
    time is split into blocks of `lookback_seconds`. Each lookback window covers the rows before the
    disengagement in its own block, plus the rows from the window's start onward in the previous
    block. Both parts are running aggregates.
    """
    probe_ts = timestamp_micros(
        unix_micros("ts") - col("blocks_back") * lookback_seconds * MICROS_PER_SECOND
    )
    probes = disengagements.withColumn("blocks_back", explode(lit([0, 1]))).withColumns(
        {"takeover_ts": col("ts"), "ts": probe_ts}
    )
    # Readings have a null `blocks_back`, so they sort after probes with the same timestamp.
    order = ["ts", "blocks_back", "event_id"]
    tracks = timeline.build_tracks(
        union_all([readings, probes]), lookback_seconds, crowded_events, order
    )
    head_measures, tail_measures = (
        {
            f"{side}_{name}": (agg_fn, name)
            for name, agg_fn in _LEAD_UP_AGGREGATES.items()
        }
        for side in ("head", "tail")
    )

    def select_partial_agg(name: str) -> Column:
        is_current_block = col("blocks_back") == 0
        return when(is_current_block, col(f"head_{name}")).otherwise(
            col(f"tail_{name}")
        )

    blocks = tracks.withColumn("block", period_index("ts", lookback_seconds))
    return (
        timeline.with_running_aggregates(
            blocks, head_measures, tail_measures, order, scope=["block"]
        )
        .filter(all_not_null("blocks_back"))
        .withColumn("ts", col("takeover_ts"))
        .groupBy(*disengagements.columns)
        .agg(
            *(
                agg_fn(select_partial_agg(name)).alias(name)
                for name, agg_fn in _LEAD_UP_AGGREGATES.items()
            )
        )
    )


def disengagement_context(
    silver: DataFrame,
    lookback_seconds: int = 30,
    crowded_events: int = timeline.SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """Compute lookback metrics and the time until autopilot resumed for each disengagement."""
    key_cols = ["event_id", "vehicle_id", "ts"]
    fields = "speed_mph", "accel", "hard_brake", "autopilot_engaged", "disengagement"
    events = materialize_parquet(
        silver.filter(all_not_null("vehicle_id", "ts")).select(*key_cols, *fields)
    )
    disengagements = events.filter("disengagement").select(*key_cols)
    engaged = events.filter("autopilot_engaged").select(
        *key_cols, col("ts").alias("resumed_at")
    )
    with_resumed_at = materialize_parquet(
        timeline.as_of_join_forward(
            disengagements, engaged, "resumed_at", crowded_events
        )
    )
    readings = events.select(
        *key_cols,
        lit(1).alias("events"),
        col("hard_brake").cast("int").alias("hard_brakes"),
        col("speed_mph").alias("speed_sum"),
        all_not_null("speed_mph").cast("int").alias("speeds"),
        col("accel").alias("min_accel"),
    )
    return _aggregate_lead_ups(
        readings, with_resumed_at, lookback_seconds, crowded_events
    ).select(
        *key_cols,
        zeroifnull("events").alias("prior_events"),
        zeroifnull("hard_brakes").alias("prior_hard_brakes"),
        try_divide("speed_sum", "speeds").alias("prior_mean_speed"),
        col("min_accel").alias("prior_min_accel"),
        seconds_between("ts", "resumed_at").alias("seconds_to_reengage"),
    )
