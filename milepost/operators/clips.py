"""Extract clips for replay: a vehicle's raw events around those that match a mining rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from milepost.functions.clock import MICROS_PER_SECOND, period_index
from milepost.functions.predicates import any_of, all_not_null
from milepost.operators import timeline
from milepost.operators.scenarios import mining_rules
from milepost.schemas import LOCATION_BUCKET_COLUMNS, EVENT_FIELDS
from milepost.sources.scratch import materialize_parquet

_CLIP = ["clip_number", "clip_start", "clip_end", "clip_triggers"]


def clip_spans(
    triggers: DataFrame, seconds_before: float, seconds_after: float
) -> DataFrame:
    """Return one row per clip, merging a vehicle's trigger intervals that overlap or touch."""
    if min(seconds_before, seconds_after) < 0:
        raise ValueError("a clip must contain its trigger")
    micros_before = round(seconds_before * MICROS_PER_SECOND)
    micros_after = round(seconds_after * MICROS_PER_SECOND)
    # Triggers within one clip length of each other always merge, so pre-aggregate by time bucket.
    time_bucket = unix_micros("ts") - pmod(
        unix_micros("ts"), lit(micros_before + micros_after + 1)
    )
    trigger_spans = triggers.groupBy("vehicle_id", time_bucket).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("clip_triggers"),
    )
    merged = timeline.merge_spans(
        trigger_spans,
        (micros_before + micros_after) / MICROS_PER_SECOND,
        ["clip_triggers"],
        "clip_number",
    )
    clip_bounds = {
        "clip_start": timestamp_micros(unix_micros("start_ts") - micros_before),
        "clip_end": timestamp_micros(unix_micros("end_ts") + micros_after),
    }
    return merged.withColumns(clip_bounds).select("vehicle_id", *_CLIP)


def _period(ts: str) -> Column:
    return period_index(ts, timeline.SLICE_SECONDS).alias("period")


def clip_events(
    silver: DataFrame,
    spans: DataFrame,
    skew_threshold: int = timeline.SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """Return the events within `clip_spans`, with their clip, `frame` number and `is_trigger`.

    Events are joined only to clips that overlap their time slice and are numbered slice by slice,
    so this scales to clips of any length.
    """
    is_trigger = any_of(mining_rules().values()) & all_not_null(
        "weather", *LOCATION_BUCKET_COLUMNS
    )
    events = silver.select(*EVENT_FIELDS, is_trigger.alias("is_trigger"))
    tracks = timeline.build_tracks(events, crowded_events=skew_threshold)

    periods = explode(sequence(_period("clip_start"), _period("clip_end")))
    slices = tracks.select(*timeline.SLICE_KEY, _period("ts")).distinct()
    overlapping_clips = slices.join(
        spans.withColumn("period", periods), ["vehicle_id", "period"]
    )
    is_in_clip = col("ts").between(col("clip_start"), col("clip_end"))
    matched_events = materialize_parquet(
        tracks.join(overlapping_clips.drop("period"), timeline.SLICE_KEY).filter(
            is_in_clip
        )
    )

    preceding_aggs = {"earlier": (F.sum, lit(1))}
    numbered_events = timeline.with_running_aggregates(
        matched_events, before=preceding_aggs, after={}, scope=["clip_number"]
    )
    frame = (zeroifnull("earlier") + 1).alias("frame")
    return numbered_events.select(*EVENT_FIELDS, *_CLIP, frame, "is_trigger")


def clip_index(events: DataFrame) -> DataFrame:
    """Aggregate the output of `clip_events` to one row per clip, with its `event_count`."""
    return events.groupBy("vehicle_id", *_CLIP).agg(count("*").alias("event_count"))
