"""Recover events the fact table would drop by imputing missing values from the same trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    size,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.clock import seconds_between
from milepost.functions.geo import is_valid_coordinate
from milepost.functions.predicates import true_condition_names, all_not_null
from milepost.operators.timeline import (
    SKEW_THRESHOLD_EVENTS,
    track_order_struct,
    with_running_aggregates,
)
from milepost.operators.trips import trip_numbers, trip_tracks
from milepost.rules import TRIP_GAP_SECONDS
from milepost.schemas import EVENT_FIELDS


def _interpolate_coordinate(coordinate: str) -> Column:
    prev_fix = col("fix_before")
    next_fix = col("fix_after")
    elapsed, gap = (
        seconds_between(prev_fix["ts"], end_ts) for end_ts in ("ts", next_fix["ts"])
    )
    fraction = try_divide(elapsed, gap)
    return prev_fix[coordinate] + (
        next_fix[coordinate] - prev_fix[coordinate]
    ) * zeroifnull(fraction)


def impute_from_trips(
    silver: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    crowded_events: int = SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """Return the events that belong to a trip, with null coordinates and weather imputed from it.

    Coordinates are interpolated in time between the previous and next valid positions. Weather is
    forward-filled, or else backfilled. `filled` lists the imputed fields, and `recovered` flags
    events that imputation made complete. Imputed values are never used to impute others.
    """
    tracks = trip_tracks(silver.select(*EVENT_FIELDS), gap_seconds, crowded_events)
    observations = {
        "fix": when(is_valid_coordinate(), track_order_struct("lat", "lon")),
        "sky": when(all_not_null("weather"), track_order_struct("weather")),
    }
    with_neighbours = with_running_aggregates(
        tracks,
        before={
            f"{name}_before": (F.max, value) for name, value in observations.items()
        },
        after={f"{name}_after": (F.min, value) for name, value in observations.items()},
        scope=["trip_number"],
        slices=trip_numbers(tracks, gap_seconds),
    )
    imputed = {
        "lat": _interpolate_coordinate("lat"),
        "lon": _interpolate_coordinate("lon"),
        "weather": coalesce("sky_before.weather", "sky_after.weather"),
    }
    is_filled = {
        name: isnull(name) & isnotnull(value) for name, value in imputed.items()
    }
    return (
        with_neighbours.withColumn("filled", true_condition_names(is_filled))
        .withColumns({name: coalesce(name, value) for name, value in imputed.items()})
        .withColumn("recovered", (size("filled") > 0) & all_not_null(*imputed))
        .select(*EVENT_FIELDS, "filled", "recovered")
    )
