"""Separate driving performance from the mix of conditions, per delivery and per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from milepost.functions.intervals import compare_interval_to_baseline, poisson_interval
from milepost.functions.measures import sum_columns
from milepost.functions.predicates import in_range, all_not_null
from milepost.operators.joins import salted_join, union_with_label
from milepost.operators.safety import (
    SLICE_COLUMNS,
    SLICE_DIMENSIONS,
    explode_slices,
    with_slice_labels,
)
from milepost.rules import SPEED
from milepost.sources.scratch import materialize


def compute_drift_attribution(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Decompose the change in the per-event disengagement rate by slice.

    `rate_effect` is due to the change in a slice's own rate, and `mix_effect` to the change in its
    share of events. Within each dimension, the effects sum to the total change (Kitagawa,
    "Components of a difference between two rates", 1955).
    """
    sides = {"baseline": baseline, "current": current}
    count_conditions = {}
    for side in sides:
        is_side = col("side") == side
        count_conditions |= {
            f"{side}_events": is_side,
            f"{side}_flagged": is_side & col("disengagement"),
        }
    counts = materialize(
        with_slice_labels(union_with_label(sides, "side"))
        .groupBy(*SLICE_DIMENSIONS)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    totals = counts.agg(*sum_columns(*count_conditions)).first()

    rates = {
        f"{side}_rate": try_divide(f"{side}_flagged", f"{side}_events")
        for side in sides
    }
    old_share, new_share = (
        try_divide(f"{side}_events", lit(totals[f"{side}_events"] or 0))
        for side in sides
    )
    # A slice present on only one side has no rate effect; its contribution is all mix effect.
    old_rate = coalesce(*rates)
    new_rate = coalesce(*reversed(rates))
    return (
        explode_slices(counts)
        .groupBy(*SLICE_COLUMNS)
        .agg(*sum_columns(*count_conditions))
        .withColumns(rates)
        .select(
            *SLICE_COLUMNS,
            *(f"{side}_events" for side in sides),
            *rates,
            ((new_share - old_share) * (old_rate + new_rate) / 2).alias("mix_effect"),
            ((new_rate - old_rate) * (old_share + new_share) / 2).alias("rate_effect"),
        )
    )


def compute_adjusted_vehicle_rates(silver: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each vehicle's ratio of observed to expected disengagements.

    Expected counts use fleet rates over autopilot events, stratified by weather and 10 mph speed
    bucket. A `ratio` of 1 matches the fleet; `versus_fleet` reports whether its interval excludes 1.
    """
    conditions = struct("weather", when(in_range(SPEED), floor(col("speed_mph") / 10)))
    exposure = materialize(
        silver.filter(col("autopilot_engaged") & all_not_null("vehicle_id"))
        .groupBy("vehicle_id", conditions.alias("conditions"))
        .agg(
            count("*").alias("autopilot_events"),
            count_if("disengagement").alias("disengagements"),
        )
    )
    fleet_rate = (F.sum("disengagements") / F.sum("autopilot_events")).alias(
        "fleet_rate"
    )
    baseline_rates = exposure.groupBy("conditions").agg(fleet_rate)
    low, high = (
        try_divide(bound, "expected")
        for bound in poisson_interval(col("disengagements"), z)
    )
    return (
        salted_join(exposure, baseline_rates, ["conditions"])
        .groupBy("vehicle_id")
        .agg(
            *sum_columns("autopilot_events", "disengagements"),
            F.sum(col("autopilot_events") * col("fleet_rate")).alias("expected"),
        )
        .withColumns(
            {
                "ratio": try_divide("disengagements", "expected"),
                "ratio_low": low,
                "ratio_high": high,
                "versus_fleet": compare_interval_to_baseline(low, high, 1.0),
            }
        )
    )
