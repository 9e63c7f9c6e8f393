"""Bootstrap confidence intervals for the intervention rate, with vehicles as the sampling unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, percentile, xxhash64

from milepost.functions.measures import event_totals, rate_per_1k, sum_columns
from milepost.functions.predicates import all_not_null
from milepost.functions.sampling import uniform
from milepost.operators.ordering import number_rows
from milepost.operators.safety import (
    SLICE_COLUMNS,
    SLICE_DIMENSIONS,
    explode_slices,
    with_slice_labels,
)
from milepost.sources.scratch import materialize

_MEASURE_COLUMNS = ("disengagement_count", "total_autopilot_miles")


def _rate() -> Column:
    return rate_per_1k(*map(F.sum, _MEASURE_COLUMNS))


def _resampled_rates(
    indexed_totals: DataFrame, fleet_size: int, num_resamples: int, seed: int
) -> DataFrame:
    """Compute `rate` per slice for each resample of `fleet_size` vehicles, drawn with replacement."""
    draws = indexed_totals.sparkSession.range(num_resamples * fleet_size).select(
        expr(f"id div {max(fleet_size, 1)}").alias("resample"),
        floor(uniform(seed, "id") * fleet_size).alias("seat"),
    )
    # Without the hint, Spark broadcasts the draws and the join fans out in a single task.
    sampled_totals = draws.join(indexed_totals.hint("shuffle_hash"), "seat")
    return sampled_totals.groupBy("resample", "slice_id").agg(_rate().alias("rate"))


def compute_bootstrap_intervals(
    events: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute percentile bootstrap intervals for each safety metric slice of `drive_events`.

    Each resample is the size of the full fleet, however large. Draws are joined to pre-aggregated
    vehicle totals, so the events are scanned only once.
    """
    grouped_events = with_slice_labels(events).groupBy("vehicle_id", *SLICE_DIMENSIONS)
    vehicle_totals = materialize(
        explode_slices(grouped_events.agg(*event_totals()))
        .groupBy("vehicle_id", *SLICE_COLUMNS)
        .agg(*sum_columns(*_MEASURE_COLUMNS))
    )
    vehicle_index = number_rows(
        vehicle_totals.select("vehicle_id").distinct(), ["vehicle_id"], "seat", start=0
    )
    # A weather label can be thousands of characters long, so key the resamples by a hash instead.
    slice_id = xxhash64(*SLICE_COLUMNS).alias("slice_id")
    indexed_totals = vehicle_totals.join(vehicle_index, "vehicle_id").select(
        "seat", slice_id, *_MEASURE_COLUMNS
    )

    tail_probability = (1 - confidence) / 2
    intervals = (
        _resampled_rates(indexed_totals, vehicle_index.count(), num_resamples, seed)
        .groupBy("slice_id")
        .agg(
            percentile("rate", tail_probability).alias("rate_low"),
            percentile("rate", 1 - tail_probability).alias("rate_high"),
        )
    )
    observed_rates = vehicle_totals.groupBy(*SLICE_COLUMNS).agg(
        count_if(col("disengagement_count") > 0).alias("disengaged_vehicles"),
        _rate().alias("intervention_rate_per_1k"),
    )
    valid_rates = observed_rates.filter(
        all_not_null("intervention_rate_per_1k")
    ).select(slice_id, "*")
    return valid_rates.join(intervals, "slice_id", "left").drop("slice_id")
