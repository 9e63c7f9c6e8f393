"""Exact and sketch-based statistics for signal distributions and fleet coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.functions.clock import utc_date
from milepost.functions.predicates import is_finite, all_not_null
from milepost.operators.joins import union_with_label
from milepost.operators.ordering import running_totals
from milepost.operators.silver import grid_bucket
from milepost.rules import SIGNALS
from milepost.schemas import LOCATION_BUCKET_COLUMNS
from milepost.session import create_local_df

PERCENTS = (1, 25, 50, 75, 95, 99)
SIGNAL_NAMES = tuple(signal.name for signal in SIGNALS)

# Coverage metrics, mapped to the key columns used for their distinct counts.
COVERAGE = {
    "vehicles": ("vehicle_id",),
    "cells": LOCATION_BUCKET_COLUMNS,
    "vehicle_cells": ("vehicle_id", *LOCATION_BUCKET_COLUMNS),
}


def _finite_readings(
    events: DataFrame, signals: Sequence[str], *keep_cols: str
) -> DataFrame:
    return events.unpivot(list(keep_cols), list(signals), "signal", "value").filter(
        is_finite("value")
    )


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median_<value_col>` per group.

    Unlike Spark's `median`, this never holds a whole group in memory.
    """
    frequencies = (
        df.filter(all_not_null(value_col))
        .groupBy(group_col, value_col)
        .agg(count("*").alias("rows"))
    )
    cumulative_count = col("running_rows")
    midpoint = col("total_rows") / 2
    return (
        running_totals(frequencies, group_col, value_col, ["rows"])
        # Matches one value, or two if the midpoint falls exactly on the boundary between them.
        .filter(midpoint.between(cumulative_count - col("rows"), cumulative_count))
        .groupBy(group_col)
        .agg(avg(value_col).alias(f"median_{value_col}"))
    )


def signal_distribution_drift(
    baseline: DataFrame,
    sources: Mapping[str, DataFrame],
    signals: Sequence[str] = SIGNAL_NAMES,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per source and signal."""
    samples = {
        f"side{index}": df for index, df in enumerate([baseline, *sources.values()])
    }
    baseline_label, *source_labels = samples
    frequencies = (
        _finite_readings(union_with_label(samples, "side"), signals, "side")
        .groupBy("signal", "value")
        .agg(*(count_if(col("side") == label).alias(label) for label in samples))
    )
    ecdf = {
        label: try_divide(f"running_{label}", f"total_{label}") for label in samples
    }
    ks_stats = (
        running_totals(frequencies, "signal", "value", list(samples))
        .groupBy("signal")
        .agg(
            *(F.sum(label).alias(f"{label}_values") for label in samples),
            *(
                F.max(F.abs(ecdf[label] - ecdf[baseline_label])).alias(f"{label}_gap")
                for label in source_labels
            ),
        )
    )
    source_structs = [
        struct(
            lit(source).alias("source"),
            "signal",
            zeroifnull(f"{baseline_label}_values").alias("baseline_values"),
            zeroifnull(f"{label}_values").alias("source_values"),
            col(f"{label}_gap").alias("ks_distance"),
        )
        for source, label in zip(sources, source_labels)
    ]
    requested_signals = create_local_df(
        baseline.sparkSession, [(name,) for name in signals], "signal string"
    )
    return requested_signals.join(ks_stats, "signal", "left").select(
        inline(array(*source_structs))
    )


def approx_signal_quantiles(
    events: DataFrame,
    signals: Sequence[str] = ("speed_mph", "accel"),
    percents: Sequence[int] = PERCENTS,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles per weather and signal, with relative rank error <= 1 / `accuracy`."""
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    by_percent = map_from_arrays(lit(list(percents)), "quantiles")
    return (
        _finite_readings(events, signals, "weather")
        .groupBy("weather", "signal")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", explode(by_percent).alias("percent", "value"))
        .select("weather", "signal", "percent", "value_count", "value")
    )


def coverage_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a daily HyperLogLog sketch with 2 ** `precision` registers per `COVERAGE` metric.

    Duplicates do not affect the sketches, so raw events do not need to be deduplicated first.
    """
    return (
        grid_bucket(events.filter(all_not_null("vehicle_id", "ts", "lat", "lon")))
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(*key_cols), precision).alias(name)
                for name, key_cols in COVERAGE.items()
            )
        )
    )


def fleet_coverage(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct counts per day and over the trailing `days`, using only daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            bool_or(is_current_day).alias("occurs"),
            *(
                F.max(when(is_current_day, hll_sketch_estimate(name))).alias(name)
                for name in COVERAGE
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{days}d")
                for name in COVERAGE
            ),
        )
        .filter("occurs")
        .drop("occurs")
    )
