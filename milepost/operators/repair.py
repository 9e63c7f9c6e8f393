"""Opt-in repairs for input batches that would otherwise fail the tier 1 quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, rint, when

from milepost.functions.predicates import any_of, true_condition_names, out_of_range
from milepost.rules import HARD_BRAKE_BELOW, REQUIRED_FIELDS, SIGNALS, Signal


def hard_brake_flag(
    events: DataFrame, threshold: float = HARD_BRAKE_BELOW
) -> DataFrame:
    """Fill a missing `hard_brake` from the acceleration, and flag those rows as `derived`.

    Device-reported flags are kept because they are based on the acceleration before rounding.
    """
    return events.withColumns(
        {
            "hard_brake": coalesce("hard_brake", col("accel") < threshold),
            "derived": isnull("hard_brake") & isnotnull("accel"),
        }
    )


def _clamp_signal(signal: Signal) -> Column:
    value = col(signal.name)
    clamped = when(value < signal.low, signal.low).when(
        value > signal.high, signal.high
    )
    scale = 10.0**signal.decimals
    return rint(clamped.otherwise(value) * scale) / scale


def clamp_signals(events: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Clamp signals and round to device precision; `clipped` flags rows that were out of range."""
    repaired = {signal.name: _clamp_signal(signal) for signal in signals}
    return events.withColumns(
        {**repaired, "clipped": any_of(map(out_of_range, signals))}
    )


def with_rejection_reasons(
    events: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add `reasons`, listing the tier 1 null and range rules that each event violates."""
    violations = {
        **{f"null_{field}": isnull(field) for field in REQUIRED_FIELDS},
        **{f"range_{signal.name}": out_of_range(signal) for signal in signals},
    }
    return events.withColumn("reasons", true_condition_names(violations))
