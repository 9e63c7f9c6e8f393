"""Safety measures: four additive totals and two ratios derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from milepost.functions.clock import SECONDS_PER_HOUR

TOTAL_COLUMNS = (
    "total_miles",
    "total_autopilot_miles",
    "disengagement_count",
    "event_count",
)
RATIO_COLUMNS = ("miles_per_disengagement", "intervention_rate_per_1k")


def miles_driven(seconds: Column) -> Column:
    """Return the miles driven in `seconds` at the event's speed, or 0 if either is null."""
    return coalesce(col("speed_mph") * seconds / SECONDS_PER_HOUR, lit(0.0))


def miles_on_autopilot(miles_col: str) -> Column:
    """Return the event's miles if autopilot is engaged, otherwise 0."""
    return when(col("autopilot_engaged"), col(miles_col)).otherwise(0.0)


def driving_mode() -> Column:
    """Return 'autopilot' or 'manual', treating a null flag as manual."""
    return when(col("autopilot_engaged"), "autopilot").otherwise("manual")


def event_totals() -> list[Column]:
    """Return aggregate expressions for the four totals. Events must include `miles_segment`."""
    return [
        F.sum("miles_segment").alias("total_miles"),
        F.sum(miles_on_autopilot("miles_segment")).alias("total_autopilot_miles"),
        count_if("disengagement").alias("disengagement_count"),
        count("*").alias("event_count"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return sum expressions that roll up finer-grained totals, keeping their column names."""
    return [F.sum(name).alias(name) for name in names]


def rate_per_1k(disengagements: Column | str, miles: Column | str) -> Column:
    """Return disengagements per 1,000 miles, or null if `miles` is 0 or null."""
    return try_divide(disengagements, miles) * 1000


def safety_ratios() -> dict[str, Column]:
    """Derive the two ratios from the totals; each is null when its denominator is 0."""
    return {
        "miles_per_disengagement": try_divide(
            "total_autopilot_miles", "disengagement_count"
        ),
        "intervention_rate_per_1k": rate_per_1k(
            "disengagement_count", "total_autopilot_miles"
        ),
    }


def zero_filled_rate() -> Column:
    """Return a trend row's disengagement rate, using 0 for zero miles to avoid gaps in charts."""
    rate = rate_per_1k("disengagements", "autopilot_miles")
    return when(col("autopilot_miles") <= 0, 0.0).otherwise(rate)
