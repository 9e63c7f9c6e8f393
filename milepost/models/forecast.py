"""Forecast hourly event volume so that drops can be detected the same day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_seconds,
    zeroifnull,
)

from milepost.functions.clock import SECONDS_PER_HOUR, as_utc, period_index
from milepost.sources.scratch import materialize

# Clip counts to this many median absolute deviations (about two standard deviations) from the median.
CLIP_DEVIATIONS = 3.0
WEEK_DAYS = 7
# Weighted medians require integer frequencies; this is the frequency of the most recent day.
_FREQUENCY_SCALE = 2**40


def _fit_daily_seasonality(
    hourly_counts: DataFrame, half_life_days: float
) -> DataFrame:
    """Estimate a `forecast` per hour of the daily cycle (`phase`) from historical hourly counts."""
    day = floor(col("offset") / 24)
    observed = zeroifnull("count")
    median_count = col("usual")
    # Zero-fill missing hours for only a week after any event. Otherwise a single clock set to the
    # year 2000 would add decades of zero counts and make the fleet look idle.
    day_start = col("day") * 24
    active_offsets = sequence(day_start, least(day_start + 24 * WEEK_DAYS, lit(0)) - 1)
    days = hourly_counts.select(day.alias("day")).distinct()
    hours = days.select(explode(active_offsets).alias("offset")).distinct()

    phase_window = Window.partitionBy("phase")
    age = (F.max("offset").over(phase_window) - col("offset")) / (24 * half_life_days)

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, ceil(col("weight") * _FREQUENCY_SCALE)).over(
            phase_window
        )

    max_deviation = weighted_median(F.abs(observed - median_count)) * CLIP_DEVIATIONS
    return (
        hours.join(hourly_counts, "offset", "left")
        .withColumn("phase", pmod("offset", lit(24)))
        .withColumn("weight", F.pow(0.5, age))
        .withColumn("usual", weighted_median(observed))
        .withColumn(
            "clipped",
            greatest(
                median_count - max_deviation,
                least(observed, median_count + max_deviation),
            ),
        )
        .groupBy("phase")
        .agg(
            (F.sum(col("clipped") * col("weight")) / F.sum("weight")).alias("forecast")
        )
    )


def forecast_hourly_volume(
    silver: DataFrame,
    cutoff: datetime,
    horizon_hours: int = 72,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Return one row per `hour` from `cutoff` onward, with `actual`, `naive` and `forecast` counts.

    The forecast is an exponentially weighted mean of the same hour on earlier days. Outliers are
    clipped to that hour's typical range, which limits the effect of outages and spikes on a large
    fleet while preserving a small fleet's naturally empty hours. The naive baseline is that hour's
    unweighted mean over the last seven days. Neither uses events at or after the cutoff.
    """
    cutoff_hour = int(as_utc(cutoff).timestamp()) // SECONDS_PER_HOUR
    offset = col("offset")
    phase = pmod("offset", lit(24)).alias("phase")
    by_hour = silver.groupBy(
        (period_index("ts", SECONDS_PER_HOUR) - cutoff_hour).alias("offset")
    )
    hourly_counts = materialize(by_hour.count())
    last_week = hourly_counts.filter(offset.between(-24 * WEEK_DAYS, -1)).groupBy(phase)
    return (
        silver.sparkSession.range(horizon_hours)
        .toDF("offset")
        .join(hourly_counts, "offset", "left")
        .withColumn("phase", phase)
        .join(
            last_week.agg((F.sum("count") / WEEK_DAYS).alias("naive")), "phase", "left"
        )
        .join(
            _fit_daily_seasonality(hourly_counts.filter(offset < 0), half_life_days),
            "phase",
            "left",
        )
        .select(
            timestamp_seconds((offset + cutoff_hour) * SECONDS_PER_HOUR).alias("hour"),
            zeroifnull("count").alias("actual"),
            *(zeroifnull(name).alias(name) for name in ("naive", "forecast")),
        )
    )
