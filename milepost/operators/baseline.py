"""Run summaries, vehicle rosters and the rolling baselines that later runs are compared to."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    get,
    isnull,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.clock import timestamp_literal, seconds_between
from milepost.functions.verdicts import z_score
from milepost.rules import REQUIRED_FIELDS, AnomalyRules
from milepost.schemas import RUN_HISTORY

METRICS = tuple(name for name in RUN_HISTORY.names if name != "run_ts")
NULL_RATES = tuple(f"null_rate_{field}" for field in REQUIRED_FIELDS)


def count_by_vehicle(
    silver: DataFrame, *group_cols: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute per-vehicle counts for both the run summary and the roster in a single pass."""
    return silver.groupBy(*group_cols, "vehicle_id").agg(
        F.count("*").alias("events"),
        count_if("disengagement").alias("disengagements"),
        count_if("autopilot_engaged").alias("autopilot_events"),
        F.max("ts").alias("last_ts"),
        *(count_if(isnull(field)).alias(f"null_{field}") for field in REQUIRED_FIELDS),
        *also,
    )


def summarize_vehicle_counts(
    vehicle_counts: DataFrame,
    run_ts: Column,
    *group_cols: str,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Roll up `count_by_vehicle` into history rows, per group or overall, also summing `totals`."""

    def event_rate(count_col: str) -> Column:
        return try_divide(F.sum(count_col), F.sum("events"))

    return (
        vehicle_counts.groupBy(*group_cols)
        .agg(
            zeroifnull(F.sum("events")).alias("row_count"),
            event_rate("disengagements").alias("disengagement_rate"),
            event_rate("autopilot_events").alias("autopilot_share"),
            F.max("last_ts").alias("last_ts"),
            F.count("vehicle_id").alias("distinct_vehicle_count"),
            *(
                event_rate(f"null_{field}").alias(f"null_rate_{field}")
                for field in REQUIRED_FIELDS
            ),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in totals),
        )
        .withColumns(
            {"run_ts": run_ts, "max_ts_lag_seconds": seconds_between("last_ts", run_ts)}
        )
        .select(*RUN_HISTORY.names, *totals)
    )


def run_summary(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize a run in one row. Rates are fractions of all events, or null for an empty run."""
    return summarize_vehicle_counts(count_by_vehicle(silver), timestamp_literal(as_of))


def vehicle_roster(df: DataFrame) -> DataFrame:
    """Return the distinct non-null vehicle ids from events or per-vehicle counts."""
    return df.select("vehicle_id").dropna().distinct()


def dropped_vehicles(roster: DataFrame, previous_roster: DataFrame) -> DataFrame:
    """Return the vehicles in the previous roster that are missing from the current one."""
    return previous_roster.join(roster, "vehicle_id", "left_anti")


def recent_runs(history: DataFrame, count: int = AnomalyRules.window) -> DataFrame:
    """Return the latest `count` runs, ranked by `recency` (1 is the most recent)."""
    latest = history.orderBy(desc("run_ts")).limit(count)
    runs = collect_list(struct("run_ts", struct("*").alias("run")))
    return (
        latest.agg(sort_array(runs, asc=False).alias("runs"))
        .select(posexplode("runs.run").alias("index", "run"))
        .select("run.*", (col("index") + 1).alias("recency"))
    )


def metric_series(
    runs: DataFrame, metrics: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot run summaries to long format: `run_ts`, `metric` and `value`."""
    values = [col(metric).cast("double").alias(metric) for metric in metrics]
    return runs.unpivot(["run_ts", *keep_cols], values, "metric", "value")


def _quantile(sorted_col: str, fraction: float) -> Column:
    """Compute a quantile of a sorted array by linear interpolation, or null if it is empty."""
    position = (array_size(sorted_col) - 1) * fraction
    lower = get(sorted_col, floor(position).cast("int"))
    upper = get(sorted_col, ceil(position).cast("int"))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def trailing_baseline(
    series: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    window: int,
) -> DataFrame:
    """Compute baseline statistics for each `value` over up to `window` preceding rows.

    Adds `baseline_runs`, `mean`, `std`, `q1`, `q3` and the value's `z`. A series has one row per
    run or day, so the window partition size does not depend on the number of events.
    """
    trailing_window = (
        Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(-window, -1)
    )
    baseline_stats = series.withColumns(
        {
            "baseline_runs": F.count("*").over(trailing_window),
            "mean": avg("value").over(trailing_window),
            "std": stddev_samp("value").over(trailing_window),
            "_ordered": sort_array(collect_list("value").over(trailing_window)),
        }
    )
    return baseline_stats.withColumns(
        {
            "q1": _quantile("_ordered", 0.25),
            "q3": _quantile("_ordered", 0.75),
            "z": z_score(col("value"), col("mean"), col("std")),
        }
    ).drop("_ordered")


def rolling_baseline(
    history: DataFrame,
    metrics: Sequence[str] = METRICS,
    window: int = AnomalyRules.window,
) -> DataFrame:
    """Compute the trailing baseline and z-score for each run and metric."""
    return trailing_baseline(
        metric_series(history, metrics), ["metric"], ["run_ts"], window
    )
