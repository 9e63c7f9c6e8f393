"""Tier 2 data quality checks: statistical comparisons of a run against previous runs.

Each check returns rows of `position`, `check_name`, `status`, `observed` and `baseline`, followed
by the baseline's `std`, `q1` and `q3` and the `z` score where applicable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
)

from milepost.functions import verdicts
from milepost.functions.clock import timestamp_literal, seconds_between, utc_date
from milepost.functions.predicates import is_true, all_not_null
from milepost.operators.baseline import (
    NULL_RATES,
    metric_series,
    rolling_baseline,
    trailing_baseline,
)
from milepost.operators.joins import union_all
from milepost.rules import AnomalyRules

VOLUME = "volume_drop"
FRESHNESS = "freshness"
DROPOUT = "vehicle_dropout"
DRIFT_METRICS = ("disengagement_rate", *NULL_RATES)
CHECK_NAMES = (
    VOLUME,
    FRESHNESS,
    *(f"drift_{metric}" for metric in DRIFT_METRICS),
    DROPOUT,
)

CHECK_RESULT_COLUMNS = ("position", "check_name", "status", "observed", "baseline")

_ROWS, _LAG = "row_count", "max_ts_lag_seconds"
_SCORED_METRICS = (_ROWS, _LAG, *DRIFT_METRICS)


def _check_id_columns(check_name: Column) -> list[Column]:
    position = array_position(lit(list(CHECK_NAMES)), check_name).cast("int")
    return [position.alias("position"), check_name.alias("check_name")]


def _evaluate_metrics(
    baseline_stats: DataFrame, rules: AnomalyRules, *keep_cols: str
) -> DataFrame:
    """Apply the matching check to each metric in the output of `trailing_baseline`."""
    is_volume = col("metric") == _ROWS
    is_lag = col("metric") == _LAG
    check_name = when(is_volume, VOLUME).when(is_lag, FRESHNESS)
    status = (
        when(is_volume, verdicts.volume_status(rules))
        .when(is_lag, verdicts.freshness_status(col("value"), rules))
        .otherwise(verdicts.drift_status(rules))
    )
    return baseline_stats.select(
        *keep_cols,
        *_check_id_columns(check_name.otherwise(concat(lit("drift_"), "metric"))),
        status.alias("status"),
        col("value").alias("observed"),
        when(verdicts.has_baseline(rules) & ~is_lag, col("mean")).alias("baseline"),
        "std",
        "q1",
        "q3",
        "z",
    )


def _check_metrics(
    summary: DataFrame, history: DataFrame, metrics: Sequence[str], rules: AnomalyRules
) -> DataFrame:
    runs = union_all([summary.withColumn("_scored", lit(True)), history])
    # Sort the scored run first on timestamp ties to exclude its stored record from the baseline.
    order_by = ["run_ts", asc_nulls_last("_scored")]
    series = metric_series(runs, metrics, "_scored")
    baseline_stats = trailing_baseline(series, ["metric"], order_by, rules.window)
    return _evaluate_metrics(baseline_stats.filter("_scored"), rules)


def check_volume(
    summary: DataFrame, history: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Check whether the run has significantly fewer events than previous runs."""
    return _check_metrics(summary, history, [_ROWS], rules)


def check_freshness(
    summary: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Check whether the run's latest event is stale. Requires no history."""
    return _check_metrics(summary, summary.limit(0), [_LAG], rules)


def check_drift(
    summary: DataFrame,
    history: DataFrame,
    metrics: Sequence[str] = DRIFT_METRICS,
    rules: AnomalyRules = AnomalyRules(),
) -> DataFrame:
    """Check whether any of the run's rates has drifted from previous runs."""
    return _check_metrics(summary, history, metrics, rules)


def _evaluate_dropout(
    counts: DataFrame, rules: AnomalyRules, *keep_cols: str
) -> DataFrame:
    """Evaluate dropout from the counts of vehicles seen `now`, `before` and both (`retained`)."""
    previous_count = col("before")
    dropped_count = previous_count - col("retained")
    return counts.select(
        *keep_cols,
        *_check_id_columns(lit(DROPOUT)),
        verdicts.dropout_status(dropped_count, previous_count, rules).alias("status"),
        when(previous_count > 0, dropped_count)
        .otherwise(col("now"))
        .cast("double")
        .alias("observed"),
        previous_count.cast("double").alias("baseline"),
    )


def check_dropout(
    roster: DataFrame, previous_roster: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Check whether vehicles in the previous roster have stopped reporting.

    New vehicles do not offset missing ones. If the previous roster is empty, the check passes and
    reports the current roster size as `observed`.
    """
    counts = (
        roster.withColumn("now", lit(True))
        .join(previous_roster.withColumn("before", lit(True)), "vehicle_id", "full")
        .agg(
            count("now").alias("now"),
            count("before").alias("before"),
            count_if(all_not_null("now", "before")).alias("retained"),
        )
    )
    return _evaluate_dropout(counts, rules)


def tier2_checks(
    summary: DataFrame,
    roster: DataFrame,
    history: DataFrame,
    previous_roster: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
) -> DataFrame:
    """Evaluate all eight checks for one run. A column missing from `history` has no baseline."""
    metric_checks = _check_metrics(summary, history, _SCORED_METRICS, rules)
    return union_all([metric_checks, check_dropout(roster, previous_roster, rules)])


def replay_checks(
    runs: DataFrame, rosters: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Evaluate all eight checks for every run, adding each run's worst status as `run_status`.

    `rosters` has one row per `run_ts` and `vehicle_id`.
    """
    last_seen_ts = F.lag("run_ts").over(
        Window.partitionBy("vehicle_id").orderBy("run_ts")
    )
    retained_counts = (
        rosters.withColumn("previous_ts", last_seen_ts)
        .groupBy("run_ts", "previous_ts")
        .agg(count("*").alias("retained"))
    )
    metric_window = Window.partitionBy("metric").orderBy("run_ts")
    fleet_sizes = metric_series(runs, ["distinct_vehicle_count"]).select(
        "run_ts",
        F.lag("run_ts").over(metric_window).alias("previous_ts"),
        col("value").alias("now"),
        F.lag("value", default=0.0).over(metric_window).alias("before"),
    )
    counts = fleet_sizes.join(
        retained_counts, ["run_ts", "previous_ts"], "left"
    ).fillna({"retained": 0})

    metric_checks = _evaluate_metrics(
        rolling_baseline(runs, _SCORED_METRICS, rules.window), rules, "run_ts"
    )
    max_severity = F.max(verdicts.severity()).over(Window.partitionBy("run_ts"))
    checks = union_all([metric_checks, _evaluate_dropout(counts, rules, "run_ts")])
    return checks.withColumn("run_status", verdicts.status_from_severity(max_severity))


def volume_backtest(
    history: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Backtest the volume check on every recorded run, including the supporting statistics."""
    has_baseline = verdicts.has_baseline(rules)
    stats = {
        "mean": col("mean"),
        "std": col("std"),
        "shortfall": verdicts.shortfall(),
        "z": col("z"),
    }
    return rolling_baseline(history, [_ROWS], rules.window).select(
        "run_ts",
        col("value").cast("bigint").alias(_ROWS),
        *(when(has_baseline, stat).alias(name) for name, stat in stats.items()),
        verdicts.volume_status(rules).alias("status"),
    )


def drift_backtest(
    history: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Backtest the drift checks on every recorded run, including the supporting statistics."""
    baseline_stats = rolling_baseline(history, DRIFT_METRICS, rules.window)
    status = verdicts.drift_status(rules).alias("status")
    return baseline_stats.select(
        "run_ts", "metric", "value", "mean", "q1", "q3", "z", status
    )


def vehicle_freshness(
    silver: DataFrame,
    roster: DataFrame,
    as_of: datetime,
    rules: AnomalyRules = AnomalyRules(),
) -> DataFrame:
    """Check freshness for each vehicle that has events or is on the roster."""
    vehicle_events = silver.filter(all_not_null("vehicle_id"))
    last_seen = vehicle_events.groupBy("vehicle_id").agg(F.max("ts").alias("last_ts"))
    lag = seconds_between("last_ts", timestamp_literal(as_of))
    return last_seen.join(
        roster.withColumn("listed", lit(True)), "vehicle_id", "full"
    ).select(
        "vehicle_id",
        is_true("listed").alias("in_roster"),
        "last_ts",
        lag.alias("lag_seconds"),
        verdicts.freshness_status(lag, rules).alias("status"),
    )


def vehicle_rate_drift(
    silver: DataFrame, rules: AnomalyRules = AnomalyRules(), tolerance: float = 1e-9
) -> DataFrame:
    """Check each vehicle's daily disengagement and hard-brake rates for drift.

    Rates computed from small counts often fall exactly on a threshold; `tolerance` prevents
    floating-point error from changing the status in those cases.
    """
    flags = {"disengagement_rate": "disengagement", "hard_brake_rate": "hard_brake"}
    series = (
        silver.filter(all_not_null("vehicle_id", "ts"))
        .groupBy("vehicle_id", utc_date("ts").alias("day"))
        .agg(
            *((count_if(flag) / count("*")).alias(rate) for rate, flag in flags.items())
        )
        .unpivot(["vehicle_id", "day"], list(flags), "metric", "value")
    )
    return trailing_baseline(
        series, ["vehicle_id", "metric"], ["day"], rules.window
    ).select(
        *series.columns,
        col("baseline_runs").alias("baseline_days"),
        "mean",
        verdicts.drift_status(rules, tolerance).alias("status"),
    )
