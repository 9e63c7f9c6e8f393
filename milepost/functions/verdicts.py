"""Pass, warn and fail rules for the anomaly checks.

The volume and drift rules read the columns added by `operators.baseline.trailing_baseline`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnan,
    isnotnull,
    lit,
    try_divide,
    try_element_at,
    when,
)

from milepost.rules import FAIL, PASS, STATUSES, WARN, AnomalyRules


def status_from_conditions(fail_condition: Column, warn_condition: Column) -> Column:
    """Map the fail and warn conditions to a status, treating null conditions as false."""
    return when(fail_condition, FAIL).when(warn_condition, WARN).otherwise(PASS)


def severity(status_col: str = "status") -> Column:
    """Map a status to a numeric severity, so the maximum gives the worst status."""
    return array_position(lit(list(STATUSES)), col(status_col)).cast("int")


def status_from_severity(level: Column) -> Column:
    """Map a severity back to its status; a null severity maps to `PASS`."""
    return coalesce(try_element_at(lit(list(STATUSES)), level), lit(PASS))


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score of `value`, or 0 if the baseline has no variance."""
    has_variance = (std > 0) & ~isnan(std)
    return when(has_variance, (value - mean) / std).when(value.isNotNull(), 0.0)


def has_baseline(rules: AnomalyRules) -> Column:
    """Check whether there is enough history to evaluate a value."""
    return (col("baseline_runs") >= rules.min_runs) & isnotnull("mean")


def shortfall() -> Column:
    """Return the value's relative drop from the baseline mean."""
    mean = col("mean")
    return when(mean > 0, (mean - col("value")) / mean).otherwise(0.0)


def volume_status(rules: AnomalyRules) -> Column:
    """Flag a low row count by relative drop or z-score. Increases are never flagged."""
    relative_drop, z_drop = shortfall(), -col("z")
    warn_condition, fail_condition = (
        has_baseline(rules) & ((relative_drop > max_drop) | (z_drop > max_z))
        for max_drop, max_z in zip(rules.volume_shortfall, rules.volume_deviations)
    )
    return status_from_conditions(fail_condition, warn_condition)


def drift_status(rules: AnomalyRules, tolerance: float = 0.0) -> Column:
    """Flag a rate that has a large relative change and is also an IQR or z-score outlier.

    Both are required because rare-event rates are noisy. A threshold is breached only when it is
    exceeded by more than `tolerance`.
    """
    value = col("value")
    mean = col("mean")
    q1 = col("q1")
    q3 = col("q3")
    change = (
        when(mean > 0, F.abs(value - mean) / mean)
        .when(value > 0, float("inf"))
        .otherwise(0.0)
    )
    has_history = has_baseline(rules)

    def is_drift(max_change: float, iqr_multiplier: float, max_z: float) -> Column:
        margin = (q3 - q1) * iqr_multiplier + tolerance
        is_iqr_outlier = (value < q1 - margin) | (value > q3 + margin)
        is_outlier = is_iqr_outlier | (F.abs("z") > max_z + tolerance)
        return has_history & is_outlier & (change > max_change + tolerance)

    warn_condition, fail_condition = map(
        is_drift, rules.drift_move, rules.drift_spreads, rules.drift_deviations
    )
    return status_from_conditions(fail_condition, warn_condition)


def freshness_status(lag_seconds: Column, rules: AnomalyRules) -> Column:
    """Flag stale data. A null lag (no events) fails; a negative lag (clock skew) passes."""
    is_stale = lag_seconds.isNull() | (lag_seconds > rules.lag_seconds.fail)
    return status_from_conditions(is_stale, lag_seconds > rules.lag_seconds.warn)


def dropout_status(
    missing_count: Column, roster_size: Column, rules: AnomalyRules
) -> Column:
    """Warn if any vehicle in the previous roster is missing; fail at `rules.dropout_share`."""
    return status_from_conditions(
        try_divide(missing_count, roster_size) >= rules.dropout_share, missing_count > 0
    )
