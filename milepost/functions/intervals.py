"""Confidence intervals for counts and proportions, with bounds at `z` standard deviations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when


def poisson_interval(count: Column, z: float) -> tuple[Column, Column]:
    """Return the confidence bounds for a Poisson count, using Byar's approximation."""

    def compute_bound(event_count: Column, signed_z: float) -> Column:
        cube_root = 1 - 1 / (event_count * 9) + signed_z / (sqrt(event_count) * 3)
        return when(event_count > 0, event_count * F.pow(cube_root, 3)).otherwise(0.0)

    return compute_bound(count, -z), compute_bound(count + 1, z)


def wilson_lower_bound(successes_col: str, trials_col: str, z: float) -> Column:
    """Return the Wilson lower bound for a proportion; fewer trials make it more conservative."""
    k = col(successes_col).cast("double")
    n = col(trials_col).cast("double")
    return (k + z**2 / 2 - sqrt(k * (n - k) / n + z**2 / 4) * z) / (n + z**2)


def compare_interval_to_baseline(
    low: Column, high: Column, baseline: Column | float
) -> Column:
    """Return 'higher' or 'lower' if the interval is wholly above or below baseline, else 'similar'."""
    return (
        when(low > baseline, "higher")
        .when(high < baseline, "lower")
        .otherwise("similar")
    )
