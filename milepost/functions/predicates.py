"""Row-level predicates with explicit null and NaN handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
)

from milepost.rules import FAIR_WEATHER, ScenarioRules, Signal


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def in_range(signal: Signal) -> Column:
    """Check whether a signal is within its bounds; the result is null for a null value."""
    return col(signal.name).between(signal.low, signal.high)


def out_of_range(signal: Signal) -> Column:
    """Check whether a signal is outside its bounds; true for NaN and false for null."""
    return is_true(~in_range(signal))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def poor_weather() -> Column:
    """Check whether the weather differs from `FAIR_WEATHER`; null if the weather is null."""
    return col("weather") != FAIR_WEATHER


def is_slippery_hard_brake(rules: ScenarioRules) -> Column:
    """Check for a hard brake in slippery weather, regardless of driving mode."""
    return col("hard_brake") & col("weather").isin(*rules.slippery_weather)


def is_speeding_in_poor_weather(rules: ScenarioRules) -> Column:
    """Check whether autopilot is driving above `rules.high_speed_mph` in poor weather."""
    return (
        col("autopilot_engaged")
        & (col("speed_mph") > rules.high_speed_mph)
        & poor_weather()
    )
