"""Inject faults into real events to verify that the monitors detect them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from milepost.functions.predicates import is_true
from milepost.functions.sampling import uniform
from milepost.operators.baseline import vehicle_roster
from milepost.operators.ordering import global_rank
from milepost.rules import FAIR_WEATHER

# Base probability that an autopilot event is a disengagement, and its multipliers.
DISENGAGEMENT_CHANCE = 1 / 3000
POOR_WEATHER_FACTOR = 4.0
HARD_BRAKE_FACTOR = 5.0


def _fault_random_value(fault: str, seed: int) -> Column:
    """Return a uniform random value per event, salted by fault name to keep faults independent."""
    return uniform(seed, lit(fault), "event_id")


def inject_vehicle_drop(events: DataFrame, fraction: float = 0.20) -> DataFrame:
    """Drop events for the last `fraction` of vehicles in id order, keeping at least one vehicle."""
    ranked_vehicles = global_rank(vehicle_roster(events), "vehicle_id")
    fleet_size = ranked_vehicles.count()
    retained_vehicles = ranked_vehicles.filter(
        col("rank") <= max(fleet_size - int(fleet_size * fraction), 1)
    )
    max_retained_id = retained_vehicles.agg(F.max("vehicle_id")).first()[0]
    return events.filter(col("vehicle_id") <= lit(max_retained_id))


def inject_disengagement_spike(
    events: DataFrame, factor: float = 50.0, seed: int = 0
) -> DataFrame:
    """Add disengagements at `factor` times the normal probability and flag them as `injected`."""
    probability = (
        when(col("weather") == FAIR_WEATHER, 1.0).otherwise(POOR_WEATHER_FACTOR)
        * when(col("hard_brake"), HARD_BRAKE_FACTOR).otherwise(1.0)
        * (DISENGAGEMENT_CHANCE * factor)
    )
    is_eligible = is_true("autopilot_engaged") & ~is_true("disengagement")
    flagged = events.withColumn(
        "injected", is_eligible & (_fault_random_value("spike", seed) < probability)
    )
    return flagged.withColumn("disengagement", col("injected") | col("disengagement"))


def inject_nulls(
    events: DataFrame, field: str = "speed_mph", fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Set `field` to null in about `fraction` of the events and flag them as `injected`."""
    flagged = events.withColumn(
        "injected", _fault_random_value("nulls", seed) < fraction
    )
    return flagged.withColumn(field, when(~col("injected"), col(field)))


def inject_volume_drop(
    events: DataFrame, keep_fraction: float = 0.30, seed: int = 0
) -> DataFrame:
    """Downsample to about `keep_fraction` of the events."""
    return events.filter(_fault_random_value("volume", seed) < keep_fraction)


# Fault injectors with default settings, each taking events and a seed.
FAULTS: dict[str, Callable[[DataFrame, int], DataFrame]] = {
    "drop_vehicles": lambda events, seed: inject_vehicle_drop(events),
    "spike_disengagements": lambda events, seed: inject_disengagement_spike(
        events, seed=seed
    ),
    "null_field": lambda events, seed: inject_nulls(events, seed=seed),
    "volume_drop": lambda events, seed: inject_volume_drop(events, seed=seed),
}
