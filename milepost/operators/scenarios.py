"""Scenario mining: complete, ranked lists of locations and events for review or training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    when,
)

from milepost.functions.intervals import wilson_lower_bound
from milepost.functions.predicates import (
    any_of,
    is_speeding_in_poor_weather,
    is_true,
    all_not_null,
    is_slippery_hard_brake,
)
from milepost.operators.ordering import global_rank, number_rows
from milepost.operators.star import LOCATION, VEHICLE, WEATHER, Star
from milepost.rules import ScenarioRules
from milepost.schemas import LOCATION_BUCKET_COLUMNS

CLUSTERS = "disengagement_clusters"
HARD_BRAKES = "hard_brakes_bad_weather"
HIGH_SPEED = "highspeed_autopilot_poor_weather"

# Maps each scenario to the column it is ranked by.
SEVERITY = {
    CLUSTERS: "disengagement_count",
    HARD_BRAKES: "accel",
    HIGH_SPEED: "speed_mph",
}
SCENARIOS = tuple(SEVERITY)

_EVENT_DETAILS = ("event_id", "ts", "vehicle_id", "speed_mph", "accel", "weather")


def mining_rules(rules: ScenarioRules = ScenarioRules()) -> dict[str, Column]:
    """Return the three mining rules as named, non-null boolean columns."""
    return {
        "is_disengagement": is_true("disengagement"),
        "is_bad_weather_brake": is_true(is_slippery_hard_brake(rules)),
        "is_fast_poor_weather": is_true(is_speeding_in_poor_weather(rules)),
    }


def scenario_flags(
    events: DataFrame, rules: ScenarioRules = ScenarioRules()
) -> DataFrame:
    """Return one row per event that matches any mining rule, with a flag per rule."""
    flags = mining_rules(rules)
    return events.withColumns(flags).filter(any_of(map(col, flags)))


def scenario_base(star: Star) -> DataFrame:
    """Join the fact to weather, vehicle and location. Spark pushes filters below the joins."""
    return star.with_members(WEATHER, VEHICLE, LOCATION)


def disengagements_by(events: DataFrame, *location_cols: str) -> DataFrame:
    """Compute `disengagement_count` for each location with at least one disengagement."""
    disengagements = events.filter("disengagement")
    return disengagements.groupBy(*location_cols).agg(
        count("*").alias("disengagement_count")
    )


def rank_scenarios(
    star: Star, names: Sequence[str] = SCENARIOS, rules: ScenarioRules = ScenarioRules()
) -> dict[str, DataFrame]:
    """Build the requested scenario rankings with one fact table scan and one sort.

    - `CLUSTERS`: grid cells by disengagement count, highest first.
    - `HARD_BRAKES`: hard brakes in slippery weather, hardest first.
    - `HIGH_SPEED`: autopilot events at high speed in poor weather, fastest first.
    """
    predicates = dict(zip(SCENARIOS, mining_rules(rules).values()))
    in_scenario = {name: col("_list") == i for i, name in enumerate(SCENARIOS)}
    scenario_ids = array(
        *(when(predicates[name], SCENARIOS.index(name)) for name in names)
    )
    # Null out event-level fields for clusters so each cell's disengagements aggregate to one row.
    detail_cols = (
        when(~in_scenario[CLUSTERS], col(name)).alias(name) for name in _EVENT_DETAILS
    )
    matches = (
        scenario_base(star)
        .filter(any_of(predicates[name] for name in names))
        .withColumn("_list", explode(scenario_ids))
        .filter(all_not_null("_list"))
        .groupBy("_list", *detail_cols, *LOCATION_BUCKET_COLUMNS)
        .agg(count("*").alias("disengagement_count"))
    )
    severity_order = [
        desc("disengagement_count"),
        when(in_scenario[HARD_BRAKES], col("accel")).asc_nulls_last(),
        when(in_scenario[HIGH_SPEED], col("speed_mph")).desc(),
    ]
    order_by = [*severity_order, asc_nulls_last("event_id"), *LOCATION_BUCKET_COLUMNS]
    ranked = number_rows(matches, order_by, "rank", group="_list")

    def select_scenario(name: str) -> DataFrame:
        columns = (
            (*LOCATION_BUCKET_COLUMNS, "disengagement_count")
            if name == CLUSTERS
            else (*_EVENT_DETAILS, *LOCATION_BUCKET_COLUMNS)
        )
        return ranked.filter(in_scenario[name]).select("rank", *columns)

    return {name: select_scenario(name) for name in names}


def cell_risk_rates(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank cells by the fraction of their autopilot events that end in a disengagement.

    Ranking by the Wilson lower bound keeps cells with small samples from topping the list.
    """
    disengaged_vehicle = when(col("disengagement"), col("vehicle_id"))
    cell_counts = (
        events.filter("autopilot_engaged")
        .groupBy(*LOCATION_BUCKET_COLUMNS)
        .agg(
            count("*").alias("autopilot_events"),
            count_if("disengagement").alias("disengagements"),
            count_distinct(disengaged_vehicle).alias("disengaged_vehicles"),
        )
        .filter("disengagements > 0")
    )
    cell_rates = cell_counts.withColumns(
        {
            "rate": col("disengagements") / col("autopilot_events"),
            "rate_low": wilson_lower_bound("disengagements", "autopilot_events", z),
        }
    )
    return global_rank(cell_rates, desc("rate_low"), *LOCATION_BUCKET_COLUMNS)
