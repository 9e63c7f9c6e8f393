"""Publish the safety metric, scenario lists, clips and dashboard tables from the gold layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.errors import IncompleteTableError
from milepost.operators import clips, dashboard, scenarios
from milepost.operators.safety import SLICE_COLUMNS, metric_safety
from milepost.operators.star import VEHICLE, WEATHER, Star
from milepost.plans.warehouse import is_outdated, read_fact, read_silver, read_star
from milepost.rules import ScenarioRules
from milepost.schemas import DOUBLE, record
from milepost.sources.tables import read_optional, read_table, write_table, write_tables

METRIC_TABLE = "metric_safety"


def ordered_metric(star: Star) -> DataFrame:
    """Return the metric sorted by slice, in one partition (about one row per weather label)."""
    return metric_safety(star).coalesce(1).sortWithinPartitions(*SLICE_COLUMNS)


def build_metric(spark: SparkSession, gold: str) -> DataFrame:
    """Overwrite the safety metric in the gold layer and return the written table."""
    return write_table(ordered_metric(read_star(spark, gold)), f"{gold}/{METRIC_TABLE}")


def mine_scenarios(
    spark: SparkSession,
    gold: str,
    folder: str,
    names: Sequence[str] = scenarios.SCENARIOS,
    rules: ScenarioRules = ScenarioRules(),
) -> dict[str, DataFrame]:
    """Overwrite the named scenario lists in `folder` and return the written tables."""
    scenario_tables = scenarios.rank_scenarios(read_star(spark, gold), names, rules)
    return write_tables(spark, scenario_tables, folder)


def build_clips(
    spark: SparkSession,
    silver: str,
    gold: str,
    output: str,
    before: float = 30,
    after: float = 30,
) -> dict[str, DataFrame]:
    """Overwrite `clip_events` (the telemetry around each scenario event) and `clip_index`."""
    if is_outdated(spark, gold, silver):
        raise IncompleteTableError(f"{gold} is older than silver; build it first")
    triggers = scenarios.scenario_flags(
        read_star(spark, gold).with_members(WEATHER, VEHICLE)
    )
    spans = clips.clip_spans(triggers, before, after)
    events = clips.clip_events(read_silver(spark, silver), spans)
    events = write_table(events, f"{output}/clip_events")
    index = write_table(clips.clip_index(events), f"{output}/clip_index")
    return {"clip_events": events, "clip_index": index}


def read_metric_cards(spark: SparkSession, gold: str) -> DataFrame:
    """Return the dashboard's metric cards. Fails if the underlying fact table is unavailable."""
    read_fact(spark, gold)
    return dashboard.metric_cards(read_table(spark, f"{gold}/{METRIC_TABLE}"))


def read_scenario_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the map points for the scenario lists that exist in `folder`."""
    cell_schema = record(lat_bucket=DOUBLE, lon_bucket=DOUBLE)
    scenario_tables = [
        read_optional(spark, f"{folder}/{name}", cell_schema)
        for name in scenarios.SCENARIOS
    ]
    return dashboard.scenario_points(*scenario_tables)


def build_dashboard(
    spark: SparkSession, gold: str, scenario_folder: str, output: str
) -> dict[str, DataFrame]:
    """Overwrite the five dashboard tables. Nothing is written if the metric or fact is missing."""
    points = read_scenario_points(spark, scenario_folder)
    tables = {
        "metric_cards": read_metric_cards(spark, gold),
        "scenario_points": points,
        "hotspot_hexbins": dashboard.hotspot_hexbins(points),
        "hotspot_center": dashboard.hotspot_center(points),
        "trend_series": dashboard.trend_series(
            dashboard.hourly_trend(read_fact(spark, gold))
        ),
    }
    return write_tables(spark, tables, output)
