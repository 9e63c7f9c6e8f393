"""Scenario mining and hotspot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.operators import hotspots, scenarios
from milepost.operators.joins import union_with_label
from milepost.operators.star import complete_events
from milepost.plans.publishing import build_clips, mine_scenarios
from milepost.queries.inputs import create_persistent_warehouse, silver, temporary_gold
from milepost.schemas import LOCATION_BUCKET_COLUMNS


def _mine_scenarios(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    with temporary_gold(spark, data_dir) as warehouse:
        return mine_scenarios(
            spark, warehouse.gold, create_persistent_warehouse(spark).scenarios, names
        )


def disengagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return grid cells ranked by disengagement count."""
    return _mine_scenarios(spark, data_dir, scenarios.CLUSTERS)[scenarios.CLUSTERS]


def hard_brakes_bad_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hard brakes in rain or snow, hardest first."""
    return _mine_scenarios(spark, data_dir, scenarios.HARD_BRAKES)[
        scenarios.HARD_BRAKES
    ]


def highspeed_autopilot_poor_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return autopilot events above 65 mph in poor weather, fastest first."""
    return _mine_scenarios(spark, data_dir, scenarios.HIGH_SPEED)[scenarios.HIGH_SPEED]


def scenario_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three scenario tables, exposing each one's ranking value as `severity`."""
    scenario_dfs = {
        name: df.withColumn("severity", col(scenarios.SEVERITY[name]).cast("double"))
        for name, df in _mine_scenarios(spark, data_dir, *scenarios.SCENARIOS).items()
    }
    combined = union_with_label(scenario_dfs, "scenario")
    return combined.select(
        "scenario", "rank", "event_id", *LOCATION_BUCKET_COLUMNS, "severity"
    )


def scenario_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event matching any mining rule, with raw coordinates and rule flags."""
    flagged = scenarios.scenario_flags(complete_events(silver(spark, data_dir)))
    return flagged.select(
        "event_id", "vehicle_id", "ts", "lat", "lon", *scenarios.mining_rules()
    )


def scenario_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return clips: all events within 30 seconds of one that matches a mining rule."""
    with temporary_gold(spark, data_dir) as warehouse:
        output_path = create_persistent_warehouse(spark).clips
        return build_clips(spark, warehouse.silver, warehouse.gold, output_path)[
            "clip_events"
        ]


def cell_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by disengagements relative to their autopilot traffic."""
    return scenarios.cell_risk_rates(complete_events(silver(spark, data_dir)))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hotspot cell to a connected region of adjacent hotspot cells."""
    events = complete_events(silver(spark, data_dir))
    return hotspots.hotspot_regions(
        scenarios.disengagements_by(events, *LOCATION_BUCKET_COLUMNS)
    )


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign hard brakes and disengagements to incidents, which can span multiple vehicles."""
    return hotspots.incident_groups(silver(spark, data_dir))
