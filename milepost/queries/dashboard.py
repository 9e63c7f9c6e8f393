"""Queries for the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import dashboard, scenarios
from milepost.operators.star import complete_events
from milepost.plans import publishing
from milepost.plans.warehouse import read_fact, row_counts
from milepost.queries.inputs import (
    load_drive_events,
    create_persistent_warehouse,
    silver,
    temporary_gold,
)
from milepost.schemas import LOCATION_BUCKET_COLUMNS
from milepost.session import run_concurrently
from milepost.sources.scratch import materialize


def metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs from the stored safety metric."""
    with temporary_gold(spark, data_dir) as warehouse:
        publishing.build_metric(spark, warehouse.gold)
        return materialize(publishing.read_metric_cards(spark, warehouse.gold))


def scenario_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one hotspot map point per row of the stored scenario lists."""
    scenarios_dir = create_persistent_warehouse(spark).scenarios
    with temporary_gold(spark, data_dir) as warehouse:
        publishing.mine_scenarios(spark, warehouse.gold, scenarios_dir)
    return publishing.read_scenario_points(spark, scenarios_dir)


def _scenario_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive scenario points directly from events, as the map needs no keys, mileage or ranks."""
    flagged = scenarios.scenario_flags(complete_events(silver(spark, data_dir)))
    flagged = materialize(
        flagged.select(*LOCATION_BUCKET_COLUMNS, *scenarios.mining_rules())
    )
    return dashboard.scenario_points(
        flagged.filter("is_disengagement").select(*LOCATION_BUCKET_COLUMNS).distinct(),
        flagged.filter("is_bad_weather_brake"),
        flagged.filter("is_fast_poor_weather"),
    )


def hotspot_hexbins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scenario points per hexagonal bin of radius 150 metres."""
    return dashboard.hotspot_hexbins(_scenario_points(spark, data_dir))


def hotspot_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre point of the hotspot map."""
    return dashboard.hotspot_center(_scenario_points(spark, data_dir))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly interventions per 1,000 autopilot miles from the fact table."""
    with temporary_gold(spark, data_dir) as warehouse:
        return materialize(dashboard.hourly_trend(read_fact(spark, warehouse.gold)))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two time series for the trend chart."""
    return dashboard.trend_series(
        dashboard.hourly_trend(load_drive_events(spark, data_dir))
    )


def rolling_safety_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour intervention rate per weather condition."""
    return dashboard.rolling_safety_trend(load_drive_events(spark, data_dir))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the five dashboard tables, with and without the cluster list."""
    with temporary_gold(spark, data_dir) as warehouse:
        gold = warehouse.gold
        subset_dir = f"{warehouse.root}/event_scenarios"

        def publish_and_count(scenarios_dir: str) -> DataFrame:
            tables = publishing.build_dashboard(
                spark, gold, scenarios_dir, warehouse.dashboard
            )
            return materialize(row_counts(tables))

        event_lists = scenarios.HARD_BRAKES, scenarios.HIGH_SPEED
        run_concurrently(
            spark,
            {
                "metric": lambda: publishing.build_metric(spark, gold),
                "all": lambda: publishing.mine_scenarios(
                    spark, gold, warehouse.scenarios
                ),
                "fewer": lambda: publishing.mine_scenarios(
                    spark, gold, subset_dir, event_lists
                ),
            },
        )
        full_counts = publish_and_count(warehouse.scenarios)
        subset_counts = publish_and_count(subset_dir).withColumnRenamed(
            "row_count", "row_count_without_clusters"
        )
        return full_counts.join(subset_counts, "table_name")
