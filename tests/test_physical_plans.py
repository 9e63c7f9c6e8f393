"""Tests for the physical plan properties needed to run at scale."""

import re

import pytest
from pyspark.sql.functions import count, left, lit, spark_partition_id

from milepost.functions.predicates import is_slippery_hard_brake
from milepost.operators import safety, scenarios
from milepost.operators.silver import silver_events
from milepost.operators.star import drive_events, fact_drive_events
from milepost.plans.warehouse import read_silver, read_star
from milepost.queries.catalog import all_queries
from milepost.queries.inputs import table, temporary_gold
from milepost.rules import ScenarioRules
from milepost.sources.bronze import read_bronze, write_bronze


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def layers(spark, small_tables):
    with temporary_gold(spark, small_tables) as warehouse:
        yield warehouse


def _find_operators(plan_text, name):
    return re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE)


def test_deduplication_shuffles_once_after_map_side_limit(spark, small_tables, plan):
    plan_text = plan(silver_events(table(spark, small_tables)))
    assert len(_find_operators(plan_text, "Exchange")) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan_text)
    assert "received_at" not in plan_text


def test_date_filter_on_bronze_prunes_partitions(spark, small_tables, folder, plan):
    write_bronze(table(spark, small_tables), folder)
    plan_text = plan(read_bronze(spark, folder).filter("date = DATE '2025-03-05'"))
    assert re.search(r"PartitionFilters: \[.*2025-03-05", plan_text)


def test_fact_build_shuffles_events_once_without_broadcasting_vehicles(
    spread_spark, layers, plan
):
    dimensions = read_star(spread_spark, layers.gold).dimensions
    plan_text = plan(
        fact_drive_events(read_silver(spread_spark, layers.silver), dimensions)
    )
    assert len(re.findall(r"\) Exchange\nInput .*speed_mph", plan_text)) == 1
    broadcast_keys = re.findall(r"BroadcastExchange\nInput .*?(\w+_key)", plan_text)
    assert sorted(broadcast_keys) == ["location_key", "time_key", "weather_key"]


def test_safety_metric_prunes_fact_to_five_columns(spark, layers, plan):
    plan_text = plan(safety.metric_safety(read_star(spark, layers.gold)))
    (fields,) = re.findall(r"ReadSchema: struct<(.*miles_segment.*)>", plan_text)
    assert fields.count(":") == 5


def test_scenario_predicates_are_pushed_down(spark, layers, plan):
    joined = scenarios.scenario_base(read_star(spark, layers.gold))
    plan_text = plan(joined.filter(is_slippery_hard_brake(ScenarioRules())))
    assert (
        "EqualTo(hard_brake,true)" in plan_text
        and "In(condition, [rain,snow])" in plan_text
    )


def test_skewed_vehicle_is_distributed_across_partitions(spread_spark, medium_tables):
    hot_key = left("vehicle_id", lit(2))
    feed = table(spread_spark, medium_tables).withColumn("vehicle_id", hot_key)
    by_partition = drive_events(silver_events(feed)).groupBy(spark_partition_id())
    sizes = [row[1] for row in by_partition.agg(count("gap_seconds")).collect()]
    assert max(sizes) < 0.45 * sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "disengagement_context",
        "duplicate_audit",
        "late_arrival_profile",
        "position_jump_audit",
        "rolling_safety_trend",
        "safety_by_firmware",
        "safety_cube",
        "safety_without_gaps",
        "trip_sessions",
        "vehicle_rate_drift",
    ],
)
def test_analyses_stay_distributed_and_in_the_jvm(
    spread_spark, small_tables, plan, name
):
    plan_text = plan(all_queries()[name](spread_spark, small_tables))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan_text
    )


@pytest.mark.parametrize(
    "name", ["trend_series", "safety_cube", "trip_sessions", "position_jump_audit"]
)
def test_track_analyses_do_not_deduplicate_for_each_scan(
    spread_spark, small_tables, plan, name
):
    assert "WindowGroupLimit" not in plan(
        all_queries()[name](spread_spark, small_tables)
    )
