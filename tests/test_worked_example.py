"""End-to-end tests from bronze to the dashboard on eight rows, with hand-computed results."""

from pathlib import Path

import pytest

from milepost.errors import MissingTableError
from milepost.operators.scenarios import CLUSTERS, HARD_BRAKES, HIGH_SPEED
from milepost.operators.star import VEHICLE
from milepost.plans import publishing
from milepost.plans.warehouse import Warehouse, build_warehouse, read_star
from milepost.sources.bronze import write_bronze
from tests.support import assert_same_rows, column, make_event, frame, collect_records


def _make_row(event_id, minute, vehicle_number, speed, accel, lat, flags, weather):
    return make_event(
        event_id,
        minute * 60,
        f"VH_0000{vehicle_number}",
        speed_mph=speed,
        accel=accel,
        lat=lat,
        autopilot_engaged="auto" in flags,
        disengagement="takeover" in flags,
        hard_brake="brake" in flags,
        weather=weather,
    )


ROWS = [
    _make_row(1, 359, 1, 30.0, 0.0, 37.7501, "auto", "rain"),
    _make_row(2, 360.5, 1, 99.0, 0.0, 37.7502, "auto", "rain"),
    _make_row(2, 360, 1, 72.0, -4.5, 37.7502, "auto takeover brake", "rain"),
    _make_row(3, 361, 1, 30.0, -6.0, 37.7512, "brake", "rain"),
    _make_row(4, 1079, 2, 65.0, 0.0, 37.7503, "auto", "fog"),
    _make_row(5, 1080, 2, 90.0, -5.0, 37.7504, "auto takeover brake", "fog"),
    _make_row(6, 720, 4, 80.0, 1.0, 37.8000, "auto", "clear"),
    _make_row(7, 721, 4, 78.0, 0.0, 37.8001, "auto", "clear"),
]


def _build_warehouse(spark, root, rows):
    warehouse = Warehouse(str(root))
    write_bronze(frame(spark, rows), warehouse.bronze)
    table_stats = collect_records(
        build_warehouse(spark, warehouse.bronze, warehouse.root)
    )
    return warehouse, {
        row.pop("table_name"): tuple(row.values()) for row in table_stats
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return _build_warehouse(spark, tmp_path_factory.mktemp("with space"), ROWS)


def test_tables_have_one_row_per_event_or_dimension_member(built):
    assert built[1] == {
        "silver_events": (7, None, None),
        "dim_vehicle": (3, None, None),
        "dim_time": (5, None, None),
        "dim_weather": (3, None, None),
        "dim_location": (3, None, None),
        "fact_drive_events": (7, 0, "pass"),
    }


def test_segment_miles_equal_speed_times_elapsed_time(spark, built):
    star = read_star(spark, built[0].gold)
    miles = column(star.fact, "miles_segment", "event_id")
    assert miles == pytest.approx([0, 1.2, 0.5, 0, 1.5, 0, 1.3])
    models = column(star.dimensions[VEHICLE], "model", "vehicle_key")
    assert models == ["Model 3", "Model X", "Model S"]


def test_safety_metric_matches_expected_values_per_slice(spark, built):
    metric_df = publishing.build_metric(spark, built[0].gold)
    expected = [
        ("overall", "all", 4.5, 4.0, 2, 7, 2.0, 500.0),
        ("mode", "autopilot", 4.0, 4.0, 2, 6, 2.0, 500.0),
        ("mode", "manual", 0.5, 0.0, 0, 1, None, None),
        ("time_of_day", "night", 0.0, 0.0, 0, 1, None, None),
        ("time_of_day", "morning", 1.7, 1.2, 1, 2, 1.2, 1000 / 1.2),
        ("time_of_day", "afternoon", 1.3, 1.3, 0, 3, None, 0.0),
        ("time_of_day", "evening", 1.5, 1.5, 1, 1, 1.5, 1000 / 1.5),
        ("weather", "clear", 1.3, 1.3, 0, 2, None, 0.0),
        ("weather", "fog", 1.5, 1.5, 1, 2, 1.5, 1000 / 1.5),
        ("weather", "rain", 1.7, 1.2, 1, 3, 1.2, 1000 / 1.2),
    ]
    assert_same_rows(metric_df, [dict(zip(metric_df.columns, row)) for row in expected])


def test_scenarios_exclude_hard_brakes_in_fog_and_exactly_65_mph(spark, built, folder):
    scenario_dfs = publishing.mine_scenarios(spark, built[0].gold, folder)
    assert scenario_dfs[CLUSTERS].collect() == [(1, 37.75, -122.4, 2)]
    assert column(scenario_dfs[HARD_BRAKES], "event_id", "rank") == [3, 2]
    assert column(scenario_dfs[HIGH_SPEED], "event_id", "rank") == [5, 2]


def test_dashboard_treats_missing_scenario_tables_as_empty(spark, built, folder):
    gold_path = built[0].gold
    publishing.build_metric(spark, gold_path)
    publishing.mine_scenarios(spark, gold_path, f"{folder}/lists", [HARD_BRAKES])
    tables = publishing.build_dashboard(
        spark, gold_path, f"{folder}/lists", f"{folder}/out"
    )
    assert tables["metric_cards"].first() == pytest.approx(
        (2.0, 500.0, 4.5, 4.0, 0.5, 3.5)
    )
    assert tables["hotspot_center"].first() == pytest.approx((37.7505, -122.4, 2))
    assert tables["trend_series"].count() == 2 * 5


def test_empty_input_produces_empty_tables_and_overall_slice(spark, folder):
    warehouse, table_stats = _build_warehouse(spark, folder, [])
    assert {row_count for row_count, _, _ in table_stats.values()} == {0}

    with pytest.raises(MissingTableError, match="metric_safety"):
        publishing.build_dashboard(
            spark, warehouse.gold, warehouse.scenarios, warehouse.dashboard
        )
    assert not Path(warehouse.dashboard).exists()

    metric_df = publishing.build_metric(spark, warehouse.gold)
    assert metric_df.collect() == [("overall", "all", None, None, 0, 0, None, None)]
    publishing.mine_scenarios(spark, warehouse.gold, warehouse.scenarios)
    clusters_df = spark.read.parquet(f"{warehouse.scenarios}/{CLUSTERS}")
    assert clusters_df.isEmpty()
    assert clusters_df.columns == [
        "rank",
        "lat_bucket",
        "lon_bucket",
        "disengagement_count",
    ]
