"""Edge-case tests for each analysis, using small inputs and hand-computed expected results."""

import pytest

from milepost.functions.geo import METRES_PER_DEGREE, HexGrid
from milepost.models.attribution import (
    compute_adjusted_vehicle_rates,
    compute_drift_attribution,
)
from milepost.operators import audits, dashboard, hotspots, safety, trips
from milepost.operators.registry import vehicle_versions
from milepost.operators.silver import silver_events
from milepost.schemas import VEHICLE_UPDATE
from milepost.session import create_local_df
from tests.support import DAY, INF, NAN, at, column, make_event, frame, collect_records


@pytest.fixture
def silver(spark):
    return lambda *events: silver_events(frame(spark, events))


def _collect_sorted_rows(df, *columns):
    return [
        tuple(row.values())
        for row in collect_records(df.select(*columns).orderBy(*columns))
    ]


def test_gap_of_exactly_five_minutes_does_not_split_trip(silver):
    events = silver(make_event(1, -100), make_event(2, 200), make_event(3, 500.000001))
    actual = _collect_sorted_rows(
        trips.trip_sessions(events), "trip_number", "event_count", "miles"
    )
    assert actual == [(1, 2, 3.0), (2, 1, 0.0)]


def test_stints_record_end_reason_and_only_disengagement_reduces_survival(silver):
    stints = trips.autopilot_stints(
        silver(
            *(make_event(1, 290), make_event(2, 300.9, disengagement=True)),
            *(
                make_event(3, 310),
                make_event(4, 340),
                make_event(5, 350, autopilot_engaged=None),
            ),
            *(
                make_event(6, 360),
                make_event(7, 365),
                make_event(8, 900, autopilot_engaged=False),
            ),
        )
    )
    assert _collect_sorted_rows(
        stints, "stint_number", "event_count", "end_ts", "end_reason"
    ) == [
        (1, 2, at(300.9), "disengagement"),
        (2, 2, at(340), "manual"),
        (3, 2, at(365), "trip_end"),
    ]
    assert trips.disengagement_survival(stints).collect() == [("clear", 10, 2, 1, 0.5)]


def test_lookback_window_includes_start_and_excludes_end(silver):
    events = silver(
        make_event(1, 69.999999, speed_mph=99.0),
        make_event(2, 70, speed_mph=10.0, accel=-5.0, hard_brake=True),
        make_event(3, 95, speed_mph=20.0),
        make_event(4, 99, speed_mph=None),
        make_event(5, 100, speed_mph=99.0),
        make_event(6, 100, disengagement=True),
        make_event(7, 100 + DAY),
    )
    (context,) = trips.disengagement_context(events).drop("vehicle_id", "ts").collect()
    assert context == (6, 3, 1, 15.0, -5.0, DAY)


def test_stuck_sensor_runs_span_days_and_ignore_duplicates(silver):
    stuck_run = [make_event(n, n * DAY / 3) for n in range(10)]
    short_run = [make_event(100 + n, n, "VH_00002") for n in range(9)]
    runs = audits.stuck_sensor_runs(silver(*stuck_run, *short_run, *short_run))
    assert _collect_sorted_rows(runs, "first_event_id", "event_count", "end_ts") == [
        (0, 10, at(3 * DAY))
    ]


def test_vehicle_update_applies_from_its_timestamp_and_latest_correction_wins(
    spark, silver
):
    change_log = [
        (1, "VH_00001", at(10), "typo", "kit"),
        (2, "VH_00001", at(10), "2.0", "kit"),
        (3, "VH_00001", at(DAY), "2.0", "kit"),
        (4, "VH_00001", at(2 * DAY), None, "kit"),
    ]
    updates = create_local_df(spark, change_log, VEHICLE_UPDATE)
    assert _collect_sorted_rows(
        vehicle_versions(updates), "version", "firmware", "valid_to"
    ) == [
        (1, "2.0", at(2 * DAY)),
        (2, None, None),
    ]
    events = silver(
        make_event(1, 9), make_event(2, 10), make_event(3, 900), make_event(4, 9 * DAY)
    )
    by_firmware = safety.safety_by_firmware(events, updates)
    assert _collect_sorted_rows(
        by_firmware, "registered", "firmware", "event_count"
    ) == [
        (False, None, 1),
        (True, None, 1),
        (True, "2.0", 2),
    ]


def test_incidents_group_transitively_across_vehicles_cells_and_minutes(silver):
    def make_brake_event(event_id, seconds, cells_north):
        lat = 37.75 + cells_north / 1000
        return make_event(
            event_id, seconds, f"VH_{event_id % 2}", lat=lat, hard_brake=True
        )

    linked_events = (
        make_brake_event(7, 0, 0),
        make_brake_event(2, 60, 1),
        make_brake_event(3, 120, 2),
    )
    too_late = make_brake_event(4, 180.000001, 2)
    too_far = make_brake_event(5, 60, 4)
    grouped = hotspots.incident_groups(
        silver(*linked_events, too_late, too_far, make_event(6, 30))
    )
    assert _collect_sorted_rows(
        grouped, "event_id", "incident_id", "incident_events", "incident_vehicles"
    ) == [
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
        (7, 2, 3, 2),
    ]


def test_regions_merge_diagonal_cells_but_not_low_count_or_invalid_cells(spark):
    counts = [(0.0, 0.001, 5), (0.001, 0.0, 5), (0.002, 0.0, 1), (0.003, 0.0, 5)]
    counts += [(INF, 0.0, 5), (INF, 0.001, 5)]
    schema = "lat_bucket double, lon_bucket double, disengagement_count long"
    regions = hotspots.hotspot_regions(create_local_df(spark, counts, schema))
    assert _collect_sorted_rows(
        regions, "lat_bucket", "region_lat", "region_lon", "region_disengagements"
    ) == [
        (0.0, 0.0, 0.001, 10),
        (0.001, 0.0, 0.001, 10),
        (0.003, 0.003, 0.0, 5),
        (INF, INF, 0.0, 5),
        (INF, INF, 0.001, 5),
    ]


def test_hexbins_assign_boundary_point_to_eastern_hexagon(spark):
    grid = HexGrid()
    one_row_north = grid.origin_lat + 225 / METRES_PER_DEGREE
    points = [(one_row_north, grid.origin_lon), (NAN, 0.0), (91.0, 0.0)]
    bins = dashboard.hotspot_hexbins(
        create_local_df(spark, points, "lat double, lon double")
    )
    assert _collect_sorted_rows(bins, "q", "r", "point_count") == [(0, 1, 1)]


def _make_weather_events(first_id, vehicle_id, clear_count, rain_count):
    """Build events with a disengagement rate of 10% in clear weather and 50% in rain."""
    conditions = [("clear", n % 10 == 0) for n in range(clear_count)]
    conditions += [("rain", n % 2 == 0) for n in range(rain_count)]
    return [
        make_event(event_id, 0, vehicle_id, weather=weather, disengagement=disengaged)
        for event_id, (weather, disengaged) in enumerate(conditions, first_id)
    ]


def test_weather_mix_shift_is_not_attributed_to_rate_change(silver):
    dry = _make_weather_events(0, "dry", 40, 10)
    wet = _make_weather_events(100, "wet", 10, 40)
    by_weather = compute_drift_attribution(silver(*dry), silver(*wet)).filter(
        "slice_dimension = 'weather'"
    )
    assert sum(column(by_weather, "mix_effect")) == pytest.approx(21 / 50 - 9 / 50)
    assert column(by_weather, "rate_effect") == [0, 0]
    assert column(
        compute_adjusted_vehicle_rates(silver(*dry, *wet)), "ratio"
    ) == pytest.approx([1, 1])
