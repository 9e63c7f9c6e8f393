"""Edge-case tests for each query, using small inputs and hand-computed expected results.

Events default to autopilot at 36 mph, so a vehicle travels one mile in 100 seconds.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pytest import approx

from milepost.queries.catalog import all_queries
from milepost.queries.inputs import AS_OF
from milepost.schemas import ARRIVAL, EVENT, ROSTER, RUN_HISTORY, STRING, record
from tests.support import DAY, INF, NAN, START, at, make_event, collect_records

HOUR = 3600
NOW = (AS_OF - START).total_seconds()
SCHEMAS = {
    "run_vehicles": ROSTER,
    "run_history": RUN_HISTORY,
    "telemetry_text": record(
        **{f.name: f.dataType if f.name == "ts" else STRING for f in EVENT}
    ),
}


@pytest.fixture
def run(spark, folder):
    """Provide a function that runs a query on the given tables and returns selected columns, sorted."""

    def run_query(name, columns, telemetry=(), **extra_tables):
        for table, rows in {"telemetry": telemetry, **extra_tables}.items():
            schema = to_arrow_schema(SCHEMAS.get(table, ARRIVAL))
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema), f"{folder}/{table}.parquet"
            )
        result_df = (
            all_queries()[name](spark, folder)
            .select(columns.split())
            .orderBy(columns.split())
        )
        return [tuple(row.values()) for row in collect_records(result_df)]

    return run_query


def roster(*vehicle_ids):
    return [{"vehicle_id": vehicle_id} for vehicle_id in vehicle_ids]


def test_events_with_null_vehicle_or_timestamp_are_retained_with_zero_miles(run):
    events = [
        make_event(1, 0),
        make_event(2, 100, weather=None),
        make_event(3, None),
        make_event(4, 200, None),
    ]
    assert run("miles_segment", "event_id gap_seconds miles_segment", events) == [
        (1, None, 0),
        (2, 100, 1),
        (3, None, 0),
        (4, None, 0),
    ]


def test_gap_of_exactly_five_minutes_counts_as_driving(run):
    events = [
        make_event(1, 0),
        make_event(2, 300),
        make_event(3, 700, disengagement=True),
    ]
    actual = run(
        "safety_without_gaps", "slice_value total_miles gap_miles event_count", events
    )
    assert actual[0] == ("all", 3, 4, 3)


def test_safety_cube_has_sixteen_grouping_sets(run):
    events = [
        make_event(1, 0),
        make_event(2, 100, disengagement=True),
        make_event(3, 300, autopilot_engaged=None),
    ]
    columns = "model weather time_of_day mode total_miles miles_per_disengagement"
    actual = run("safety_cube", columns, events)
    assert len(actual) == 8 + 8 * 2
    by_mode = [row[3:] for row in actual[:3]]
    assert by_mode == [(None, 3, 1), ("autopilot", 1, 1), ("manual", 2, None)]
    assert actual[-1][:3] == ("Model 3", "clear", "night")


def test_scorecard_model_baseline_includes_scored_vehicle(run):
    events = [
        *(make_event(1, 0, speed_mph=120.0), make_event(2, 100, disengagement=True)),
        *(
            make_event(3, -100, "VH_00005", speed_mph=120.01),
            make_event(4, 200, "VH_00005"),
        ),
    ]
    columns = "vehicle_id active_days median_speed_mph model_rate_per_1k relative_rate"
    assert run("vehicle_scorecard", columns, events) == [
        ("VH_00001", 1, 78, 250, 4),
        ("VH_00005", 2, 36, 250, 0),
    ]


def test_cells_are_ranked_by_lower_confidence_bound(run):
    busy_cell_events = [make_event(n, n, disengagement=n < 5) for n in range(10)]
    isolated_event = make_event(10, 0, lat=37.8, disengagement=True)
    manual_event = make_event(
        11, 0, lat=37.71, disengagement=True, autopilot_engaged=False
    )
    assert run(
        "cell_risk_rates",
        "rank lat_bucket rate rate_low",
        [*busy_cell_events, isolated_event, manual_event],
    ) == [
        (1, 37.75, 0.5, approx(0.2366, abs=1e-4)),
        (2, 37.8, 1, approx(1 / 4.8416)),
    ]


def test_segment_miles_are_attributed_to_end_hour(run):
    events = [
        *(
            make_event(1, HOUR - 200, disengagement=True),
            make_event(2, HOUR, disengagement=True),
        ),
        make_event(3, 2 * HOUR, disengagement=True, autopilot_engaged=False),
    ]
    assert run("hourly_trend", "hour autopilot_miles disengagements rate", events) == [
        (at(0), 0, 1, 0),
        (at(HOUR), 2, 1, 500),
    ]


def test_rolling_trend_window_is_time_based_not_row_based(run):
    events = [
        make_event(1, 0, disengagement=True),
        make_event(2, 23 * HOUR),
        make_event(3, 24 * HOUR),
    ]
    actual = run(
        "rolling_safety_trend",
        "hour active_hours autopilot_miles disengagements",
        events,
    )
    assert actual == [
        (at(0), 1, 0, 1),
        (at(23 * HOUR), 2, 828, 1),
        (at(24 * HOUR), 2, 864, 0),
    ]


def test_freshness_thresholds_trigger_only_when_exceeded(run):
    lags = {"a": -1, "b": DAY / 2, "c": DAY, "d": DAY + 0.5}
    events = [
        make_event(n, NOW - lag, vehicle_id)
        for n, (vehicle_id, lag) in enumerate(lags.items())
    ]
    columns = "vehicle_id in_roster lag_seconds status"
    assert run("vehicle_freshness", columns, events, run_vehicles=roster("a", "e")) == [
        ("a", True, -1, "pass"),
        ("b", False, 43200, "pass"),
        ("c", False, 86400, "warn"),
        ("d", False, 86400.5, "fail"),
        ("e", True, None, "fail"),
    ]


def test_vehicle_drift_requires_three_baseline_days(run):
    events = [
        make_event(d, d * DAY, hard_brake=d == 4, disengagement=d == 9)
        for d in (0, 1, 4, 9)
    ]
    actual = run("vehicle_rate_drift", "metric baseline_days value mean status", events)
    assert actual[3] == ("disengagement_rate", 3, 1, 0, "fail")
    assert actual[4] == ("hard_brake_rate", 0, 0, None, "pass")
    assert actual[6] == ("hard_brake_rate", 2, 1, 0, "pass")


def test_ks_distance_handles_tied_values(run):
    def make_speed_events(*speeds):
        return [make_event(n, n, speed_mph=speed) for n, speed in enumerate(speeds)]

    extra_tables = {
        "telemetry_delta": make_speed_events(2.0, 3.0, NAN),
        "telemetry_suspect": make_speed_events(INF, None),
    }
    columns = "signal source baseline_values source_values ks_distance"
    actual = run(
        "signal_distribution_drift",
        columns,
        make_speed_events(1.0, 2.0, 2.0, 3.0),
        **extra_tables,
    )
    assert [row[2:] for row in actual if row[0] == "speed_mph"] == [
        (4, 2, 0.25),
        (4, 0, None),
    ]


def test_reconciliation_assigns_first_matching_outcome(run):
    rows = [
        make_event(1, 0, weather=""),
        make_event(1, 0, weather=""),
        make_event(2, None, None),
    ]
    rows += [
        make_event(3, 0, weather=None, lat=None),
        make_event(4, 0, lon=None),
        make_event(5, 0, lat=NAN),
    ]
    actual = run(
        "layer_reconciliation", "source fate row_count", rows, telemetry_suspect=[]
    )
    counts = {"duplicate": 1, "null_vehicle_id": 1, "null_ts": 0, "null_weather": 1}
    assert dict(row[1:] for row in actual[:6]) == {
        **counts,
        "null_location": 1,
        "in_fact": 2,
    }
    assert [row[2] for row in actual[6:]] == [0] * 6


def test_lateness_counts_calendar_days_using_earliest_timestamps_across_duplicates(run):
    rows = [
        make_event(1, DAY - 1, received_at=at(DAY)),
        make_event(2, 0, received_at=at(-1)),
    ]
    rows += [
        make_event(3, 0, received_at=at(3 * DAY)),
        make_event(4, 0),
        make_event(None, 0),
    ]
    columns = "event_date days_late event_count complete_share"
    actual = run(
        "late_arrival_profile", columns, rows, telemetry_delta=[make_event(3, DAY)]
    )
    day = date(2025, 3, 10)
    assert actual == [(day, -1, 1, 0.25), (day, 0, 1, 0.5), (day, 1, 2, 1)]


def test_position_jump_is_measured_from_last_valid_position(run):
    # 0.001 degrees of latitude is 111.19 m; the distance threshold for a one-second gap is 153.64 m.
    latitudes = {
        (1, 0): 37.75,
        (2, 0): 91.0,
        (3, 0): 37.751,
        (4, 1): 37.752,
        (5, 2): 37.754,
    }
    events = [
        make_event(*id_and_seconds, lat=lat)
        for id_and_seconds, lat in latitudes.items()
    ]
    assert run(
        "position_jump_audit", "event_id previous_event_id distance_m", events
    ) == [
        (3, 1, approx(111.19, abs=0.01)),
        (5, 4, approx(222.39, abs=0.01)),
    ]


def test_duplicate_versions_ignore_received_at_and_treat_nulls_as_equal(run):
    rows = [
        make_event(1, 0, accel=NAN),
        make_event(1, 0, accel=NAN, received_at=at(9)),
        make_event(1, DAY),
    ]
    rows += [make_event(None, None), make_event(None, None), make_event(2, 0)]
    assert run(
        "duplicate_audit", "event_id copies versions last_ts date_count", rows
    ) == [
        (None, 2, 1, None, 0),
        (1, 3, 2, at(DAY), 2),
    ]


def test_null_join_key_is_orphan_even_if_dimension_contains_null(run):
    existing = [make_event(1, 0), make_event(2, 0, weather=None)]
    delta = [
        make_event(3, HOUR - 1),
        make_event(4, HOUR, weather=None),
        make_event(5, 0, "vh_00001", lon=None),
    ]
    assert run(
        "orphan_events", "event_id dimension reason", existing, telemetry_delta=delta
    ) == [
        (4, "dim_time", "unknown_value"),
        (4, "dim_weather", "null_value"),
        (5, "dim_location", "null_value"),
        (5, "dim_vehicle", "unknown_value"),
    ]


def test_hard_brake_flag_is_derived_only_when_null(run):
    cases = [(-9.0, False), (-4.01, None), (-4.0, None), (NAN, None), (None, None)]
    events = [
        make_event(n, 0, accel=accel, hard_brake=flag)
        for n, (accel, flag) in enumerate(cases)
    ]
    actual = [
        row[1:] for row in run("hard_brake_flag", "event_id hard_brake derived", events)
    ]
    assert actual == [
        (False, False),
        (True, True),
        (False, True),
        (False, True),
        (None, False),
    ]


def test_vehicle_removed_by_deduplication_counts_as_dropped(run):
    rows = [
        make_event(1, 0, "a"),
        make_event(1, 5, "b"),
        make_event(2, 0, None),
        make_event(3, 0, "new"),
    ]
    actual = run(
        "dropped_vehicles", "vehicle_id", rows, run_vehicles=roster("a", "A", "b")
    )
    assert actual == [("A",), ("b",)]


def test_ingest_profile_counts_duplicates_and_excludes_nulls_from_autopilot_share(run):
    rows = [make_event(1, 0), make_event(1, 0, autopilot_engaged=False)]
    rows.append(make_event(2, DAY, "other", autopilot_engaged=None))
    columns = "scope event_count vehicle_count date_count autopilot_share"
    assert run("ingest_profile", columns, telemetry_delta=rows) == [
        ("all", 3, 2, 2, 0.5),
        ("date", 1, 1, 1, None),
        ("date", 2, 1, 1, 0.5),
    ]


def test_recent_runs_end_with_current_run(run):
    history = [
        {"run_ts": at(NOW - days * DAY), "row_count": 100 + days}
        for days in range(-1, 12)
    ]
    actual = run("recent_runs", "row_count", [make_event(1, 0)], run_history=history)
    assert [row[0] for row in actual] == [1, *range(101, 110)]


def test_cast_failures_are_listed_in_column_order_and_exclude_nulls(run):
    rows = [
        {"event_id": " +7\t", "speed_mph": "-INF", "accel": ".5e1", "hard_brake": "Y"},
        {
            "event_id": "9223372036854775808",
            "lat": "12,5",
            "speed_mph": "",
            "disengagement": "2",
        },
    ]
    columns = "event_id speed_mph accel hard_brake bad_fields"
    assert run("cast_events", columns, telemetry_text=rows) == [
        (None, None, None, None, ["event_id", "speed_mph", "lat", "disengagement"]),
        (7, -INF, 5, True, []),
    ]


def test_missing_values_are_imputed_only_from_same_trip(run):
    events = [
        *(
            make_event(1, 0, lat=10.0, weather=None),
            make_event(2, 100, lat=None, weather="fog"),
        ),
        *(make_event(3, 250, lat=95.0, weather=None), make_event(4, 400, lat=14.0)),
        *(make_event(5, 410, lat=None, weather=None), make_event(6, 711, weather=None)),
    ]
    assert run(
        "recover_lost_events", "event_id lat weather filled recovered", events
    ) == [
        (1, 10, "fog", ["weather"], True),
        (2, 11, "fog", ["lat"], True),
        (3, 95, "fog", ["weather"], True),
        (4, 14, "clear", [], False),
        (5, None, "clear", ["weather"], False),
        (6, 37.75, None, [], False),
    ]


def test_clips_with_shared_boundary_are_merged(run):
    triggers = [
        make_event(n, seconds, disengagement=True)
        for n, seconds in enumerate([0, 60, 120.5])
    ]
    non_triggers = [
        make_event(3, -30.5),
        make_event(4, -30, weather=None, disengagement=True),
        make_event(5, 90.25),
    ]
    columns = "event_id clip_number clip_triggers frame is_trigger"
    assert run(
        "scenario_clips", columns, [*triggers, *non_triggers, make_event(6, 0, "other")]
    ) == [
        (0, 1, 2, 2, True),
        (1, 1, 2, 3, True),
        (2, 2, 1, 1, True),
        (4, 1, 2, 1, False),
    ]
