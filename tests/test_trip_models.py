"""Tests that the corridor and anomaly models detect injected patterns and cover every trip."""

import random
from itertools import count

import pytest

from milepost.models.corridors import compare_corridors, find_corridors
from milepost.models.unusual_trips import score_trip_anomalies
from milepost.operators.silver import silver_events
from milepost.queries import trips
from tests.support import assert_same_rows, make_event, frame, collect_records, sql

DEGREES_PER_MILE = 1609.344 / 111_195


def test_intersecting_roads_form_separate_corridors(spark):
    event_ids, rows = count(), []
    for trip in range(12):
        for step in range(30):
            offset_deg = (step if trip % 2 else 29 - step) * 0.002
            seconds = trip * 1000 + step * 5
            north_fields = {
                "lat": 37.721 + offset_deg,
                "lon": -122.401,
                "disengagement": step % 5 == 4,
            }
            rows.append(
                make_event(
                    next(event_ids), seconds, f"north {trip % 3}", **north_fields
                )
            )
            if trip < 8:
                rows.append(
                    make_event(
                        next(event_ids),
                        seconds,
                        "east",
                        lat=37.725,
                        lon=-122.405 + offset_deg,
                    )
                )
    rows += [
        make_event(next(event_ids), step, "stray", lat=37.82 + step / 1000)
        for step in range(5)
    ]

    corridors = collect_records(
        compare_corridors(find_corridors(silver_events(frame(spark, rows))))
    )
    north, east, unassigned = sorted(corridors, key=lambda row: -row["trip_count"])
    assert [row["trip_count"] for row in (north, east, unassigned)] == [12, 8, 1]
    assert [row["corridor_id"] for row in (north, east, unassigned)] == [1, 2, None]
    assert (north["vehicle_count"], north["mean_share_on_corridor"]) == (3, 1.0)
    assert (north["south_lat"], north["north_lat"]) == (37.72, 37.78)
    assert north["intervention_rate_per_1k"] == pytest.approx(1000 * 6 / (29 * 0.05))
    assert (north["versus_fleet"], east["versus_fleet"]) == ("higher", "lower")
    # The exact Poisson confidence interval for 72 events is 56.34 to 90.67.
    interval = [
        north[bound] * north["autopilot_miles"] / 1000
        for bound in ("rate_low", "rate_high")
    ]
    assert interval == pytest.approx([56.34, 90.67], abs=0.02)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_corridor_totals_match_trip_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    all_trips = collect_records(
        sql(data_dir, "SELECT *, 1 AS trip_count FROM ${trip_sessions}")
    )
    corridors = collect_records(trips.route_corridors(spark, data_dir))
    for metric in (
        "trip_count",
        "event_count",
        "autopilot_miles",
        "disengagement_count",
    ):
        expected = sum(row[metric] for row in all_trips)
        assert sum(row[metric] for row in corridors) == pytest.approx(expected)


def _generate_trip(rng, event_ids, vehicle_id, override_fn=lambda step: {}):
    speed, lat = rng.uniform(25, 55), 37.7
    for step in range(rng.randrange(30, 60)):
        speed += rng.gauss(0, 1.5)
        fields = {"speed_mph": speed, "accel": rng.gauss(0, 1), **override_fn(step)}
        lat += fields["speed_mph"] * 5 / 3600 * DEGREES_PER_MILE + rng.gauss(0, 2e-5)
        yield make_event(next(event_ids), step * 5, vehicle_id, lat=lat, **fields)


def test_erratic_driving_ranks_first_despite_sensor_faults(spark):
    driving_anomalies = {
        "mode_switching": lambda step: {"autopilot_engaged": step % 2 == 0},
        "accel_spread": lambda step: {"accel": 3.9 if step % 2 else -3.9},
    }
    sensor_faults = {
        "frozen_speed 1": lambda step: {"speed_mph": 40.0},
        "frozen_speed 2": lambda step: {"speed_mph": 35.0},
        "position_mismatch": lambda step: {"lon": -122.4 + step % 2 / 50},
    }
    rng, event_ids = random.Random(5), count()
    rows = [
        row for i in range(150) for row in _generate_trip(rng, event_ids, f"VH_{i}")
    ]
    rows += [
        row
        for name, override_fn in (driving_anomalies | sensor_faults).items()
        for row in _generate_trip(rng, event_ids, name, override_fn)
    ]
    rows.append(make_event(next(event_ids), 0, "one event"))

    ranked = collect_records(
        score_trip_anomalies(silver_events(frame(spark, rows))).orderBy("rank")
    )
    top_trips = ranked[: len(driving_anomalies)]
    next_trip = ranked[len(driving_anomalies)]
    assert {row["vehicle_id"]: row["main_trait"] for row in top_trips} == dict(
        zip(driving_anomalies, driving_anomalies)
    )
    assert not any(row["meets_mining_rule"] for row in top_trips)
    assert top_trips[-1]["anomaly_score"] > 3 * next_trip["anomaly_score"]
    assert None not in [row["anomaly_score"] for row in ranked]

    faulty_trips = sorted(ranked, key=lambda row: -row["sensor_score"])[
        : len(sensor_faults)
    ]
    detected_faults = {row["vehicle_id"]: row["sensor_trait"] for row in faulty_trips}
    assert detected_faults == {name: name.split()[0] for name in sensor_faults}


def test_each_trip_in_edge_case_data_is_ranked_once(spark, odd_tables):
    ranked = trips.trip_anomaly_scores(spark, odd_tables).orderBy("rank").toArrow()
    common_cols = ["vehicle_id", "trip_number", "start_ts", "end_ts", "event_count"]
    assert_same_rows(
        ranked.select(common_cols),
        sql(odd_tables, "FROM ${trip_sessions}").select(common_cols),
    )
    assert ranked["rank"].to_pylist() == list(range(1, len(ranked) + 1))
    scores = [row["anomaly_score"] for row in collect_records(ranked)]
    assert (
        scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] < 1000
    )
