"""Generate small input tables that cover many edge cases. All values are synthetic test data."""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.schemas import (
    ARRIVAL,
    BIGINT,
    EVENT_FIELDS,
    ROSTER,
    RUN_HISTORY,
    STRING,
    TIMESTAMP,
    VEHICLE_UPDATE,
    record,
)
from tests.support import DAY, INF, NAN, at, make_event

VEHICLES = [
    "VH_00002",
    "VH_00003",
    "VH_100004",
    "VH_00005",
    "VH_ 06 ",
    "vh_x",
    "",
    "VH_１２",
]
SKEWED_VEHICLE_ID = "VH_00001"
BROKEN_SENSOR_VEHICLE_ID = "VH_00003"
# Cover timestamp ties and both sides of every time threshold: 10, 30, 60 and 300 seconds and a day.
GAPS = [
    0,
    0,
    1e-6,
    4,
    5,
    5,
    5,
    6,
    10,
    10.000001,
    25,
    30,
    60,
    60.000001,
    300,
    300.000001,
]
PAUSES = [3600, DAY / 2, DAY, DAY + 1, 2 * DAY]
DELAYS = [0, 2, 2, 2, 2, 2, 3600, 3601, -3600, -3601, DAY, 3 * DAY]
EDGE_CASE_VALUES = {
    "accel": [NAN, -INF, -10.0, 10.01, -4.0, -4.005],
    "lat": [NAN, INF, 91.0, 0.0005, -0.0004, 37.70, 37.830001, 37.7505],
    "lon": [NAN, -INF, 181.0, -122.44, -122.4005, -122.52],
    "speed_mph": [0.0, -1.0, 65.0, 120.0, 120.01],
    "weather": ["", "Rain", "rain ", "CLEAR", "霧", "😀", "￮", "all", "autopilot"],
    "ts": [at(-9000 * DAY), at(-21000 * DAY - 0.5), at(3000 * DAY)],
}
EDGE_CASE_STRINGS = [
    *(
        "7",
        " +7\t",
        "-0",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        "7.0",
        "7x",
        "",
    ),
    *(
        "1.",
        ".5",
        "-1.5E-3",
        "1e",
        ".",
        "12,5",
        "1.5d",
        "0x1p3",
        "４２",
        " 7",
        "1_000",
        None,
    ),
    *("NaN", "nan", "-nan", "INF", "+Infinity", "-inf", "infinite"),
    *("true", " FALSE\n", "t", "N", "Yes", "1", "0", "2", "maybe", "on"),
]


def _generate_track(rng, vehicle_id, event_ids, start_seconds):
    seconds = start_seconds + rng.randrange(0, 600, 5)
    speed = 50.0
    autopilot_engaged = True
    stuck_readings_left = 0
    for event_id in event_ids:
        seconds += rng.choice(PAUSES if rng.random() < 5 / len(event_ids) else GAPS)
        stuck_readings_left = (
            rng.choice([8, 9, 14]) if rng.random() < 0.03 else stuck_readings_left - 1
        )
        if stuck_readings_left <= 0:
            speed = rng.choice([20.0, 40.5, 66.0, 80.25, round(rng.uniform(0, 110), 2)])
        autopilot_engaged ^= rng.random() < 0.15
        row = make_event(
            event_id,
            seconds,
            vehicle_id,
            speed_mph=speed,
            accel=rng.choice([-6.0, -4.5, 0.0, round(rng.uniform(-9, 9), 2)]),
            lat=37.75 + rng.randrange(5) / 1000,
            lon=-122.4 + rng.randrange(8) / 1000,
            autopilot_engaged=autopilot_engaged,
            disengagement=rng.random() < 0.15,
            hard_brake=rng.random() < 0.2,
            weather=rng.choice(["clear", "clear", "rain", "snow", "fog"]),
            received_at=at(seconds + rng.choice(DELAYS)),
        )
        if vehicle_id == BROKEN_SENSOR_VEHICLE_ID and rng.random() < 0.1:
            row |= {"speed_mph": rng.choice([NAN, INF]), "autopilot_engaged": False}
        yield _corrupt_row(rng, row) if rng.random() < 0.2 else row


def _corrupt_row(rng, row):
    if rng.random() < 0.5:
        return row | {rng.choice(ARRIVAL.names): None}
    field = rng.choice(list(EDGE_CASE_VALUES))
    return row | {field: rng.choice(EDGE_CASE_VALUES[field])}


def _make_duplicate(rng, row):
    """Return a duplicate that is exact, corrupted, reassigned to the skewed vehicle or time-shifted."""
    shifted_ts = row["ts"] and row["ts"] + timedelta(
        seconds=rng.choice([-2 * DAY, -300, -1, 1, DAY])
    )
    return rng.choice(
        [
            row,
            _corrupt_row(rng, row),
            row | {"vehicle_id": SKEWED_VEHICLE_ID},
            row | {"ts": shifted_ts},
        ]
    )


def make_edge_case_delivery(
    rng, min_event_id, events_per_vehicle, start_seconds, resending=()
):
    """Return event rows in random order, skewed so that about a third share one vehicle ID."""
    tracks = [
        (SKEWED_VEHICLE_ID, 4 * events_per_vehicle),
        *((vehicle, events_per_vehicle) for vehicle in VEHICLES),
    ]
    event_ids = rng.sample(
        range(min_event_id, min_event_id + 10_000), sum(length for _, length in tracks)
    )
    rows = []
    for vehicle_id, length in tracks:
        rows += _generate_track(
            rng, vehicle_id, [event_ids.pop() for _ in range(length)], start_seconds
        )
    rows += [
        _make_duplicate(rng, row)
        for row in rng.sample([*rows, *resending], len(rows) // 3)
    ]
    rng.shuffle(rows)
    return rows


def _history(rng):
    for day in range(-25, 10):
        row = {
            name: rng.choice([0.0, 0.0, None, rng.random() / 50])
            for name in RUN_HISTORY.names
        }
        yield row | {
            "run_ts": at(day * DAY + 7200),
            "row_count": 700 if -15 < day < -3 else rng.choice([0, 300, 650, 700, 720]),
            "disengagement_rate": rng.choice(
                [None, 0.0, 0.6, *[rng.uniform(0.04, 0.06)] * 6]
            ),
            "distinct_vehicle_count": 9,
        }


def _generate_vehicle_updates(rng):
    for update_id in range(60):
        update = {
            "update_id": update_id,
            "vehicle_id": rng.choice(
                [SKEWED_VEHICLE_ID, SKEWED_VEHICLE_ID, *VEHICLES[:3], "VH_09999"]
            ),
            "changed_at": at(rng.randrange(-2, 12) * DAY / 2 + 300),
            "firmware": rng.choice(["1.0", "1.0", "1.1", None]),
            "sensor_kit": rng.choice(["a", "a", "a", None]),
            "received_at": at(rng.randrange(-2, 3) * DAY),
        }
        yield from [update] * rng.choice([1, 1, 2])


def write_edge_case_tables(folder, seed=1):
    """Write all input tables to `folder` as Parquet files."""
    rng = random.Random(seed)
    base_rows = make_edge_case_delivery(rng, 10**10, 60, 0)
    text_fields = [name for name in EVENT_FIELDS if name != "ts"]
    tables = {
        "telemetry": (ARRIVAL, base_rows),
        "telemetry_delta": (
            ARRIVAL,
            make_edge_case_delivery(rng, 2 * 10**10, 12, 4 * DAY, base_rows),
        ),
        "telemetry_suspect": (ARRIVAL, make_edge_case_delivery(rng, -5000, 15, 0)),
        "run_history": (RUN_HISTORY, list(_history(rng))),
        "run_vehicles": (
            ROSTER,
            [{"vehicle_id": vehicle_id} for vehicle_id in [*VEHICLES[1:], "VH_09999"]],
        ),
        "vehicle_updates": (
            record(VEHICLE_UPDATE, received_at=TIMESTAMP),
            list(_generate_vehicle_updates(rng)),
        ),
        "telemetry_text": (
            record(
                **dict.fromkeys([*text_fields, "diagnostics"], STRING), ts=TIMESTAMP
            ),
            [
                dict.fromkeys(text_fields, text) | {"ts": at(0)}
                for text in EDGE_CASE_STRINGS * 2
            ],
        ),
        "telemetry_lines": (
            record(line_id=BIGINT, received_at=TIMESTAMP, payload=STRING),
            [
                {
                    "line_id": line_id,
                    "received_at": at(0),
                    "payload": json.dumps(row, default=str),
                }
                for line_id, row in enumerate(base_rows[:20])
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
