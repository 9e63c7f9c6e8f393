"""Compare the JSON parser with Python's json module. The invalid payloads are synthetic."""

import json
import re
from datetime import date, datetime, timedelta

from milepost.operators.parsing import parse_json_events
from milepost.plans.intake import ingest_json_lines
from milepost.queries import ingest
from milepost.queries.inputs import table
from milepost.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    EVENT,
    EVENT_FIELDS,
    STRING,
    TIMESTAMP,
)
from milepost.session import create_local_df
from milepost.sources.bronze import read_bronze
from tests.support import assert_same_rows, collect_records

DIGITS = "1234567890" * 120
PAYLOADS = {
    "accepted": [
        "{}",
        ' \n{ "weather" : "gr\\u00eale", "event_id" : -9223372036854775808 }\t',
        '{"speed_mph": 7, "accel": -1.5e0, "lat": 37.123456789012345678, "lon": null}',
        '{"speed_mph": 123456789012345678901234567890, "vehicle_id": ""}',
        '{"speed_mph": "fast", "speed_mph": 3.5}',
        '{"speed_mph": 3.5, "speed_mph": null}',
        '{"SPEED_MPH": "fast", "device": {"speed_mph": "x", "a": 1, "a": 2}, "_seal": 1}',
        '{"ts": "2025-03-07T17:18:19.696280+05:30"}',
        '{"ts": "2024-02-29T00:00:00Z"}',
        '{"ts": "2025-03-07T17:18:19.5-0700"}',
        '{"ts": "2025-03-07T17:18Z"}',
        '{"ts": "2025-03-07T17+02"}',
        '{"ts": "2025-03-07T17:18:19,5Z"}',
        '{"ts": "20250307T171819Z"}',
        '{"ts": "2025-W10-5T17:18:19Z"}',
        '{"ts": "2025W011T1718+02"}',
        '{"ts": "2020-W53-7T00:00Z"}',
        '{"ts": "2025-066T17:18:19.5Z"}',
        '{"ts": "2024366T171819Z"}',
        f'{{"other": [{DIGITS}, -{DIGITS}e-3 ], "hard_brake": true, "lat": 37.{DIGITS}}}',
        f'{{"weather": "{DIGITS}, \\" {DIGITS}}}", "other": {DIGITS}}}',
        f'{{"other": [{"1, true, " * 20_000}{DIGITS}]}}',
        '{"lat": {"a": {"b": 1, "b": 2}, "a": 2}, "lat": 37.7}',
        r"""{"w\u0065ather": "'a \"b\" $1\\", "'lat": "x", "hard_brake": false}""",
    ],
    "bad_field": [
        '{"event_id": 9223372036854775808}',
        '{"event_id": 1.0}',
        '{"event_id": "1"}',
        '{"speed_mph": "7"}',
        '{"speed_mph": true}',
        '{"speed_mph": 3.5, "speed_mph": "fast"}',
        '{"hard_brake": 1}',
        '{"hard_brake": "true"}',
        '{"vehicle_id": 7}',
        '{"weather": ["rain"]}',
        '{"lat": {"deg": 1, "deg": 2}, "lon": 1}',
        '{"ts": "2025-02-30T08:15:00Z"}',
        '{"ts": "2025-03-07T17:18:19"}',
        '{"ts": "2025-03-07"}',
        '{"ts": "2025-0307T17:18Z"}',
        '{"lat": 37.7, "lat": {"a": 1, "a": 2}}',
        '{"ts": 1741367899}',
        '{"ts": "2025-W53-1T17:18Z"}',
        '{"ts": "2025-W00-7T17:18Z"}',
        '{"ts": "2025-W105T17:18Z"}',
        '{"ts": "2025-W10-5T17:18"}',
        '{"ts": "2025-366T17:18Z"}',
        '{"ts": "2025-000T17:18Z"}',
        f'{{"event_id": {DIGITS}}}',
        f'{{"vehicle_id": {DIGITS}}}',
    ],
    "malformed": [
        *(None, "", " ", "null", "42", '"text"', "[]", "[{}]", "plain text"),
        '{"event_id": 1',
        '{"event_id": 1} trailing',
        '{"event_id": 1}{"event_id": 2}',
        '{"event_id": 1},{"event_id": 2}',
        '{"event_id": 1}]}',
        '{"event_id": 1,}',
        '{"event_id": 01}',
        "{'event_id': 1}",
        '{"speed_mph": NaN}',
        '{"weather": "\\q"}',
        '{"accel": [1,]}',
        '{"other": [1,]}',
        f'{{"other": 0{DIGITS}}}',
        f'{{"other": {DIGITS}.}}',
        f"{{{DIGITS}: 1}}",
    ],
}
JSON_TYPES = {
    BIGINT: {int},
    DOUBLE: {int, float},
    BOOLEAN: {bool},
    STRING: {str},
    TIMESTAMP: {str},
}


def _reject_constant(constant):
    raise ValueError(constant)


def _parse_timestamp(text):
    """Parse an ISO 8601 timestamp. Python supports week dates, but ordinal dates need converting."""
    if ordinal := re.fullmatch(r"(\d{4})-?(\d{3})(T.*)", text):
        day = date(int(ordinal[1]), 1, 1) + timedelta(int(ordinal[2]) - 1)
        text = (
            f"{day}{ordinal[3]}"
            if day.year == int(ordinal[1])
            else _reject_constant(text)
        )
    return (
        datetime.fromisoformat(text)
        if re.search("T.*[Z+-]", text)
        else _reject_constant(text)
    )


def _decode(value, data_type):
    if value is None:
        return None
    if type(value) not in JSON_TYPES[data_type] or (
        data_type == BIGINT and not -(2**63) <= value < 2**63
    ):
        _reject_constant(value)
    if data_type == TIMESTAMP:
        return _parse_timestamp(value)
    return float(value) if data_type == DOUBLE else value


def _expected(payload):
    null_fields = dict.fromkeys(EVENT_FIELDS)
    try:
        document = {**json.loads(payload, parse_constant=_reject_constant)}
    except (TypeError, ValueError):
        return {"outcome": "malformed", **null_fields}
    try:
        values = {
            field.name: _decode(document.get(field.name), field.dataType)
            for field in EVENT
        }
    except ValueError:
        return {"outcome": "bad_field", **null_fields}
    return {"outcome": "accepted", **values}


def test_edge_case_payloads_match_reference_parser(spread_spark):
    cases = [
        (outcome, payload)
        for outcome, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    lines = create_local_df(spread_spark, cases, "wanted string, payload string")
    parsed = collect_records(parse_json_events(lines))
    assert len(parsed) == len(cases)
    for row in parsed:
        expected_outcome, payload = row.pop("wanted"), row.pop("payload")
        assert row["outcome"] == expected_outcome, payload
        assert row == _expected(payload), payload


def test_gateway_log_matches_reference_parser(spark, medium_tables):
    lines = collect_records(table(spark, medium_tables, "telemetry_lines"))
    expected = [
        {"line_id": line["line_id"], **_expected(line["payload"])} for line in lines
    ]
    assert_same_rows(ingest.json_lines_ingest(spark, medium_tables), expected)


def test_every_line_is_written_to_bronze_or_quarantine(spark, small_tables, folder):
    lines = table(spark, small_tables, "telemetry_lines")
    outcomes = ingest_json_lines(lines, f"{folder}/bronze", f"{folder}/rejected")
    accepted = outcomes.filter("outcome = 'accepted'").select(*EVENT_FIELDS)
    assert_same_rows(read_bronze(spark, f"{folder}/bronze").drop("date"), accepted)
    rejected = lines.join(outcomes.filter("outcome != 'accepted'"), "line_id")
    quarantined = spark.read.parquet(f"{folder}/rejected")
    assert_same_rows(quarantined, rejected.select("line_id", "payload", "outcome"))
