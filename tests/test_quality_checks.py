"""Boundary tests for the thresholds of each data quality check."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from milepost.functions.verdicts import z_score
from milepost.operators import anomalies, gates
from milepost.operators.star import DIMENSIONS, Star
from milepost.schemas import FACT, RUN_HISTORY
from milepost.session import create_local_df
from tests.support import DAY, INF, NAN, at, column, make_event, frame

BASELINE_RATES = [0.0005, 0.0004, 0.0006, 0.0005, 0.0007]


def _make_runs(spark, metric, values, first_day=0):
    rows = [
        {"run_ts": at(day * DAY), metric: value}
        for day, value in enumerate(values, first_day)
    ]
    return frame(spark, rows[::-1], RUN_HISTORY)


def _make_run_and_history(spark, metric, value, previous_values):
    return _make_runs(spark, metric, [value], len(previous_values)), _make_runs(
        spark, metric, previous_values
    )


def _make_fleet(spark, *bounds):
    return spark.range(*bounds).select(
        format_string("VH_%05d", "id").alias("vehicle_id")
    )


def _offenders_by_check(results):
    failures = results.filter("offenders > 0 AND status = 'fail'").collect()
    return {(row.check_name, row.field): row.offenders for row in failures}


@pytest.mark.parametrize(
    ("value", "mean", "std", "expected"),
    [(10, 0, 5, 2), (5, 5, 0, 0), (9, 5, None, 0), (9, 5, NAN, 0), (None, 5, 1, None)],
)
def test_z_score(spark, value, mean, std, expected):
    args = (lit(number).cast("double") for number in (value, mean, std))
    assert spark.range(1).select(z_score(*args)).first()[0] == expected


@pytest.mark.parametrize(
    ("rows", "earlier", "status"),
    [
        (6000, [20000] * 2, "pass"),
        (6000, [20000] * 5, "fail"),
        (20000, [20000] * 5, "pass"),
        (40000, [20000] * 5, "pass"),
        (17000, [20000] * 3, "pass"),
        (16999, [20000] * 3, "warn"),
        (14000, [20000] * 3, "warn"),
        (13999, [20000] * 3, "fail"),
        (998, [1000, 1001, 999], "warn"),
        (997, [1000, 1001, 999], "fail"),
        (100, [10**6] + [100] * 10, "pass"),
        (0, [0] * 3, "pass"),
    ],
)
def test_volume(spark, rows, earlier, status):
    result = anomalies.check_volume(
        *_make_run_and_history(spark, "row_count", rows, earlier)
    )
    assert result.select("check_name", "status").collect() == [("volume_drop", status)]


def test_freshness(spark):
    status_by_lag = {
        -60: "pass",
        43200: "pass",
        43201: "warn",
        86400: "warn",
        86401: "fail",
        None: "fail",
    }
    results = anomalies.check_freshness(
        _make_runs(spark, "max_ts_lag_seconds", status_by_lag)
    )
    assert dict(results.select("observed", "status").collect()) == status_by_lag


@pytest.mark.parametrize(
    ("rate", "earlier", "status"),
    [
        (0.0006, BASELINE_RATES, "pass"),
        (0.0009, BASELINE_RATES, "warn"),
        (0.03, BASELINE_RATES, "fail"),
        (0.03, BASELINE_RATES[:2], "pass"),
        pytest.param(0.0, BASELINE_RATES, "warn", id="falling to zero never fails"),
        (0.05, [0.0] * 4, "fail"),
        (0.0, [0.0] * 4, "pass"),
        (None, BASELINE_RATES, "pass"),
        (0.05, [None] * 4, "pass"),
    ],
)
def test_drift(spark, rate, earlier, status):
    summary, history = _make_run_and_history(spark, "null_rate_ts", rate, earlier)
    assert column(
        anomalies.check_drift(summary, history, ["null_rate_ts"]), "status"
    ) == [status]


def test_column_missing_from_history_has_no_baseline(spark):
    summary, history = _make_run_and_history(spark, "null_rate_ts", 0.5, [0.0] * 4)
    results = anomalies.check_drift(summary, history.drop("null_rate_ts"))
    assert set(results.select("status", "baseline").collect()) == {("pass", None)}


def test_baseline_uses_only_earlier_runs(spark):
    history = _make_runs(spark, "row_count", [100, 100, 100, 5, 5])
    result = anomalies.check_volume(
        _make_runs(spark, "row_count", [5], first_day=3), history
    )
    assert result.select("status", "baseline").collect() == [("fail", 100.0)]


@pytest.mark.parametrize(
    ("now", "before", "expected"),
    [
        ((0, 50), 50, ("pass", 0)),
        ((0, 46), 50, ("warn", 4)),
        ((0, 45), 50, ("fail", 5)),
        ((0, 40), 50, ("fail", 10)),
        pytest.param((10, 90), 50, ("fail", 10), id="new vehicles offset nothing"),
        ((0, 3), 0, ("pass", 3)),
    ],
)
def test_dropout(spark, now, before, expected):
    result = anomalies.check_dropout(
        _make_fleet(spark, *now), _make_fleet(spark, before)
    )
    assert result.select("status", "observed").collect() == [expected]


def test_gates_accept_boundary_values_and_nulls_in_optional_fields(spark):
    events = [
        make_event(1, 0, speed_mph=120.0, lat=37.70, accel=None),
        make_event(2, 0, "", weather=None),
    ]
    assert set(column(gates.tier1_checks(frame(spark, events)), "status")) == {"pass"}


def test_gates_count_violations_per_field(spark):
    events = [
        make_event(1, 0, speed_mph=120.01, lat=NAN),
        make_event(1, None, speed_mph=-INF),
        make_event(None, 0, speed_mph=None),
    ]
    assert _offenders_by_check(gates.tier1_checks(frame(spark, events))) == {
        ("null", "event_id"): 1,
        ("null", "ts"): 1,
        ("null", "speed_mph"): 1,
        ("range", "speed_mph"): 2,
        ("range", "lat"): 1,
        ("uniqueness", "event_id"): 2,
    }


def test_schema_gate_requires_exact_names_and_types(spark):
    casts = {"ts": col("ts").cast("timestamp_ntz"), "lat": col("lat").cast("float")}
    invalid_df = frame(spark, []).withColumns(casts).withColumnRenamed("lon", "LON")
    problems = dict(
        gates.check_schema(invalid_df).dropna().select("field", "problem").collect()
    )
    assert problems == {"ts": "wrong_type", "lat": "wrong_type", "lon": "missing"}


def test_null_and_unknown_foreign_keys_fail_referential_integrity(spark):
    keys = {dimension.key: 1 for dimension in DIMENSIONS}
    orphan_row = keys | {"weather_key": 2}
    fact = frame(spark, [keys, orphan_row, orphan_row | {"time_key": None}], FACT)
    dimensions = {
        dimension: frame(spark, [keys, keys], dimension.schema)
        for dimension in DIMENSIONS
    }
    assert _offenders_by_check(gates.check_references(Star(fact, dimensions))) == {
        (gates.INTEGRITY, "dim_weather"): 2,
        (gates.INTEGRITY, "dim_time"): 1,
    }


@pytest.mark.parametrize(
    ("statuses", "worst"),
    [([], "pass"), (["pass", "warn"], "warn"), (["fail", "warn"], "fail")],
)
def test_overall_status(spark, statuses, worst):
    checks = create_local_df(spark, [(status,) for status in statuses], "status string")
    assert gates.overall_status(checks).collect() == [(worst,)]
