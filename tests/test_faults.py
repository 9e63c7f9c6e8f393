import math
from collections import Counter

import pytest

from milepost.operators import faults
from milepost.queries import faults as queries
from milepost.queries.inputs import silver
from milepost.schemas import EVENT_FIELDS
from tests.support import assert_same_rows, column, make_event, frame, collect_records


@pytest.fixture(scope="module")
def originals(spark, medium_tables):
    events = silver(spark, medium_tables).select(*EVENT_FIELDS)
    return {row["event_id"]: row for row in collect_records(events)}


def _assert_binomial(successes, trials, probability):
    assert (
        abs(successes - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def _assert_uniform_over_dates(sample, population, probability):
    successes, trials = (
        Counter(row["ts"].date() for row in rows) for rows in (sample, population)
    )
    _assert_binomial(successes.total(), trials.total(), probability)
    for day in trials:
        _assert_binomial(successes[day], trials[day], probability)


def test_inject_nulls_only_nulls_speed_in_five_percent_of_rows(
    spark, medium_tables, originals
):
    actual = collect_records(queries.inject_nulls(spark, medium_tables))
    assert len(actual) == len(originals)
    _assert_uniform_over_dates([row for row in actual if row["injected"]], actual, 0.05)
    for row in actual:
        nulled_fields = {"speed_mph": None} if row.pop("injected") else {}
        assert row == originals[row["event_id"]] | nulled_fields


def test_volume_drop_retains_thirty_percent_of_rows_unchanged(
    spark, medium_tables, originals
):
    sampled = collect_records(queries.inject_volume_drop(spark, medium_tables))
    _assert_uniform_over_dates(sampled, originals.values(), 0.3)
    assert all(row == originals[row["event_id"]] for row in sampled)


def test_disengagement_spike_scales_with_risk_factors(spark, medium_tables, originals):
    successes, trials = Counter(), Counter()
    for row in collect_records(
        queries.inject_disengagement_spike(spark, medium_tables)
    ):
        original = originals[row["event_id"]]
        injected = row.pop("injected")
        assert row == original | ({"disengagement": True} if injected else {})
        if original["autopilot_engaged"] and not original["disengagement"]:
            multiplier = (1 if row["weather"] == "clear" else 4) * (
                5 if row["hard_brake"] else 1
            )
            trials[multiplier] += 1
            successes[multiplier] += injected
        else:
            assert injected is False
    assert set(trials) == {1, 4, 5, 20}
    for multiplier in trials:
        _assert_binomial(
            successes[multiplier], trials[multiplier], multiplier * 50 / 3000
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, odd_tables):
    events = silver(spark, odd_tables)
    sampled = faults.inject_volume_drop(events, seed=4)
    assert_same_rows(faults.inject_volume_drop(events.repartition(7), seed=4), sampled)
    assert column(faults.inject_volume_drop(events, seed=5), "event_id") != column(
        sampled, "event_id"
    )


@pytest.mark.parametrize(
    ("fleet", "kept"), [(0, 0), (4, 4), (5, 4), (14, 12), (15, 12)]
)
def test_vehicle_drop_removes_twenty_percent_of_fleet(spark, fleet, kept):
    events = [
        make_event(0, 0, None),
        *(make_event(n, 0, f"VH_{n:05}") for n in range(1, fleet + 1)),
    ]
    remaining = faults.inject_vehicle_drop(frame(spark, events))
    assert column(remaining, "event_id") == list(range(1, kept + 1))


def test_quality_checks_detect_every_injected_fault(spark, medium_tables):
    assert sorted(queries.fault_drill(spark, medium_tables).collect()) == [
        ("drop_vehicles", "vehicle_dropout", "pass", "fail", True),
        ("null_field", "drift_null_rate_speed_mph", "pass", "fail", True),
        ("null_field", "null", "pass", "fail", True),
        ("spike_disengagements", "drift_disengagement_rate", "pass", "fail", True),
        ("volume_drop", "volume_drop", "pass", "fail", True),
    ]
