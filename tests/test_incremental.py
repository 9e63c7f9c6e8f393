"""Incremental merges match a full rebuild and rewrite only the affected data."""

import random
import shutil
from functools import partial

import pytest

from milepost.errors import IncompleteTableError, LayoutError
from milepost.operators.registry import vehicle_versions
from milepost.operators.safety import daily_safety, vehicle_day_totals
from milepost.operators.silver import silver_events
from milepost.operators.star import DIMENSIONS, VEHICLE, drive_events
from milepost.plans import incremental, registry
from milepost.plans.warehouse import Warehouse, read_silver, read_star, store_silver
from milepost.queries.inputs import table
from milepost.sources.bronze import read_bronze
from milepost.sources.daily_table import DailyTable
from milepost.sources.files import Location
from milepost.sources.report import QualityFailure
from milepost.sources.tables import rebuilding
from tests.odd_tables import make_edge_case_delivery
from tests.support import (
    DAY,
    SimulatedCrash,
    assert_same_rows,
    column,
    data_files,
    make_event,
    frame,
    collect_records,
)


def _rewritten_days(before, after):
    return sorted({int(file.split("/")[0][-2:]) - 10 for file in before ^ after})


def _compute_daily_safety(silver):
    return daily_safety(vehicle_day_totals(drive_events(silver)))


def _read_daily_safety(spark, gold):
    return spark.read.parquet(f"{gold}/{incremental.DAILY_SAFETY_TABLE}")


def test_incremental_deliveries_match_full_rebuild(spark, folder):
    rng, layers = random.Random(8), Warehouse(folder)
    first = make_edge_case_delivery(rng, 0, 12, 0)
    second = make_edge_case_delivery(rng, 20_000, 4, 2 * DAY, resending=first)

    incremental.apply_delivery(frame(spark, first), folder, "first", gated=False)
    first_vehicles = collect_records(read_star(spark, layers.gold).dimensions[VEHICLE])
    incremental.apply_delivery(frame(spark, second), folder, "second", gated=False)
    files = data_files(folder)
    incremental.apply_delivery(frame(spark, second), folder, "second", gated=False)
    incremental.merge_delivery(
        frame(spark, second), layers.silver, "second under another name"
    )
    incremental.extend_dimensions(read_silver(spark, layers.silver), layers.gold)
    assert data_files(folder) == files

    silver = silver_events(frame(spark, first + second))
    star = read_star(spark, layers.gold)
    fact = star.with_members(*DIMENSIONS).drop(
        *(dimension.key for dimension in DIMENSIONS)
    )
    assert read_bronze(spark, layers.bronze).count() == len(first + second)
    assert_same_rows(read_silver(spark, layers.silver), silver)
    assert_same_rows(fact, drive_events(silver).select(*fact.columns))
    assert_same_rows(
        _read_daily_safety(spark, layers.gold), _compute_daily_safety(silver)
    )
    assert all(
        row in collect_records(star.dimensions[VEHICLE]) for row in first_vehicles
    )


@pytest.mark.parametrize(
    ("late", "silver_days", "restated_days"),
    [
        pytest.param(make_event(9, DAY + 50), [1], [1], id="in the middle of a day"),
        pytest.param(make_event(9, DAY + 200), [1], [1, 4], id="at the end of a day"),
        pytest.param(
            make_event(5, 3 * DAY, "VH_00002"), [3, 4], [3, 4, 5], id="emptying a day"
        ),
        pytest.param(make_event(5, 6 * DAY), [], [], id="losing to the stored copy"),
    ],
)
def test_only_affected_partitions_are_rewritten(
    spark, folder, late, silver_days, restated_days
):
    layers = Warehouse(folder)
    daily_path = f"{layers.gold}/{incremental.DAILY_SAFETY_TABLE}"
    existing_events = [
        *(
            make_event(1, 0),
            make_event(2, DAY),
            make_event(3, DAY + 100),
            make_event(4, 2 * DAY, "VH_00002"),
        ),
        *(make_event(5, 4 * DAY), make_event(6, 5 * DAY)),
    ]
    store_silver(frame(spark, existing_events), layers.silver, by_date=True)
    incremental.build_daily_safety(spark, layers.silver, layers.gold)
    silver_files = data_files(layers.silver)
    daily_files = data_files(daily_path)

    restate = partial(incremental.restate_daily_safety, gold=layers.gold)
    incremental.merge_delivery(frame(spark, [late]), layers.silver, "late", [restate])

    assert _rewritten_days(silver_files, data_files(layers.silver)) == silver_days
    assert _rewritten_days(daily_files, data_files(daily_path)) == restated_days
    rebuilt = _compute_daily_safety(
        silver_events(frame(spark, [*existing_events, late]))
    )
    assert_same_rows(_read_daily_safety(spark, layers.gold), rebuilt)


@pytest.mark.parametrize("next_delivery", ["cut off", "another"])
@pytest.mark.parametrize("step", ["_overwrite", "move_files_to"])
def test_merge_recovers_from_crash(spark, folder, monkeypatch, step, next_delivery):
    silver_path = f"{folder}/silver"
    store_silver(
        frame(spark, [make_event(1, DAY), make_event(2, DAY)]),
        silver_path,
        by_date=True,
    )
    deliveries = {
        "cut off": [make_event(1, 0), make_event(3, DAY)],
        "another": [make_event(3, DAY)],
    }
    original_move = Location.move_files_to

    def delete_partition_then_crash(*_args):
        shutil.rmtree(f"{silver_path}/date=2025-03-11")
        raise SimulatedCrash

    def move_partition_then_crash(source, target):
        original_move(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if step == "_overwrite":
            patch.setattr(DailyTable, step, delete_partition_then_crash)
        else:
            patch.setattr(Location, step, move_partition_then_crash)
        incremental.merge_delivery(
            frame(spark, deliveries["cut off"]), silver_path, "cut off"
        )
    with pytest.raises(IncompleteTableError):
        read_silver(spark, silver_path)
    incremental.merge_delivery(
        frame(spark, deliveries[next_delivery]), silver_path, next_delivery
    )

    expected = frame(spark, [make_event(1, 0), make_event(2, DAY), make_event(3, DAY)])
    assert_same_rows(read_silver(spark, silver_path), silver_events(expected))


def test_new_events_do_not_rewrite_existing_files(spark, folder):
    store_silver(frame(spark, [make_event(1, 0)]), folder, by_date=True)
    files_before = data_files(folder)
    incremental.merge_delivery(
        frame(spark, [make_event(1, 0), make_event(2, 5)]), folder, "next"
    )
    assert files_before < data_files(folder)
    assert column(read_silver(spark, folder), "event_id") == [1, 2]


def test_resent_event_rewrites_one_file_and_restates_one_vehicle(spark, folder):
    for i in range(3):
        events = [make_event(i + offset, 100 + offset, f"VH_{i}") for offset in (0, 10)]
        incremental.merge_delivery(frame(spark, events), folder, f"delivery {i}")
    files_before = data_files(folder)
    original_event = spark.read.parquet(folder).filter("event_id = 1")
    (affected_file,) = original_event.select("_metadata.file_name").first()
    restated_ids = []

    def record_restated_ids(revision):
        restated_ids.extend(column(revision.events, "event_id"))

    incremental.merge_delivery(
        frame(spark, [make_event(1, 50, "VH_1")]),
        folder,
        "resend",
        [record_restated_ids],
    )
    assert len(files_before) == 3
    assert [file.split("/")[-1] for file in files_before - data_files(folder)] == [
        affected_file
    ]
    assert restated_ids == [1, 11]


def test_daily_safety_is_not_built_from_incomplete_silver(spark, folder):
    layers = Warehouse(folder)
    store_silver(frame(spark, [make_event(1, 0)]), layers.silver, by_date=True)
    with pytest.raises(SimulatedCrash), rebuilding(spark, layers.silver):
        raise SimulatedCrash
    with pytest.raises(IncompleteTableError):
        incremental.build_daily_safety(spark, layers.silver, layers.gold)


def test_delivery_failing_quality_gates_stays_in_bronze(spark, folder):
    with pytest.raises(QualityFailure, match="range"):
        incremental.apply_delivery(
            frame(spark, [make_event(1, 0, lat=0.0)]), folder, "bad"
        )
    assert {file.split("/")[0] for file in data_files(folder)} == {"bronze"}


def test_stale_gold_tables_are_not_updated_incrementally(spark, folder):
    layers = Warehouse(folder)
    store_silver(frame(spark, [make_event(1, 0)]), layers.silver, by_date=True)
    incremental.build_daily_safety(spark, layers.silver, layers.gold)
    store_silver(
        frame(spark, [make_event(2, 0, weather="fog")]), layers.silver, by_date=True
    )
    delivery = frame(spark, [make_event(3, DAY, weather="snow")])

    with pytest.raises(IncompleteTableError, match="older than silver"):
        incremental.apply_delivery(delivery, folder, "next")
    restate = partial(incremental.restate_daily_safety, gold=layers.gold)
    incremental.merge_delivery(delivery, layers.silver, "next", [restate])
    assert column(_read_daily_safety(spark, layers.gold), "weather") == ["fog", "snow"]


def test_merge_requires_silver_partitioned_by_date(spark, folder):
    store_silver(frame(spark, [make_event(1, 0)]), folder)
    with pytest.raises(LayoutError, match="by date"):
        incremental.merge_delivery(frame(spark, [make_event(2, 0)]), folder, "next")
    assert column(read_silver(spark, folder), "event_id") == [1]


def test_registry_loads_are_recoverable_and_idempotent(
    spark, odd_tables, folder, monkeypatch
):
    updates = table(spark, odd_tables, "vehicle_updates")
    loads = {
        "first": updates.filter("update_id >= 30"),
        "second": updates.filter("update_id < 30 AND vehicle_id != 'VH_00001'"),
        "third": updates.filter("update_id < 30 AND vehicle_id = 'VH_00001'"),
    }
    registry.merge_vehicle_updates(loads["first"], folder, "first")

    def crash(_df):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(registry, "materialize", crash)
        registry.merge_vehicle_updates(loads["second"], folder, "second")
    expected = collect_records(vehicle_versions(updates))
    for name in ("third", "first"):
        assert_same_rows(
            registry.merge_vehicle_updates(loads[name], folder, name), expected
        )
