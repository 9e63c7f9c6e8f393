"""Tests that stored tables and run state stay consistent across retries and interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from milepost.errors import IncompleteTableError, MilepostError, MissingTableError
from milepost.operators.anomalies import check_volume
from milepost.schemas import ROSTER, RUN_HISTORY
from milepost.sources import scratch, tables
from milepost.sources.bronze import append_bronze, read_bronze, write_bronze
from milepost.sources.files import Location
from milepost.sources.run_state import RunState
from tests.support import DAY, SimulatedCrash, at, column, data_files, make_event, frame


def _date_folders(path):
    return sorted({file.split("/")[0] for file in data_files(path)})


def test_bronze_overwrite_removes_stale_partitions(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_bronze(frame(session, [make_event(1, -1)]), folder)
    write_bronze(
        frame(session, [make_event(2, 0), make_event(2, 0), make_event(3, None)]),
        folder,
    )
    assert _date_folders(folder) == ["date=2025-03-10", f"date={tables.NULL_PARTITION}"]
    assert column(read_bronze(spark, folder), "event_id") == [2, 2, 3]


def test_read_bronze_raises_on_empty_or_missing_path(spark, folder):
    for path in (folder, f"{folder}/absent"):
        with pytest.raises(MissingTableError, match="bronze has no files"):
            read_bronze(spark, path)


def test_retrying_interrupted_append_is_idempotent(spark, folder, monkeypatch):
    write_bronze(frame(spark, [make_event(1, 0), make_event(2, DAY)]), folder)
    original_files = data_files(folder)
    delivery_df = frame(
        spark, [make_event(3, DAY), make_event(4, 2 * DAY), make_event(5, None)]
    )
    original_move = Location.move_files_to

    def move_partition_then_crash(source, target):
        original_move(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_files_to", move_partition_then_crash)
        append_bronze(delivery_df, folder, "2025/03/12 06:00")
    for _ in range(2):
        append_bronze(delivery_df, folder, "2025/03/12 06:00")
        assert column(read_bronze(spark, folder), "event_id") == [1, 2, 3, 4, 5]
    assert original_files < data_files(folder)


def test_rejects_partially_written_tables_and_layers(spark, folder):
    Path(folder, "table", "_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteTableError):
        tables.read_optional(spark, f"{folder}/table", ROSTER)

    with pytest.raises(SimulatedCrash), tables.rebuilding(spark, folder):
        raise SimulatedCrash
    with pytest.raises(IncompleteTableError):
        tables.require_complete(spark, folder)
    with tables.rebuilding(spark, folder):
        pass
    tables.require_complete(spark, folder)


def _make_run_summary(spark, day, row_count):
    return frame(
        spark, [{"run_ts": at(day * DAY), "row_count": row_count}], RUN_HISTORY
    )


def _make_roster(spark, *vehicle_ids):
    return frame(
        spark, [{"vehicle_id": vehicle_id} for vehicle_id in vehicle_ids], ROSTER
    )


def test_missing_state_is_empty_but_corrupt_state_raises(spark, folder):
    state = RunState(spark, folder)
    assert state.history().isEmpty() and state.roster().isEmpty()

    state.import_baseline(_make_run_summary(spark, 0, 1), _make_roster(spark, "a"))
    # Simulate a corrupt Parquet file.
    Path(folder, "run_history", "run=imported", "part-x.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Exception, match="part-x.parquet"):
        state.history().collect()


def test_recording_same_run_overwrites_previous_record(spark, folder):
    state = RunState(spark, folder)
    state.import_baseline(
        _make_run_summary(spark, 0, 10).union(_make_run_summary(spark, 1, 11)),
        _make_roster(spark, "a"),
    )
    state.record(at(DAY), _make_run_summary(spark, 1, 12), _make_roster(spark, "b"))
    state.record(at(DAY), _make_run_summary(spark, 1, 13), _make_roster(spark, "c"))
    assert column(state.history(), "row_count") == [10, 13]
    assert column(state.roster(), "vehicle_id") == ["c"]
    assert column(state.roster(before=at(DAY)), "vehicle_id") == ["a"]


def test_ignores_partially_recorded_runs(spark, folder):
    state = RunState(spark, folder)
    state.record(at(0), _make_run_summary(spark, 0, 10), _make_roster(spark, "a"))
    state.save_roster(at(DAY), _make_roster(spark, "b"))
    state.append_history(at(2 * DAY), _make_run_summary(spark, 2, 12))
    assert column(state.history(), "row_count") == [10]
    assert column(state.roster(), "vehicle_id") == ["a"]


def test_history_is_retained_after_rosters_expire(spark, folder):
    state = RunState(spark, folder)
    for day, row_count in enumerate([1000, 1010, 990, 1005, 995]):
        state.record(
            at(day * DAY),
            _make_run_summary(spark, day, row_count),
            _make_roster(spark, f"day {day}"),
        )
    for roster_dir in sorted(Path(folder, "run_vehicles").iterdir())[:-1]:
        shutil.rmtree(roster_dir)

    assert state.history().count() == 5
    assert column(state.roster(), "vehicle_id") == ["day 4"]
    assert column(
        check_volume(_make_run_summary(spark, 5, 300), state.history()), "status"
    ) == ["fail"]


def test_temp_dir_uses_configured_root_and_cleanup_preserves_other_files(spark, folder):
    Path(folder, "other").touch()
    stub_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: folder},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    scratch.get_checkpoint_dir(spark)
    with scratch.temporary_folder(stub_session) as temp_dir:
        assert Path(temp_dir).parent == Path(folder)
    assert [entry.name for entry in Path(folder).iterdir()] == ["other"]


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MilepostError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
