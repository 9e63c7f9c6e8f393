"""Tests for compaction, quality-gated deliveries and erasure, including crash recovery."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.errors import IncompleteTableError, LayoutError, VerificationError
from milepost.operators.star import VEHICLE
from milepost.plans import delivery, incremental
from milepost.plans.compaction import compact_bronze, file_sizes
from milepost.plans.erasure import erase_vehicles
from milepost.plans.warehouse import Warehouse, read_star
from milepost.queries import maintenance
from milepost.queries.inputs import table
from milepost.schemas import ROSTER
from milepost.sources import replacement
from milepost.sources.bronze import append_bronze, read_bronze, write_bronze
from milepost.sources.report import QualityFailure
from tests.support import (
    DAY,
    SimulatedCrash,
    assert_same_rows,
    at,
    column,
    data_files,
    make_event,
    frame,
    collect_records,
    sql,
)


def _crash_after_clearing(_rows, path, *_layout):
    shutil.rmtree(path, ignore_errors=True)
    raise SimulatedCrash


def test_compaction_recovers_from_crash_and_keeps_deliveries_idempotent(
    spark, folder, monkeypatch
):
    deliveries = {
        "a": [make_event(1, 0), make_event(2, DAY), make_event(3, None)],
        "b": [make_event(1, 0), make_event(4, None)],
    }
    for name, rows in deliveries.items():
        append_bronze(frame(spark, rows), folder, name)
    rows = collect_records(read_bronze(spark, folder))
    files = data_files(folder)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(replacement, "write_table", _crash_after_clearing)
        compact_bronze(spark, folder)
    with pytest.raises(IncompleteTableError):
        append_bronze(frame(spark, [make_event(5, 0)]), folder, "too early")
    compact_bronze(spark, folder)
    compacted = data_files(folder)
    append_bronze(frame(spark, deliveries["b"]), folder, "b")

    assert compact_bronze(spark, folder) == [] and data_files(folder) == compacted
    assert len(compacted) == 3 and [file[:15] for file in files & compacted] == [
        "date=2025-03-11"
    ]
    assert_same_rows(read_bronze(spark, folder), rows)


def test_compaction_splits_large_files_without_data_loss(
    spark, small_tables, folder, monkeypatch
):
    write_bronze(table(spark, small_tables).filter("day(ts) = 5"), folder)
    ((size,),) = file_sizes(spark, folder).values()
    target_bytes = size * 2 // 5
    files = data_files(folder)
    original_write = replacement.write_files

    with monkeypatch.context() as patch, pytest.raises(
        VerificationError, match="other rows"
    ):
        patch.setattr(
            replacement,
            "write_files",
            lambda df, path: original_write(df.limit(9), path),
        )
        compact_bronze(spark, folder, target_bytes)
    assert data_files(folder) == files

    compact_bronze(spark, folder, target_bytes)
    (sizes,) = file_sizes(spark, folder).values()
    assert (
        max(sizes) <= 2 * target_bytes
        and 1 < len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
    )


def test_compaction_rejects_non_bronze_paths(spark, folder):
    for n in range(2):
        incremental.merge_delivery(
            frame(spark, [make_event(n, 0)]), f"{folder}/silver", str(n)
        )
    files = data_files(folder)
    for path in (folder, f"{folder}/silver"):
        with pytest.raises(LayoutError):
            compact_bronze(spark, path)
    assert data_files(folder) == files


def test_compaction_query_matches_reference_sql(spark, small_tables):
    actual = maintenance.bronze_compaction(spark, small_tables).toArrow()
    expected = sql(
        small_tables,
        """SELECT ts::DATE AS date, count(DISTINCT [received_at::DATE]) AS deliveries,
                  count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
                  deliveries AS files_before, 1 AS files_after
           FROM telemetry GROUP BY 1""",
    )
    assert_same_rows(actual.select(expected.column_names), expected)


def test_accepted_deliveries_match_full_rebuild(spark, small_tables):
    actual = collect_records(maintenance.incremental_refresh(spark, small_tables))
    problems = {row["delivery"]: row["problems"] for row in actual}
    assert problems["telemetry"] == problems["telemetry_delta"] == []
    assert problems["telemetry_suspect"] == ["null", "range", "uniqueness"]
    assert "lat is string not double" in problems["telemetry_text"]
    for name in problems:
        source = "both_deliveries" if name == "telemetry_delta" else "source"
        expected = sql(small_tables, f"FROM ${{table_stock of {source}}}")
        columns = expected.column_names
        delivery_rows = [
            {c: row[c] for c in columns} for row in actual if row["delivery"] == name
        ]
        assert_same_rows(delivery_rows, expected)


def test_delivery_is_idempotent_and_validated_after_deduplication(
    spark, folder, monkeypatch
):
    def submit_delivery(name, *rows):
        return delivery.accept_delivery(frame(spark, rows), folder, name)

    def crash(*_args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(delivery, "repair_fact", crash)
        submit_delivery("first", make_event(1, 0))
    with pytest.raises(IncompleteTableError, match="first"):
        submit_delivery("second", make_event(2, 100))
    submit_delivery("first", make_event(1, 0))

    files = data_files(folder)
    submit_delivery("first", make_event(1, 0))
    with pytest.raises(QualityFailure, match="range"):
        submit_delivery("bad winner", make_event(1, -5, lat=0.0))
    assert {file.split("/")[0] for file in data_files(folder) ^ files} == {"quarantine"}

    submit_delivery("second", make_event(1, 5, lat=0.0), make_event(2, 100))
    report = json.loads(
        Path(folder, "reports/deliveries/delivery-second.json").read_text()
    )
    rows_written = {
        name: entry["rows"] for name, entry in report["summary"]["written"].items()
    }
    expected = {
        "bronze": 2,
        "silver_events": 1,
        "fact_drive_events": 1,
        "metric_safety": 4,
    }
    assert (
        len(rows_written) == 11
        and {name: count for name, count in rows_written.items() if count} == expected
    )
    assert column(read_star(spark, Warehouse(folder).gold).fact, "miles_segment") == [
        0,
        1,
    ]


def test_erasure_covers_duplicates_logs_and_aggregates_after_crash(
    spark, folder, monkeypatch
):
    layers = Warehouse(folder)
    rows = [
        *(
            make_event(1, 0, "B"),
            make_event(2, 100, "B"),
            make_event(3, 200, "B"),
            make_event(4, 2 * DAY, "C"),
        ),
        *(make_event(1, DAY, "A"), make_event(5, DAY, "A", weather="fog")),
        *(
            make_event(None, DAY, "A"),
            make_event(None, 2 * DAY + 100, "C", weather="snow"),
        ),
    ]
    incremental.apply_delivery(frame(spark, rows), folder, "all", gated=False)
    unaffected_files = {file for file in data_files(layers.bronze) if "03-12" in file}
    vehicles_to_erase = frame(
        spark, [{"vehicle_id": "A"}, {"vehicle_id": "never seen"}], ROSTER
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(replacement, "write_table", _crash_after_clearing)
        erase_vehicles(folder, vehicles_to_erase)
    with pytest.raises(IncompleteTableError):
        read_star(spark, layers.gold)
    erase_vehicles(folder, vehicles_to_erase)
    incremental.apply_delivery(frame(spark, rows), folder, "all", gated=False)

    star = read_star(spark, layers.gold)
    assert column(read_bronze(spark, layers.bronze), "event_id") == [None, 2, 3, 4]
    assert unaffected_files < data_files(layers.bronze)
    assert column(star.fact, "miles_segment", "event_id") == [1, 0, 1, 0]
    vehicles = star.dimensions[VEHICLE]
    assert column(vehicles, "vehicle_key") == [2, 3]
    assert column(vehicles, "valid_from") == [at(100), at(2 * DAY)]
    daily = spark.read.parquet(f"{layers.gold}/{incremental.DAILY_SAFETY_TABLE}")
    assert column(daily, "weather") == ["clear", "clear", "snow"]
    change_log = spark.read.parquet(
        f"{layers.gold}/{incremental.MILEAGE_CHANGES_TABLE}"
    )
    assert column(change_log, "event_id") == [2, 3, 4]

    pq.write_table(vehicles_to_erase.toArrow(), f"{folder}/export.parquet")
    files = data_files(folder)
    with pytest.raises(VerificationError, match="export.parquet"):
        erase_vehicles(folder, vehicles_to_erase)
    assert data_files(folder) == files
