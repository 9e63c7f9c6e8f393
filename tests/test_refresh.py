"""End-to-end tests of the CLI and library: quality gates, retries, restarts and reports."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from milepost.cli import main
from milepost.errors import IncompleteTableError
from milepost.operators.silver import silver_events
from milepost.plans import refresh, warehouse
from milepost.plans.audit import run_audit
from milepost.plans.inventory import take_inventory
from milepost.plans.monitoring import replay_days
from milepost.plans.refresh import Refresh
from milepost.plans.warehouse import Warehouse, read_star
from milepost.queries.runs import quality_report
from milepost.schemas import RUN_HISTORY
from milepost.sources.report import QualityFailure
from milepost.sources.run_state import RunState
from milepost.sources.tables import write_table
from tests.support import (
    DAY,
    SimulatedCrash,
    at,
    column,
    data_files,
    make_event,
    frame,
    collect_records,
    sql,
)

FLEET = [make_event(n, n, f"VH_{n % 20:05}", disengagement=n == 30) for n in range(60)]


def _read_report(root):
    return json.loads(Path(Warehouse(root).report).read_text())


def _read_checks(root):
    return {check["check"]: check for check in _read_report(root)["checks"]}


def _make_failing_stub(error):
    def fail(*_args):
        raise error

    return fail


def test_injected_fault_halts_run_and_preserves_last_good_tables(spark, folder, capsys):
    root = f"{folder}/warehouse"
    feed = f"{folder}/feed"
    write_table(frame(spark, [*FLEET, make_event(99, 99, weather=None)]), feed)
    assert main(["refresh", feed, root, "--as-of", "2025-03-10T02:00"]) == 0
    assert (
        _read_report(root)["overall_status"]
        == _read_checks(root)["row_counts"]["status"]
        == "warn"
    )
    inventory_before = take_inventory(spark, Warehouse(root))

    fault_args = ["--as-of", "2025-03-10T03:00Z", "--fault", "null_field"]
    assert main(["refresh", feed, root, *fault_args]) == 1
    assert "failed checks: null" in capsys.readouterr().err
    assert list(_read_checks(root)) == ["schema", "null", "range", "uniqueness"]
    assert _read_report(root)["summary"]["null_rate_speed_mph"] > 0
    changed = take_inventory(spark, Warehouse(root)).changed_since(inventory_before)
    assert changed == ["bronze", "silver_events", "report"]

    assert (
        main(["dashboard", f"{root}/gold", f"{root}/scenarios", f"{folder}/charts"])
        == 0
    )
    assert (
        main(["dashboard", f"{folder}/absent", f"{root}/scenarios", f"{folder}/charts"])
        == 2
    )


def test_resumed_run_matches_uninterrupted_run(spark, folder, monkeypatch):
    Refresh(frame(spark, FLEET), folder, at(3600)).run()
    # Three of the twenty vehicles stop reporting, which fails the run but does not halt it.
    feed = frame(spark, [row for row in FLEET if row["vehicle_id"] > "VH_00002"])
    layers = Warehouse(folder)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            warehouse, "fact_drive_events", _make_failing_stub(SimulatedCrash)
        )
        Refresh(feed, folder, at(7200), resume=True).run()
    with pytest.raises(IncompleteTableError):
        read_star(spark, layers.gold)
    bronze_files = data_files(layers.bronze)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RunState, "append_history", _make_failing_stub(SimulatedCrash))
        Refresh(feed, folder, at(7200), resume=True).run()
    assert data_files(layers.bronze) == bronze_files
    assert RunState(spark, layers.state).history().count() == 1

    outcomes = []
    for resume in (True, False):
        with pytest.raises(QualityFailure, match="vehicle_dropout"):
            Refresh(feed, folder, at(7200), resume=resume).run()
        outcomes.append((take_inventory(spark, layers).sizes(), _read_report(folder)))
    assert outcomes[0] == outcomes[1]
    sizes = outcomes[0][0]
    assert (
        sizes["fact_drive_events"],
        sizes["run_history"],
        sizes["run_vehicles"],
    ) == (51, 2, 17)
    assert _read_checks(folder)["vehicle_dropout"]["observed"] == 3


@pytest.mark.parametrize("errors", [1, 2])
def test_stage_is_retried_once_and_final_failure_is_reported(
    spark, folder, monkeypatch, errors
):
    attempts = [
        *[_make_failing_stub(OSError("disk full"))] * errors,
        refresh.store_silver,
    ]
    monkeypatch.setattr(refresh, "store_silver", lambda *args: attempts.pop(0)(*args))
    with pytest.raises(QualityFailure) as exc_info:
        Refresh(frame(spark, [make_event(1, 0, speed_mph=500.0)]), folder, at(0)).run()
    assert exc_info.value.report.failed == (
        ["range"] if errors == 1 else ["write_silver"]
    )
    assert _read_report(folder)["overall_status"] == "fail"


def test_audit_reports_empty_silver_and_missing_gold(spark, folder):
    write_table(frame(spark, []), Warehouse(folder).silver)
    assert main(["audit", folder, "--no-record"]) == 1
    checks = _read_checks(folder)
    assert len(checks) == 13
    failed = [name for name, check in checks.items() if check["status"] == "fail"]
    assert failed == ["referential_integrity", "freshness"]
    assert not Path(Warehouse(folder).state).exists()


def test_audit_reports_schema_mismatch_and_records_run(spark, folder):
    invalid_df = (
        frame(spark, FLEET)
        .drop("speed_mph")
        .withColumn("lat", col("lat").cast("string"))
    )
    write_table(invalid_df, Warehouse(folder).silver)
    silver_files = data_files(Warehouse(folder).silver)
    with pytest.raises(QualityFailure):
        run_audit(spark, folder, at(3600))
    problems = _read_checks(folder)["schema"]["observed"]
    assert problems == ["speed_mph missing", "lat is string not double"]
    assert RunState(spark, Warehouse(folder).state).roster().count() == 20
    assert data_files(Warehouse(folder).silver) == silver_files


def test_replayed_days_become_the_baseline(spark, folder):
    events = [
        make_event(1, 0, "a"),
        make_event(2, 10, "b"),
        make_event(3, 2 * DAY, "b"),
        make_event(4, None, "c"),
    ]
    state = RunState(spark, folder)
    checks = replay_days(silver_events(frame(spark, events)), state)
    assert column(state.history(), "run_ts") == [at(DAY), at(3 * DAY)]
    assert column(state.roster(), "vehicle_id") == ["b"]
    dropout = checks.filter("check_name = 'vehicle_dropout'")
    assert column(dropout, "status", "run_date") == ["pass", "fail"]


def test_cli_runs_individual_stages(spark, folder, capsys):
    feed, bronze, silver, gold = (
        f"{folder}/{name}" for name in ("feed", "b", "s", "g")
    )
    write_table(frame(spark, FLEET * 2), feed)
    assert main(["silver", bronze, silver]) == 2
    assert "bronze has no files" in capsys.readouterr().err
    for command in (
        ["ingest", feed, bronze],
        ["silver", bronze, silver],
        ["gold", silver, gold],
    ):
        assert main(command) == 0
    assert "60 events" in capsys.readouterr().out
    assert read_star(spark, gold).fact.count() == 60


def test_report_includes_full_details_for_every_check(spark, small_tables):
    (row,) = collect_records(quality_report(spark, small_tables))
    document = json.loads(row["document"])
    expected = collect_records(
        sql(small_tables, "FROM ${audit_checks} ORDER BY position")
    )
    (summary,) = collect_records(sql(small_tables, "FROM ${current_run}"))

    assert row["check_names"] == [check["check_name"] for check in expected]
    assert row["statuses"] == [check["status"] for check in expected]
    assert (
        row["overall_status"]
        == document["overall_status"]
        == expected[0]["overall_status"]
    )
    assert (row["run_ts"], row["row_count"]) == (
        summary["run_ts"],
        summary["row_count"],
    )
    assert list(document["summary"]) == RUN_HISTORY.names

    checks = {check.pop("check"): check for check in document["checks"]}
    keys = {"tier", "status", "observed", "baseline", "threshold", "detail"}
    assert all(check.keys() == keys for check in checks.values())
    observed = {name: check["observed"] for name, check in checks.items()}
    assert (
        observed["schema"]
        == observed["range"]
        == observed["referential_integrity"]
        == "ok"
    )
    assert observed["null"] == {"event_id": 0, "vehicle_id": 0, "ts": 0, "speed_mph": 0}
    assert observed["uniqueness"] == 0
    assert observed["freshness"] == round(summary["max_ts_lag_seconds"], 1)
    assert observed["drift_disengagement_rate"] == round(
        summary["disengagement_rate"], 6
    )
    assert checks["volume_drop"]["baseline"].keys() == {"mean", "std"}
    assert checks["drift_null_rate_ts"]["baseline"].keys() == {"mean", "q1", "q3"}
    assert checks["freshness"]["baseline"] is None
