"""Tests that streaming jobs match batch results despite out-of-order rows and a mid-batch crash."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from milepost.cli import main
from milepost.queries import streams
from milepost.queries.inputs import table
from milepost.streaming import alerts, layers, sessions
from milepost.streaming.feed import run_available_now, read_arrivals, replay
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    column,
    make_event,
    frame,
    collect_records,
    sql,
)

EXPECTED_ALERTS_SQL = """
SELECT DISTINCT event_id, scenario, vehicle_id, ts, speed_mph
FROM (
    SELECT *, unnest([
        if(disengagement, 'disengagement', NULL),
        if(hard_brake AND weather IN ('rain', 'snow'), 'hard_brake_bad_weather', NULL),
        if(autopilot_engaged AND speed_mph > 65 AND weather != 'clear',
           'highspeed_poor_weather', NULL)
    ]) AS scenario
    FROM telemetry
)
WHERE event_id IS NOT NULL AND scenario IS NOT NULL
"""

JOBS = {
    "bronze": (layers.live_bronze, layers.read_live_bronze, "FROM ${read_bronze}"),
    "miles": (
        layers.live_vehicle_miles,
        layers.read_vehicle_miles,
        "FROM ${stream_vehicle_miles}",
    ),
    "trend": (
        layers.live_hourly_trend,
        layers.read_hourly_trend,
        "FROM ${stream_hourly_trend}",
    ),
    "trips": (sessions.live_trips, sessions.read_trips, "FROM ${stream_trip_sessions}"),
    "silences": (
        sessions.live_silences,
        sessions.read_silences,
        "FROM ${stream_vehicle_silence}",
    ),
    "takeovers": (
        alerts.live_brake_takeovers,
        alerts.read_brake_takeovers,
        "FROM ${stream_brake_takeovers}",
    ),
    "alerts": (
        alerts.live_scenario_alerts,
        alerts.read_scenario_alerts,
        f"SELECT DISTINCT event_id, scenario FROM ({EXPECTED_ALERTS_SQL})",
    ),
    "quality": (
        lambda stream_df, folder: alerts.live_quality_monitor(
            {"telemetry": stream_df}, folder
        ),
        alerts.read_quality_verdicts,
        "FROM ${stream_quality_monitor} WHERE source = 'telemetry'",
    ),
}


@pytest.fixture(scope="module")
def disturbed_runs(spark, odd_tables, tmp_path_factory):
    """Run each job on three out-of-order batches, deleting the second commit to force a replay."""
    events_df = table(spark, odd_tables)
    batched_df = events_df.withColumn("batch", pmod(F.hash(*events_df.columns), lit(3)))

    def run_with_lost_commit(start_job, root):
        input_dir, folder = f"{root}/inbox", f"{root}/job"

        def job():
            return start_job(read_arrivals(spark, input_dir), folder)

        replay({input_dir: batched_df.filter("batch < 2")}, job)
        for commit_file in Path(folder, "checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        replay({input_dir: batched_df.filter("batch = 2")}, job)
        return folder

    with ThreadPoolExecutor(max_workers=os.cpu_count()) as pool:
        yield {
            name: pool.submit(
                run_with_lost_commit, start_job, tmp_path_factory.mktemp(name)
            )
            for name, (start_job, _, _) in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_with_out_of_order_and_replayed_rows(
    spark, odd_tables, disturbed_runs, name
):
    _, read_output, expected_sql = JOBS[name]
    expected = sql(odd_tables, expected_sql)
    actual_df = read_output(spark, disturbed_runs[name].result())
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_late_rows_are_quarantined_exactly_once(spark, odd_tables, disturbed_runs):
    quarantined_df = spark.read.parquet(f"{disturbed_runs['trend'].result()}/set_aside")
    assert_same_rows(
        quarantined_df,
        sql(odd_tables, "FROM telemetry EXCEPT ALL FROM ${punctual_rows}"),
    )


def test_alerts_are_deduplicated_to_one_matching_source_row(spark, small_tables):
    candidates = {
        tuple(row.values())
        for row in collect_records(sql(small_tables, EXPECTED_ALERTS_SQL))
    }
    actual = collect_records(streams.stream_scenario_alerts(spark, small_tables))
    actual = [tuple(row.values()) for row in actual]
    assert set(actual) <= candidates
    assert sorted(alert[:2] for alert in actual) == sorted(
        {row[:2] for row in candidates}
    )


def _feed_and_run(spark, folder, start_job, rows):
    frame(spark, rows).write.mode("append").parquet(f"{folder}/inbox")
    run_available_now(
        start_job(read_arrivals(spark, f"{folder}/inbox"), f"{folder}/job")
    )


def test_ongoing_telemetry_gap_is_reported_then_closed(spark, folder):
    def ingest_and_read_gaps(*rows):
        _feed_and_run(spark, folder, sessions.live_silences, rows)
        gaps = collect_records(sessions.read_silences(spark, f"{folder}/job"))
        return [tuple(row.values()) for row in gaps]

    assert ingest_and_read_gaps() == []
    assert (
        ingest_and_read_gaps(make_event(1, 0, "quiet"), make_event(2, DAY, "busy"))
        == []
    )
    assert ingest_and_read_gaps(make_event(3, DAY + 1, "busy")) == [
        ("quiet", at(0), None, DAY + 1)
    ]
    assert ingest_and_read_gaps(make_event(4, DAY + 9, "quiet")) == [
        ("quiet", at(0), at(DAY + 9), DAY + 9)
    ]


def test_late_event_merges_two_trips_across_midnight(spark, folder):
    def ingest_and_read_trips(*rows):
        _feed_and_run(spark, folder, sessions.live_trips, rows)
        trips = collect_records(
            sessions.read_trips(spark, f"{folder}/job").orderBy("start_ts")
        )
        return [tuple(row.values())[1:] for row in trips]

    assert len(ingest_and_read_trips(make_event(1, -400), make_event(2, 200))) == 2
    assert ingest_and_read_trips(
        make_event(3, -100), make_event(4, 200, disengagement=True)
    ) == [(at(-400), at(200), 3, 1)]


def test_cli_processes_backlog_one_file_per_trigger(spark, folder):
    for rows in (
        [make_event(1, 5, speed_mph=1.0)],
        [],
        [make_event(1, -5, speed_mph=2.0)],
    ):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/inbox")
    assert (
        main(
            ["stream", f"{folder}/inbox", f"{folder}/job", "silver", "--max-files", "1"]
        )
        == 0
    )
    assert column(layers.read_live_silver(spark, f"{folder}/job"), "speed_mph") == [2.0]
