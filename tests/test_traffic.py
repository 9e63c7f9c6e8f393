"""Tests that jobs avoid unnecessary shuffles and write amplification."""

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from milepost.operators.joins import sparse_lookup_join
from milepost.operators.recovery import impute_from_trips
from milepost.plans import incremental
from milepost.plans.compaction import compact_bronze
from milepost.plans.delivery import accept_delivery
from milepost.plans.warehouse import build_gold, store_silver
from milepost.sources.bronze import append_bronze
from milepost.streaming import layers
from milepost.streaming.feed import run_available_now, read_arrivals
from tests.support import column, data_files, make_event, frame, traffic

EVENT_COUNT = 20_000


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory):
    """Return a directory with one Parquet file holding a synthetic trip, one event per second."""
    path = str(tmp_path_factory.mktemp("traffic") / "inbox")
    ts = timestamp_seconds(unix_seconds("ts") + col("id"))
    events_df = spark.range(EVENT_COUNT).crossJoin(frame(spark, [make_event(0, 100)]))
    events_df = events_df.withColumns(
        {"event_id": col("id"), "ts": ts, "received_at": ts}
    )
    events_df.drop("id").coalesce(1).write.parquet(path)
    return path


def test_initial_load_avoids_intermediate_copies(spark, inbox, folder):
    with traffic(spark) as metrics:
        accept_delivery(spark.read.parquet(inbox), folder, "first")
    assert spark.read.parquet(f"{folder}/gold/fact_drive_events").count() == EVENT_COUNT
    assert (
        metrics.written_rows < 5.5 * EVENT_COUNT
        and metrics.shuffled_rows < 4.5 * EVENT_COUNT
    )


def test_date_partitioned_star_schema_shuffles_only_ids_and_tracks(
    spark, inbox, folder
):
    with traffic(spark) as metrics:
        store_silver(spark.read.parquet(inbox), f"{folder}/silver", by_date=True)
        star = build_gold(spark, f"{folder}/silver", f"{folder}/gold", by_date=True)
    assert star.fact.count() == EVENT_COUNT
    assert metrics.shuffled_rows < 2.5 * EVENT_COUNT


def test_streaming_vehicle_miles_shuffles_only_ids_and_tracks(spark, inbox, folder):
    with traffic(spark) as metrics:
        run_available_now(
            layers.live_vehicle_miles(read_arrivals(spark, inbox), folder)
        )
    assert column(layers.read_vehicle_miles(spark, folder), "event_count") == [
        EVENT_COUNT
    ]
    assert (
        metrics.shuffled_rows < 2.5 * EVENT_COUNT
        and metrics.written_rows < 1.5 * EVENT_COUNT
    )


def test_upsert_does_not_shuffle_unchanged_rows_in_same_file(spark, inbox, folder):
    incremental.merge_delivery(spark.read.parquet(inbox), folder, "first")
    with traffic(spark) as metrics:
        incremental.merge_delivery(
            frame(spark, [make_event(7, 0, weather="fog")]), folder, "resend"
        )
    merged_df = spark.read.parquet(folder)
    assert merged_df.count() == EVENT_COUNT and column(
        merged_df.filter("weather = 'fog'"), "event_id"
    ) == [7]
    assert metrics.shuffled_rows < 0.1 * EVENT_COUNT


def test_large_lookup_join_does_not_shuffle_unmatched_events(spread_spark, inbox):
    lookup_df = spread_spark.range(0, EVENT_COUNT, 100).selectExpr(
        "id AS event_id", "true AS listed"
    )
    joined_df = sparse_lookup_join(
        spread_spark.read.parquet(inbox), lookup_df, ["event_id"], limit_bytes=0
    )
    with traffic(spread_spark) as metrics:
        assert dict(joined_df.groupBy("listed").count().collect()) == {
            True: 200,
            None: EVENT_COUNT - 200,
        }
    assert metrics.shuffled_rows < 0.2 * EVENT_COUNT


def test_streaming_hourly_trend_shuffles_only_ids_and_tracks(spark, inbox, folder):
    with traffic(spark) as metrics:
        run_available_now(layers.live_hourly_trend(read_arrivals(spark, inbox), folder))
    miles = column(layers.read_hourly_trend(spark, folder), "autopilot_miles")
    assert sum(miles) == pytest.approx((EVENT_COUNT - 1) / 100)
    assert (
        metrics.shuffled_rows < 2.5 * EVENT_COUNT
        and metrics.written_rows < 1.5 * EVENT_COUNT
    )


def test_imputation_shuffles_events_once(spread_spark, inbox):
    with traffic(spread_spark) as metrics:
        assert (
            len(impute_from_trips(spread_spark.read.parquet(inbox)).toArrow())
            == EVENT_COUNT
        )
    assert metrics.shuffled_rows < 1.5 * EVENT_COUNT


def test_daily_safety_shuffles_only_ids_and_tracks(spark, inbox, folder):
    with traffic(spark) as metrics:
        store_silver(spark.read.parquet(inbox), f"{folder}/silver", by_date=True)
        daily_df = incremental.build_daily_safety(
            spark, f"{folder}/silver", f"{folder}/gold"
        )
    assert column(daily_df, "event_count") == [EVENT_COUNT]
    assert metrics.shuffled_rows < 2.5 * EVENT_COUNT


def test_append_and_compaction_do_not_shuffle_events(spark, inbox, folder):
    with traffic(spark) as metrics:
        for delivery_name in ("first", "second"):
            append_bronze(spark.read.parquet(inbox), folder, delivery_name)
        compact_bronze(spark, folder)
    assert (
        len(data_files(folder)) == 1
        and spark.read.parquet(folder).count() == 2 * EVENT_COUNT
    )
    assert metrics.shuffled_rows < 0.01 * EVENT_COUNT
