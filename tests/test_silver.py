import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from milepost.errors import LayoutError
from milepost.operators.gates import check_ranges, tier1_checks
from milepost.operators.repair import clamp_signals
from milepost.operators.silver import silver_events
from milepost.plans.intake import quarantine_events
from milepost.queries.inputs import table
from milepost.schemas import SILVER
from tests.support import INF, NAN, assert_same_rows, at, column, make_event, frame


def test_deduplication_keeps_earliest_record_and_breaks_ties_on_other_fields(spark):
    duplicates = [
        make_event(1, 10, speed_mph=1.0),
        make_event(1, 5, speed_mph=2.0),
        make_event(1, None, speed_mph=0.0),
        make_event(2, 5, speed_mph=None),
        make_event(2, 5, speed_mph=NAN),
        make_event(2, 5, speed_mph=3.0),
        make_event(None, 9, speed_mph=5.0),
        make_event(None, 8, speed_mph=4.0),
    ]
    assert column(silver_events(frame(spark, duplicates)), "speed_mph") == [
        2.0,
        3.0,
        4.0,
    ]


def test_location_buckets_round_half_away_from_zero(spark):
    expected = {
        0.0025: 0.003,
        -0.0025: -0.003,
        0.00149: 0.001,
        -0.0004: 0.0,
        INF: INF,
        None: None,
    }
    events = frame(spark, [make_event(n, 0, lat=lat) for n, lat in enumerate(expected)])
    buckets = column(silver_events(events), "lat_bucket", "event_id")
    assert list(map(repr, buckets)) == list(map(repr, expected.values()))


def test_silver_is_order_independent_and_idempotent(spark, odd_tables):
    feed = table(spark, odd_tables)
    reprocessed = silver_events(silver_events(feed.repartition(5, "speed_mph")))
    assert_same_rows(reprocessed, silver_events(feed))


def test_types_are_cast_and_naive_timestamps_are_treated_as_utc(spread_spark):
    feed = frame(spread_spark, [make_event(1, 0)]).withColumns(
        {
            "event_id": lit(1),
            "ts": expr("TIMESTAMP_NTZ '2025-03-10 00:00:01.5'"),
            "speed_mph": lit(" 12.5 "),
            "hard_brake": lit(1),
        }
    )
    silver = silver_events(feed)
    assert silver.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER
    ]
    assert column(silver, "ts") == [at(1.5)]
    assert silver.select("speed_mph", "hard_brake").first() == (12.5, True)


def test_invalid_cast_fails_the_job(spark):
    feed = frame(spark, [make_event(1, 0)]).withColumn("accel", lit("n/a"))
    with pytest.raises(PySparkException, match="cannot convert the value of accel"):
        silver_events(feed).select("event_id").collect()


def test_missing_column_is_named_in_error(spark):
    with pytest.raises(LayoutError, match="weather"):
        silver_events(frame(spark, []).drop("weather"))


def test_clamping_passes_range_gate_and_is_idempotent(spark, odd_tables):
    clamped = clamp_signals(table(spark, odd_tables))
    assert set(column(check_ranges(clamped), "status")) == {"pass"}
    assert_same_rows(clamp_signals(clamped), clamped.withColumn("clipped", lit(False)))


def test_quarantine_produces_valid_silver_without_data_loss(spark, odd_tables, folder):
    feed = table(spark, odd_tables)
    quarantine_events(feed, f"{folder}/silver", f"{folder}/rejected")
    silver, rejected = (
        spark.read.parquet(f"{folder}/{name}") for name in ("silver", "rejected")
    )
    assert set(column(tier1_checks(silver), "status")) == {"pass"}
    assert all(column(rejected, "reasons"))
    assert_same_rows(silver.unionByName(rejected.drop("reasons")), silver_events(feed))
