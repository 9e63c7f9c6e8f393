"""Streaming alerts: scenario mining, brake-to-takeover matching, and hourly data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.clock import period_index, seconds_between, utc_date, utc_hour
from milepost.functions.predicates import (
    any_of,
    is_speeding_in_poor_weather,
    true_condition_names,
    out_of_range,
    all_not_null,
    is_slippery_hard_brake,
)
from milepost.operators.joins import build_range_filter, union_with_label
from milepost.operators.silver import with_date
from milepost.rules import FAIL, PASS, REQUIRED_FIELDS, SIGNALS, ScenarioRules
from milepost.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record
from milepost.sources.daily_table import DailyTable, distinct_dates
from milepost.sources.scratch import materialize
from milepost.sources.tables import (
    append_once,
    read_appended,
    read_optional,
    write_table,
)
from milepost.streaming.feed import for_each_delivery

ALERTS = record(
    event_id=BIGINT, scenario=STRING, vehicle_id=STRING, ts=TIMESTAMP, speed_mph=DOUBLE
)
ALERT_EVENTS = record(vehicle_id=STRING, ts=TIMESTAMP, kind=STRING)
TAKEOVERS = record(
    vehicle_id=STRING,
    brake_ts=TIMESTAMP,
    disengagement_ts=TIMESTAMP,
    delay_seconds=DOUBLE,
)
QUALITY_RESULTS = record(
    source=STRING,
    arrival_hour=TIMESTAMP,
    row_count=BIGINT,
    null_rows=BIGINT,
    range_rows=BIGINT,
    status=STRING,
)


def live_scenario_alerts(
    arrivals: DataFrame, folder: str, rules: ScenarioRules = ScenarioRules()
) -> DataStreamWriter:
    """Emit one alert per event and scenario rule, in the first batch with a matching record."""
    conditions = {
        "disengagement": col("disengagement"),
        "hard_brake_bad_weather": is_slippery_hard_brake(rules),
        "highspeed_poor_weather": is_speeding_in_poor_weather(rules),
    }
    matches = (
        arrivals.filter(all_not_null("event_id") & any_of(conditions.values()))
        .withColumn("scenario", explode(true_condition_names(conditions)))
        .select(*ALERTS.names)
    )
    keys = ["event_id", "scenario"]

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        min_record = F.min(struct("vehicle_id", "ts", "speed_mph")).alias("copy")
        candidates = materialize(
            batch_df.groupBy(*keys).agg(min_record).select(*keys, "copy.*")
        )
        existing = read_scenario_alerts(batch_df.sparkSession, folder)
        in_range = existing.filter(build_range_filter(candidates, "event_id"))
        append_once(
            candidates.join(in_range, keys, "left_anti"),
            f"{folder}/alerts",
            delivery_id,
        )

    return for_each_delivery(matches, folder, process_batch)


def read_scenario_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts written by `live_scenario_alerts`."""
    return read_appended(spark, f"{folder}/alerts", ALERTS)


def _join_takeovers(
    brakes: DataFrame, disengagements: DataFrame, seconds: int
) -> DataFrame:
    """Range join brakes to the vehicle's disengagements in the same or the next time bin."""
    period = period_index("ts", seconds)
    binned_brakes = brakes.filter(col("kind") == "hard_brake").select(
        "vehicle_id",
        col("ts").alias("brake_ts"),
        explode(array(period, period + 1)).alias("period"),
    )
    binned_disengagements = disengagements.filter(
        col("kind") == "disengagement"
    ).select("vehicle_id", col("ts").alias("disengagement_ts"), period.alias("period"))
    return (
        binned_brakes.join(binned_disengagements, ["vehicle_id", "period"])
        .withColumn("delay_seconds", seconds_between("brake_ts", "disengagement_ts"))
        .filter(col("delay_seconds").between(0, seconds))
        .select(*TAKEOVERS.names)
    )


def live_brake_takeovers(
    arrivals: DataFrame, folder: str, seconds: int = 10
) -> DataStreamWriter:
    """Match each hard brake with the same vehicle's disengagements up to `seconds` later.

    Either event may arrive first. The match is emitted by the batch containing the later arrival.
    """
    flags = {kind: col(kind) for kind in ("hard_brake", "disengagement")}
    flagged = arrivals.filter(
        all_not_null("vehicle_id", "ts") & any_of(flags.values())
    ).select("vehicle_id", "ts", explode(true_condition_names(flags)).alias("kind"))

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        event_table = DailyTable(
            batch_df.sparkSession, f"{folder}/moments", ALERT_EVENTS
        )
        incoming = materialize(batch_df.distinct())
        bounds = (
            timestamp_seconds(unix_seconds("ts") + shift)
            for shift in (-seconds, seconds)
        )
        lookup_dates = incoming.select(
            explode(sequence(*map(utc_date, bounds))).alias("date")
        )
        existing = event_table.read(distinct_dates(lookup_dates)).drop("date")
        new_events = materialize(
            incoming.join(existing, ALERT_EVENTS.names, "left_anti")
        )
        new_brake_matches = _join_takeovers(
            new_events, new_events.unionByName(existing), seconds
        )
        # Write the events last so that a batch retried before then produces the same matches.
        matches = new_brake_matches.unionByName(
            _join_takeovers(existing, new_events, seconds)
        )
        append_once(matches, f"{folder}/takeovers", delivery_id)
        append_once(
            with_date(new_events),
            event_table.folder.path,
            delivery_id,
            partition_by="date",
        )

    return for_each_delivery(flagged, folder, process_batch)


def read_brake_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches written by `live_brake_takeovers`."""
    return read_appended(spark, f"{folder}/takeovers", TAKEOVERS)


def live_quality_monitor(
    sources: Mapping[str, DataFrame], folder: str
) -> DataStreamWriter:
    """Run null and range checks per source and arrival hour.

    The counts live in Spark's state store. At 24 rows per source and day, the session needs very
    few shuffle partitions.
    """
    has_violations = (col("null_rows") > 0) | (col("range_rows") > 0)
    results = (
        union_with_label(sources, "source")
        .groupBy("source", utc_hour("received_at").alias("arrival_hour"))
        .agg(
            count("*").alias("row_count"),
            count_if(~all_not_null(*REQUIRED_FIELDS)).alias("null_rows"),
            count_if(any_of(map(out_of_range, SIGNALS))).alias("range_rows"),
        )
        .withColumn("status", when(has_violations, FAIL).otherwise(PASS))
    )

    def write_results(batch_df: DataFrame, _delivery_id: str) -> None:
        write_table(batch_df, f"{folder}/verdicts")

    return for_each_delivery(results, folder, write_results).outputMode("complete")


def read_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest check results written by `live_quality_monitor`."""
    return read_optional(spark, f"{folder}/verdicts", QUALITY_RESULTS)
