"""Queries for ingesting, parsing and cleaning input batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from milepost.operators import audits, parsing, repair
from milepost.operators.joins import union_with_label
from milepost.operators.silver import bronze_rows
from milepost.plans import intake
from milepost.queries.inputs import DELTA, SUSPECT, silver, table, temporary_warehouse
from milepost.sources.bronze import append_bronze, read_bronze, write_bronze
from milepost.sources.scratch import materialize


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the initial batch into bronze and profile the table per date and overall."""
    with temporary_warehouse(spark) as warehouse:
        write_bronze(table(spark, data_dir), warehouse.bronze)
        return materialize(audits.ingest_profile(read_bronze(spark, warehouse.bronze)))


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delta batch to bronze twice to show idempotency; count rows per date and step."""
    delta_df = table(spark, data_dir, DELTA)
    with temporary_warehouse(spark) as warehouse:
        # The file listing is fixed at read time, so this DataFrame excludes the later appends.
        initial_df = write_bronze(table(spark, data_dir), warehouse.bronze)
        append_bronze(delta_df, warehouse.bronze, DELTA)
        append_bronze(delta_df, warehouse.bronze, DELTA)
        steps = {
            "rows_before": initial_df,
            "rows_added": bronze_rows(delta_df),
            "rows_after": read_bronze(spark, warehouse.bronze),
        }
        count_exprs = [count_if(col("step") == step).alias(step) for step in steps]
        return materialize(
            union_with_label(steps, "step").groupBy("date").agg(*count_exprs)
        )


def cast_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loosely typed export to the event schema, listing each row's failed casts."""
    return parsing.cast_events(table(spark, data_dir, "telemetry_text"))


def json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the gateway's JSON log lines to bronze or quarantine and return each line's outcome."""
    lines = table(spark, data_dir, "telemetry_lines")
    with temporary_warehouse(spark) as warehouse:
        return intake.ingest_json_lines(
            lines, warehouse.bronze, f"{warehouse.quarantine}/lines"
        )


def hard_brake_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's hard-brake flag, deriving it from acceleration when missing."""
    flagged = repair.hard_brake_flag(silver(spark, data_dir))
    return flagged.select("event_id", "accel", "hard_brake", "derived")


def clamp_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the faulty batch's signals so that it passes the range check."""
    return repair.clamp_signals(parsing.typed_events(table(spark, data_dir, SUSPECT)))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the faulty batch into silver and quarantine and return per-event validation results."""
    feed = table(spark, data_dir, SUSPECT)
    with temporary_warehouse(spark) as warehouse:
        events = intake.quarantine_events(
            feed, warehouse.silver, f"{warehouse.quarantine}/events"
        )
    return events.select("event_id", "accepted", "reasons")
