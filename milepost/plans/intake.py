"""Ingest untrusted deliveries, loading valid records and quarantining the rest for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from milepost.operators.parsing import ACCEPTED, parse_json_events
from milepost.operators.recovery import impute_from_trips
from milepost.operators.repair import with_rejection_reasons
from milepost.operators.silver import silver_events
from milepost.plans.warehouse import read_silver
from milepost.schemas import EVENT_FIELDS, SILVER
from milepost.session import run_concurrently
from milepost.sources.bronze import write_bronze
from milepost.sources.scratch import materialize_parquet
from milepost.sources.tables import write_table


def ingest_json_lines(lines: DataFrame, bronze: str, quarantine: str) -> DataFrame:
    """Overwrite bronze with the accepted events and the quarantine table with the rejected lines.

    `lines` must have `line_id` and `payload`. Returns each line's ID, outcome and event fields.
    """
    is_accepted = col("outcome") == ACCEPTED
    parsed = materialize_parquet(
        parse_json_events(lines.select("line_id", "payload")).withColumn(
            "payload", when(~is_accepted, col("payload"))
        )
    )
    rejected = parsed.filter(~is_accepted).select("line_id", "payload", "outcome")
    run_concurrently(
        lines.sparkSession,
        {
            "bronze": lambda: write_bronze(parsed.filter(is_accepted), bronze),
            "quarantine": lambda: write_table(rejected, quarantine),
        },
    )
    return parsed.select("line_id", "outcome", *EVENT_FIELDS)


def quarantine_events(feed: DataFrame, silver: str, quarantine: str) -> DataFrame:
    """Overwrite silver with events that pass the hard gates, and the quarantine with the rest.

    Validation runs after deduplication, so a rejected event is never replaced by a later duplicate.
    Returns every event with its rejection `reasons` and an `accepted` flag.
    """
    validated = materialize_parquet(with_rejection_reasons(silver_events(feed)))
    is_accepted = size("reasons") == 0
    run_concurrently(
        feed.sparkSession,
        {
            "silver": lambda: write_table(
                validated.filter(is_accepted).select(*SILVER.names), silver
            ),
            "quarantine": lambda: write_table(
                validated.filter(~is_accepted), quarantine
            ),
        },
    )
    return validated.withColumn("accepted", is_accepted)


def recover_events(spark: SparkSession, silver: str, output: str) -> DataFrame:
    """Impute missing values in silver events and overwrite `output`. Silver is not modified."""
    return write_table(impute_from_trips(read_silver(spark, silver)), output)
