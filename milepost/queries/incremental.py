"""Queries that merge the delta batch into layers built from the initial batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, lit

from milepost.operators.joins import union_with_label
from milepost.plans import incremental
from milepost.plans.registry import merge_vehicle_updates
from milepost.plans.warehouse import build_dimensions, read_silver, store_silver
from milepost.queries.inputs import (
    DELTA,
    FIRST_REGISTRY_LOAD,
    create_persistent_warehouse,
    silver,
    table,
    temporary_gold,
    temporary_warehouse,
)
from milepost.sources.scratch import materialize, create_scratch_folder
from milepost.sources.tables import read_table


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after the merge, marking each event 'inserted', 'updated' or 'unchanged'."""
    warehouse = create_persistent_warehouse(spark)
    log_path = f"{warehouse.root}/event_changes"
    store_silver(table(spark, data_dir), warehouse.silver, by_date=True)
    log_hook = partial(incremental.log_event_changes, path=log_path)
    incremental.merge_delivery(
        table(spark, data_dir, DELTA), warehouse.silver, DELTA, [log_hook]
    )

    merged = read_silver(spark, warehouse.silver)
    changes = read_table(spark, log_path).withColumnRenamed("event_id", "changed_id")
    return merged.join(changes, equal_null("event_id", "changed_id"), "left").select(
        *merged.columns, coalesce("change", lit("unchanged")).alias("change")
    )


def fact_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late data to the fact table and return the inserts, deletes and mileage updates."""
    with temporary_gold(spark, data_dir, by_date=True) as warehouse:
        repair = partial(incremental.repair_fact, gold=warehouse.gold)
        incremental.merge_delivery(
            table(spark, data_dir, DELTA), warehouse.silver, DELTA, [repair]
        )
        changes = read_table(
            spark, f"{warehouse.gold}/{incremental.MILEAGE_CHANGES_TABLE}"
        )
        return materialize(changes.drop("delivery"))


def dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member of the four merged dimensions with its surrogate key and `is_new` flag."""
    with temporary_warehouse(spark) as warehouse:
        initial_events = store_silver(table(spark, data_dir), warehouse.silver)
        initial_dimensions = build_dimensions(initial_events, warehouse.gold)
        # Surrogate keys are contiguous from 1, so a dimension's row count equals its maximum key.
        max_keys = {dim: df.count() for dim, df in initial_dimensions.items()}
        delta_events = materialize(silver(spark, data_dir, DELTA))
        members = {
            dim.name: df.select(
                col(dim.key).alias("surrogate_key"),
                (col(dim.key) > max_keys[dim]).alias("is_new"),
                *dim.natural_key,
            )
            for dim, df in incremental.extend_dimensions(
                delta_events, warehouse.gold
            ).items()
        }
        return materialize(union_with_label(members, "dimension"))


def daily_safety_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily safety table after the upsert, with each group's previous event count."""
    with temporary_warehouse(spark) as warehouse:
        store_silver(table(spark, data_dir), warehouse.silver, by_date=True)
        initial_df = incremental.build_daily_safety(
            spark, warehouse.silver, warehouse.gold
        )
        previous_counts = materialize(
            initial_df.select(
                "day", "weather", col("event_count").alias("previous_event_count")
            )
        )
        hooks = [partial(incremental.restate_daily_safety, gold=warehouse.gold)]
        incremental.merge_delivery(
            table(spark, data_dir, DELTA), warehouse.silver, DELTA, hooks
        )
        path = f"{warehouse.gold}/{incremental.DAILY_SAFETY_TABLE}"
        updated_df = read_table(spark, path, initial_df.schema)
        return materialize(updated_df.join(previous_counts, ["day", "weather"], "left"))


def dim_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 vehicle history after merging two batches of registry updates."""
    updates = table(spark, data_dir, "vehicle_updates")
    folder = create_scratch_folder(spark).path
    in_first_batch = col("received_at") < FIRST_REGISTRY_LOAD
    merge_vehicle_updates(updates.filter(in_first_batch), folder, "first")
    return merge_vehicle_updates(updates.filter(~in_first_batch), folder, "second")
