"""End-to-end runs: the gated refresh, the audit, the quality report and persisted run state."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.operators.baseline import recent_runs
from milepost.plans.audit import run_audit
from milepost.plans.checks import profile_run
from milepost.plans.inventory import take_inventory
from milepost.plans.refresh import Refresh
from milepost.queries.inputs import (
    AS_OF,
    DELTA,
    SUSPECT,
    TELEMETRY,
    create_persistent_warehouse,
    seed_run_state,
    silver,
    table,
    temporary_gold,
    temporary_warehouse,
)
from milepost.session import run_concurrently, create_local_df
from milepost.sources.report import QualityFailure, QualityReport, read_report
from milepost.sources.scratch import materialize


def get_run_report(run: Callable[[], QualityReport]) -> QualityReport:
    """Call `run` and return its report. These queries treat a quality failure as a result."""
    try:
        return run()
    except QualityFailure as failure:
        return failure.report


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from bronze to the quality report and return the check results."""
    with temporary_warehouse(spark) as warehouse:
        seed_run_state(spark, data_dir, warehouse)
        return get_run_report(
            Refresh(table(spark, data_dir), warehouse.root, AS_OF).run
        ).to_frame(spark)


def gated_refresh_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with a valid, then an invalid delivery; report which run last wrote each artifact."""
    runs = {1: (TELEMETRY, AS_OF), 2: (SUSPECT, AS_OF + timedelta(hours=1))}
    written_by = {}
    with temporary_warehouse(spark) as warehouse:
        inventory = take_inventory(spark, warehouse)
        for run_number, (name, as_of) in runs.items():
            get_run_report(
                Refresh(table(spark, data_dir, name), warehouse.root, as_of).run
            )
            previous_inventory, inventory = inventory, take_inventory(spark, warehouse)
            written_by |= dict.fromkeys(
                inventory.changed_since(previous_inventory), run_number
            )
        rows = [
            (name, count, written_by.get(name))
            for name, count in inventory.sizes().items()
        ]
    return create_local_df(
        spark, rows, "artifact string, row_count bigint, written_by int"
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invalid delivery's layers without gates and audit them with all thirteen checks."""
    with temporary_gold(spark, data_dir, SUSPECT) as warehouse:
        seed_run_state(spark, data_dir, warehouse)
        return get_run_report(
            partial(run_audit, spark, warehouse.root, AS_OF)
        ).to_frame(spark)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivery without recording the run, and read the JSON report back."""
    with temporary_gold(spark, data_dir) as warehouse:
        seed_run_state(spark, data_dir, warehouse)
        get_run_report(partial(run_audit, spark, warehouse.root, AS_OF, record=False))
        return materialize(read_report(spark, warehouse.report))


def record_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile three runs, record the two valid ones, and return the ten latest recorded runs."""
    runs = {
        TELEMETRY: (AS_OF, True),
        SUSPECT: (AS_OF + timedelta(hours=10), False),
        DELTA: (AS_OF + timedelta(days=1), True),
    }
    state = seed_run_state(spark, data_dir, create_persistent_warehouse(spark))
    profiles = run_concurrently(
        spark,
        {
            name: partial(profile_run, silver(spark, data_dir, name), as_of)
            for name, (as_of, _) in runs.items()
        },
    )
    for name, (_, should_record) in runs.items():
        if should_record:
            profiles[name].record_in(state)
    roster_size = when(col("recency") == 1, state.roster().count()).cast("bigint")
    return recent_runs(state.history()).withColumn("roster_size", roster_size)
