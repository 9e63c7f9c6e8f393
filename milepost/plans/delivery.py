"""Validate a single delivery and load it incrementally into the warehouse."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.errors import IncompleteTableError
from milepost.functions.clock import as_utc
from milepost.operators.star import DIMENSIONS, FACT_TABLE
from milepost.plans.checks import gold_gates, schema_gate, silver_gates
from milepost.plans.incremental import (
    VEHICLE_DAYS_TABLE,
    SilverChangeSet,
    merge_delivery,
    repair_fact,
    restate_daily_safety,
    silver_changes,
)
from milepost.plans.publishing import METRIC_TABLE, build_metric, mine_scenarios
from milepost.plans.warehouse import (
    SILVER_TABLE,
    Warehouse,
    has_lineage,
    is_outdated,
    row_counts,
)
from milepost.rules import FAIL
from milepost.schemas import FACT, SILVER
from milepost.session import run_concurrently
from milepost.sources.bronze import append_bronze
from milepost.sources.files import Location
from milepost.sources.merge_table import MergeTable
from milepost.sources.report import CheckResult, QualityReport, publish_report
from milepost.sources.scratch import temporary_folder
from milepost.sources.tables import delivery_file_name, read_appended, write_table


def _collect_row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(row_counts(dict(tables)).collect())


class _DeliveryPipeline:
    """The steps of `accept_delivery`. Write steps report the number of rows added per table."""

    def __init__(self, feed: DataFrame, warehouse: Warehouse, name: str):
        self.spark: SparkSession = feed.sparkSession
        self.feed = feed
        self.warehouse = warehouse
        self.name = name
        self.silver = MergeTable(self.spark, warehouse.silver, SILVER)
        self.written: dict[str, dict[str, float]] = {}

    def timed(self, step: Callable[..., Mapping[str, int]], *args) -> None:
        """Run a step and record the row count and total step duration for each table it wrote."""
        start_time = time.monotonic()
        for table, row_count in step(*args).items():
            self.written[table] = {
                "rows": row_count,
                "seconds": round(time.monotonic() - start_time, 3),
            }

    def gate(self) -> list[CheckResult]:
        """Validate the schema and the rows to be upserted. Existing rows have already passed."""
        if (schema_check := schema_gate(self.feed.schema)).status == FAIL:
            return [schema_check]
        with temporary_folder(self.spark) as scratch:
            return silver_gates(
                silver_changes(self.silver, self.feed, scratch).filter("added")
            )

    def land(self) -> dict[str, int]:
        append_bronze(self.feed, self.warehouse.bronze, self.name)
        return {"bronze": self.feed.count()}

    def merge(self) -> None:
        start_time = time.monotonic()

        def record_silver_stats(revision: SilverChangeSet) -> None:
            seconds = round(time.monotonic() - start_time, 3)
            row_count = revision.changes.filter("added").count()
            self.written[SILVER_TABLE] = {"rows": row_count, "seconds": seconds}

        downstream_steps = [record_silver_stats, partial(self.timed, self.extend_star)]
        if has_lineage(self.spark, f"{self.warehouse.gold}/{VEHICLE_DAYS_TABLE}"):
            downstream_steps.append(
                partial(restate_daily_safety, gold=self.warehouse.gold)
            )
        merge_delivery(self.feed, self.warehouse.silver, self.name, downstream_steps)

    def extend_star(self, revision: SilverChangeSet) -> dict[str, int]:
        spark, gold = self.spark, self.warehouse.gold

        def count_dimension_rows() -> dict[str, int]:
            return _collect_row_counts(
                {
                    d.name: read_appended(spark, f"{gold}/{d.name}", d.schema)
                    for d in DIMENSIONS
                }
            )

        counts_before = count_dimension_rows()
        repair_fact(revision, gold)
        rows_added = {
            name: count - counts_before[name]
            for name, count in count_dimension_rows().items()
        }
        fact = MergeTable(spark, f"{gold}/{FACT_TABLE}", FACT)
        return {**rows_added, FACT_TABLE: fact.rows_added_by(revision.delivery)}

    def publish(self) -> None:
        spark, gold = self.spark, self.warehouse.gold
        steps = {
            "metric": lambda: _collect_row_counts(
                {METRIC_TABLE: build_metric(spark, gold)}
            ),
            "lists": lambda: _collect_row_counts(
                mine_scenarios(spark, gold, self.warehouse.scenarios)
            ),
        }
        run_concurrently(
            spark, {name: partial(self.timed, step) for name, step in steps.items()}
        )

    def report(self, checks: list[CheckResult], accepted: bool) -> QualityReport:
        summary = {"delivery": self.name, "accepted": accepted, "written": self.written}
        return QualityReport(as_utc(None), summary, checks)


def accept_delivery(feed: DataFrame, root: str, name: str) -> QualityReport:
    """Merge a named delivery into all layers, the metric and the scenario lists, or reject it.

    A delivery that has the wrong schema, or would make silver fail a hard gate, changes no table:
    it is quarantined in full and `QualityFailure` is raised. In both cases, a report with row
    counts and durations per table is written to `reports/deliveries`.

    Resubmitting an accepted delivery name is a no-op that returns a report without checks. An
    interrupted delivery must be retried before any other is submitted.
    """
    spark = feed.sparkSession
    warehouse = Warehouse(root)
    file_name = delivery_file_name(name)
    pipeline = _DeliveryPipeline(feed, warehouse, name)
    report_path = f"{root}/reports/deliveries/{file_name}.json"
    marker_dir = Location(spark, root) / "_accepted"
    if (marker_dir / file_name).exists():
        return pipeline.report([], accepted=True)

    checks = []
    # Skip validation when resuming a delivery that already passed: it may be partially written.
    if (last_started := (marker_dir / "latest").read_text()) != file_name:
        if last_started and not (marker_dir / last_started).exists():
            raise IncompleteTableError(
                f"{last_started} was interrupted; offer it again first"
            )
        if is_outdated(spark, warehouse.gold, warehouse.silver):
            raise IncompleteTableError(
                f"{warehouse.gold} is older than silver; build it first"
            )
        checks = pipeline.gate()
        if (rejection_report := pipeline.report(checks, accepted=False)).failed:
            write_table(feed, f"{warehouse.quarantine}/deliveries/{file_name}")
            return publish_report(spark, rejection_report, report_path)
        (marker_dir / "latest").write_text(file_name)

    pipeline.timed(pipeline.land)
    pipeline.merge()
    checks += gold_gates(spark, warehouse.gold)
    if checks[-1].status != FAIL:
        pipeline.publish()
    report = publish_report(spark, pipeline.report(checks, accepted=True), report_path)
    (marker_dir / file_name).write_text("")
    return report
