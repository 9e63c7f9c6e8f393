"""Audit the stored layers without modifying them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from milepost.functions.clock import as_utc
from milepost.plans.checks import anomaly_checks, gold_gates, inspect_silver
from milepost.plans.warehouse import Warehouse
from milepost.rules import SIGNALS, AnomalyRules, Signal
from milepost.session import run_concurrently
from milepost.sources.report import QualityReport, publish_report
from milepost.sources.run_state import RunState
from milepost.sources.tables import read_table


def run_audit(
    spark: SparkSession,
    root: str,
    as_of: datetime | None = None,
    record: bool = True,
    signals: Sequence[Signal] = SIGNALS,
    rules: AnomalyRules = AnomalyRules(),
) -> QualityReport:
    """Run all thirteen checks, even if some fail, and publish the report.

    With `record`, the run is added to the baseline regardless of its status. Raises
    `QualityFailure` if any check failed.
    """
    warehouse, as_of = Warehouse(root), as_utc(as_of)
    state = RunState(spark, warehouse.state)
    silver = read_table(spark, warehouse.silver)
    results = run_concurrently(
        spark,
        {
            "silver": lambda: inspect_silver(silver, as_of, signals),
            "gold": lambda: gold_gates(spark, warehouse.gold),
        },
    )
    silver_checks, profile = results["silver"]
    checks = [*silver_checks, *results["gold"], *anomaly_checks(profile, state, rules)]
    if record:
        profile.record_in(state)
    return publish_report(
        spark, QualityReport(as_of, profile.figures, checks), warehouse.report
    )
