"""Full refresh pipeline: builds each layer in order, with quality gates that block bad data."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from milepost.functions.clock import as_utc
from milepost.plans.checks import RunProfile, anomaly_checks, gold_gates, inspect_silver
from milepost.plans.publishing import build_metric, mine_scenarios
from milepost.plans.warehouse import Warehouse, build_gold, read_silver, store_silver
from milepost.rules import FAIL, SIGNALS, AnomalyRules, ScenarioRules, Signal
from milepost.schemas import BRONZE
from milepost.session import run_concurrently
from milepost.sources.bronze import read_bronze, write_bronze
from milepost.sources.files import Location
from milepost.sources.report import CheckResult, QualityReport, publish_report
from milepost.sources.run_state import RunState
from milepost.sources.tables import read_table

MAX_ATTEMPTS = 2

log = logging.getLogger(__name__)

# Write stages return None; validation stages return their check results.
Stage = Callable[[], list[CheckResult] | None]


class Refresh:
    """A full refresh of one batch, identified by its as-of timestamp.

    Each stage overwrites its own output, so an interrupted run is safe to rerun. With `resume`,
    write stages completed by a previous attempt with the same as-of timestamp are skipped. Only
    resume if the input batch has not changed.
    """

    def __init__(
        self,
        feed: DataFrame,
        root: str,
        as_of: datetime | None = None,
        *,
        record: bool = True,
        resume: bool = False,
        by_date: bool = False,
        signals: Sequence[Signal] = SIGNALS,
        scenario_rules: ScenarioRules = ScenarioRules(),
        anomaly_rules: AnomalyRules = AnomalyRules(),
    ):
        self.spark = feed.sparkSession
        self.feed = feed
        self.warehouse = Warehouse(root)
        self.state = RunState(self.spark, self.warehouse.state)
        self.as_of = as_utc(as_of)
        self.record = record
        self.resume = resume
        self.by_date = by_date
        self.signals = signals
        self.scenario_rules = scenario_rules
        self.anomaly_rules = anomaly_rules
        self.profile: RunProfile | None = None

    def run(self) -> QualityReport:
        """Run the stages and publish the report. Raises `QualityFailure` if any check failed.

        If a quality gate fails or a stage exhausts its retries, the run stops and downstream layers
        are left unchanged. A run with anomalies is still published and recorded.
        """
        # The progress file holds the run's as-of timestamp, then its completed write stages.
        progress_file = Location(self.spark, self.warehouse.root) / "_PROGRESS"
        progress_entries = (progress_file.read_text() or "").split()
        if not self.resume or self.as_of.isoformat() not in progress_entries:
            progress_entries = [self.as_of.isoformat()]
            progress_file.write_text("\n".join(progress_entries))

        checks: list[CheckResult] = []
        for stage in self._stages():
            if stage.__name__ in progress_entries:
                continue
            results = self._attempt(stage)
            if results is None:
                progress_entries.append(stage.__name__)
                progress_file.write_text("\n".join(progress_entries))
                continue
            checks += results
            if any(check.status == FAIL and check.tier == 1 for check in results):
                break

        report = QualityReport(
            self.as_of, self.profile.figures if self.profile else {}, checks
        )
        return publish_report(self.spark, report, self.warehouse.report)

    def _stages(self) -> list[Stage]:
        return [
            self.write_bronze,
            self.write_silver,
            self.gate_silver,
            self.write_gold,
            self.gate_gold,
            self.write_analytics,
            self.score_anomalies,
            *([self.write_state] if self.record else []),
        ]

    @staticmethod
    def _attempt(stage: Stage) -> list[CheckResult] | None:
        """Run a stage with retries, returning a failed tier 1 check if every attempt raises."""
        for attempt in range(1, MAX_ATTEMPTS + 1):
            start_time = time.monotonic()
            try:
                results = stage()
            except Exception as error:
                log.exception(
                    "%s: attempt %d of %d failed", stage.__name__, attempt, MAX_ATTEMPTS
                )
                reason = f"{type(error).__name__}: {error}".splitlines()[0]
            else:
                log.info(
                    "%s took %.1f s", stage.__name__, time.monotonic() - start_time
                )
                return results
        return [
            CheckResult(
                stage.__name__, 1, FAIL, None, None, "the stage completes", reason
            )
        ]

    def write_bronze(self) -> None:
        """Write the input batch to the bronze layer."""
        write_bronze(self.feed, self.warehouse.bronze)

    def write_silver(self) -> None:
        """Deduplicate bronze events and write them to the silver layer."""
        bronze_df = read_bronze(self.spark, self.warehouse.bronze, BRONZE)
        store_silver(bronze_df, self.warehouse.silver, self.by_date)

    def gate_silver(self) -> list[CheckResult]:
        """Validate and profile silver, so the report has a summary even if the run stops early."""
        silver_df = read_table(self.spark, self.warehouse.silver)
        checks, self.profile = inspect_silver(silver_df, self.as_of, self.signals)
        return checks

    def write_gold(self) -> None:
        """Build the star schema."""
        build_gold(self.spark, self.warehouse.silver, self.warehouse.gold, self.by_date)

    def gate_gold(self) -> list[CheckResult]:
        """Validate the star schema before building downstream tables."""
        silver_df = read_silver(self.spark, self.warehouse.silver)
        return gold_gates(self.spark, self.warehouse.gold, silver_df)

    def write_analytics(self) -> None:
        """Publish the safety metric and the scenario lists."""
        spark = self.spark
        gold = self.warehouse.gold
        output = self.warehouse.scenarios
        run_concurrently(
            spark,
            {
                "metric": lambda: build_metric(spark, gold),
                "scenarios": lambda: mine_scenarios(
                    spark, gold, output, rules=self.scenario_rules
                ),
            },
        )

    def score_anomalies(self) -> list[CheckResult]:
        """Check this run for anomalies against the baseline of previous runs."""
        return anomaly_checks(self.profile, self.state, self.anomaly_rules)

    def write_state(self) -> None:
        """Add this run to the baseline."""
        self.profile.record_in(self.state)
