"""The data quality report: one JSON document per run, for users and schedulers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from milepost.errors import MilepostError
from milepost.rules import FAIL, PASS, STATUSES
from milepost.session import create_local_df
from milepost.sources.files import Location


@dataclass(frozen=True)
class CheckResult:
    """The result of a single data quality check."""

    name: str
    tier: int
    status: str
    # The unrounded metric: a violation count, or the value that was scored.
    observed: float | None
    # The metric for display: a rounded number, counts per field, a list of problems, or 'ok'.
    shown: Any
    threshold: str
    detail: str
    baseline: Mapping[str, float | None] | None = None


@dataclass(frozen=True)
class QualityReport:
    """A run's check results in execution order, with its summary if one was computed."""

    run_ts: datetime
    summary: Mapping[str, Any]
    checks: Sequence[CheckResult]

    @property
    def overall_status(self) -> str:
        """The most severe status across all checks."""
        return max(
            (check.status for check in self.checks), key=STATUSES.index, default=PASS
        )

    @property
    def failed(self) -> list[str]:
        """The names of the checks that failed."""
        return [check.name for check in self.checks if check.status == FAIL]

    def to_json(self) -> str:
        """Serialize the report to its published JSON format."""
        run_ts = self.run_ts.isoformat()
        checks = [
            {
                "check": check.name,
                "tier": check.tier,
                "status": check.status,
                "observed": check.shown,
                "baseline": check.baseline,
                "threshold": check.threshold,
                "detail": check.detail,
            }
            for check in self.checks
        ]
        document = {
            "run_ts": run_ts,
            "overall_status": self.overall_status,
            "summary": {"run_ts": run_ts, **self.summary},
            "checks": checks,
        }
        return json.dumps(document, indent=2, allow_nan=False) + "\n"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check, each including the overall status."""
        rows = [
            (
                position,
                check.name,
                check.tier,
                check.status,
                check.observed,
                self.overall_status,
            )
            for position, check in enumerate(self.checks, start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "position int, check_name string, tier int, status string, observed double, "
            "overall_status string",
        )


class QualityFailure(MilepostError):
    """Raised when a run fails at least one check. The report is still published."""

    def __init__(self, report: QualityReport):
        super().__init__(f"failed checks: {', '.join(report.failed)}")
        self.report = report


def publish_report(
    spark: SparkSession, report: QualityReport, path: str
) -> QualityReport:
    """Overwrite the report file, then raise `QualityFailure` for failures, but not for warnings."""
    Location(spark, path).write_text(report.to_json())
    if report.failed:
        raise QualityFailure(report)
    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored report, with its main fields and the raw JSON as `document`."""
    report_schema = (
        "run_ts timestamp, overall_status string, summary struct<row_count bigint>, "
        "checks array<struct<check string, status string>>"
    )
    return (
        spark.read.text(path, wholetext=True)
        .withColumn("report", from_json("value", report_schema))
        .select(
            "report.run_ts",
            "report.overall_status",
            "report.summary.row_count",
            col("report.checks.check").alias("check_names"),
            col("report.checks.status").alias("statuses"),
            col("value").alias("document"),
        )
    )
