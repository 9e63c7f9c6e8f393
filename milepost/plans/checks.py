"""Run data quality checks on the stored layers and format the results.

The operators compute the counts and statuses. Only their few result rows are collected here.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from milepost.errors import MilepostError
from milepost.functions.clock import SECONDS_PER_HOUR, as_utc, timestamp_literal
from milepost.operators import anomalies, gates
from milepost.operators.baseline import (
    METRICS,
    summarize_vehicle_counts,
    count_by_vehicle,
)
from milepost.plans.warehouse import read_star
from milepost.rules import (
    FAIL,
    PASS,
    REQUIRED_FIELDS,
    SIGNALS,
    WARN,
    AnomalyRules,
    Signal,
)
from milepost.schemas import EVENT, RUN_HISTORY, STRING
from milepost.session import run_concurrently, create_local_df
from milepost.sources.report import CheckResult
from milepost.sources.run_state import RunState
from milepost.sources.scratch import materialize


class _GateDescription(NamedTuple):
    demand: str
    offence: str
    verdict: str = FAIL


# Quality gates, in report order.
_GATE_DESCRIPTIONS = {
    gates.SCHEMA: _GateDescription(
        "every event field is stored in its type", "problem"
    ),
    gates.NULL: _GateDescription(
        f"none of {', '.join(REQUIRED_FIELDS)} is null", "null"
    ),
    gates.RANGE: _GateDescription("every signal is within its bounds", "out of range"),
    gates.UNIQUENESS: _GateDescription("each event has an id of its own", "repeated"),
    gates.INTEGRITY: _GateDescription(
        "every fact key is found in its dimension", "unresolved"
    ),
    gates.ROW_COUNTS: _GateDescription(
        "the fact has as many rows as silver", "lost", WARN
    ),
}


class RunProfile(NamedTuple):
    """A run's metrics and vehicle ids, used for quality checks and recorded in the run history."""

    as_of: datetime
    figures: dict[str, float | None]
    summary: DataFrame
    roster: DataFrame
    # Violation counts by gate and field.
    offenders: dict[str, dict[str, int]]

    def record_in(self, state: RunState) -> None:
        """Add this run to the baseline."""
        state.record(self.as_of, self.summary, self.roster)


def _try_cast_events(silver: DataFrame) -> DataFrame:
    """Cast event fields to their expected types, using null for missing fields and failed casts."""
    problems = gates.schema_problems(silver.schema)
    casts = {
        name: (lit(None) if problem == "missing" else col(name))
        .cast(STRING)
        .try_cast(EVENT[name].dataType)
        for name, problem in problems.items()
    }
    return silver.withColumns(casts)


def profile_run(
    silver: DataFrame, as_of: datetime, signals: Sequence[Signal] = SIGNALS
) -> RunProfile:
    """Summarize a run's events and count null and out-of-range values in one pass."""
    as_of = as_utc(as_of)
    range_counts = [
        count.alias(f"range_{name}")
        for name, count in gates.out_of_range_counts(signals).items()
    ]
    vehicle_counts = materialize(
        count_by_vehicle(_try_cast_events(silver), also=range_counts)
    )

    fields = {
        gates.NULL: REQUIRED_FIELDS,
        gates.RANGE: [signal.name for signal in signals],
    }
    count_cols = [f"{gate}_{field}" for gate in fields for field in fields[gate]]
    totals = (
        summarize_vehicle_counts(
            vehicle_counts, timestamp_literal(as_of), totals=count_cols
        )
        .drop("run_ts")
        .first()
    )
    violations = {
        gate: {name: totals[f"{gate}_{name}"] for name in fields[gate]}
        for gate in fields
    }
    metrics = {name: totals[name] for name in METRICS}
    summary = create_local_df(
        silver.sparkSession, [(as_of, *metrics.values())], RUN_HISTORY
    )
    return RunProfile(
        as_of,
        metrics,
        summary,
        vehicle_counts.select("vehicle_id").dropna(),
        violations,
    )


def _gate_result(name: str, counts: Mapping[str, int]) -> CheckResult:
    expectation, violation_label, severity = _GATE_DESCRIPTIONS[name]
    violations = {field: count for field, count in counts.items() if count}
    total = sum(counts.values())
    display_value = {gates.NULL: counts, gates.UNIQUENESS: total}.get(
        name, violations or "ok"
    )
    detail = ", ".join(
        f"{field}: {count:,} {violation_label}" for field, count in violations.items()
    )
    status = severity if violations else PASS
    return CheckResult(
        name,
        1,
        status,
        float(total),
        display_value,
        expectation,
        detail or "no offenders",
    )


def _gate_results(findings: DataFrame) -> list[CheckResult]:
    rows = findings.collect()
    counts = {
        name: {r.field: r.offenders for r in rows if r.check_name == name}
        for name in _GATE_DESCRIPTIONS
    }
    return [
        _gate_result(name, field_counts)
        for name, field_counts in counts.items()
        if field_counts
    ]


def schema_gate(schema: StructType) -> CheckResult:
    """Check that a schema contains every event field with the expected type."""
    problems = gates.describe_schema_problems(schema)
    return CheckResult(
        gates.SCHEMA,
        1,
        FAIL if problems else PASS,
        float(len(problems)),
        problems or "ok",
        _GATE_DESCRIPTIONS[gates.SCHEMA].demand,
        ", ".join(problems) or "no offenders",
    )


def silver_gates(
    silver: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> list[CheckResult]:
    """Run the schema, null, range and uniqueness gates. Read `silver` with its stored schema."""
    findings = gates.tier1_checks(_try_cast_events(silver), signals)
    return [schema_gate(silver.schema), *_gate_results(findings)]


def inspect_silver(
    silver: DataFrame, as_of: datetime, signals: Sequence[Signal] = SIGNALS
) -> tuple[list[CheckResult], RunProfile]:
    """Compute `silver_gates` and `profile_run` in one pass over the events and one over the ids."""
    results = run_concurrently(
        silver.sparkSession,
        {
            "profile": lambda: profile_run(silver, as_of, signals),
            "unique": lambda: _gate_results(
                gates.check_unique(_try_cast_events(silver))
            ),
        },
    )
    profile_checks = starmap(_gate_result, results["profile"].offenders.items())
    return [schema_gate(silver.schema), *profile_checks, *results["unique"]], results[
        "profile"
    ]


def gold_gates(
    spark: SparkSession, gold: str, silver: DataFrame | None = None
) -> list[CheckResult]:
    """Check referential integrity, and row counts if `silver` is given.

    A missing gold layer fails the referential integrity gate.
    """
    try:
        star = read_star(spark, gold)
    except MilepostError as error:
        expectation = _GATE_DESCRIPTIONS[gates.INTEGRITY].demand
        return [
            CheckResult(gates.INTEGRITY, 1, FAIL, None, None, expectation, str(error))
        ]
    findings = gates.check_references(star)
    if silver is not None:
        findings = findings.unionByName(gates.check_row_counts(silver, star.fact))
    return _gate_results(findings)


def _round_finite(value: float | None, decimals: int) -> float | None:
    return (
        round(value, decimals) if value is not None and math.isfinite(value) else None
    )


def _format_comparison(row: Row) -> str:
    if row.baseline is None:
        return "insufficient history"
    if row.observed is None:
        return "this run has no events"
    return f"{row.observed:.6g} where {row.baseline:.6g} is usual, a z-score of {row.z:.2f}"


def _anomaly_result(row: Row, rules: AnomalyRules) -> CheckResult:
    if row.check_name == anomalies.FRESHNESS:
        display_value = _round_finite(row.observed, 1)
        baseline = None
        expectation = f"the newest event is at most {rules.lag_seconds.fail / SECONDS_PER_HOUR:g} hours old"
        detail = (
            "no event has a time"
            if display_value is None
            else f"{display_value / SECONDS_PER_HOUR:.1f} hours behind"
        )
    elif row.check_name == anomalies.DROPOUT:
        display_value = int(row.observed)
        previous_count = int(row.baseline)
        baseline = {"last_run_vehicles": previous_count}
        expectation = (
            f"less than {rules.dropout_share:.0%} of the last roster is missing"
        )
        detail = (
            f"{display_value:,} missing from a roster of {previous_count:,}"
            if previous_count
            else "no earlier roster"
        )
    elif row.check_name == anomalies.VOLUME:
        display_value = int(row.observed)
        detail = _format_comparison(row)
        baseline = {
            "mean": _round_finite(row.baseline, 1),
            "std": _round_finite(row.std, 1),
        }
        expectation = (
            f"the row count is at most {rules.volume_shortfall.fail:.0%} and at most "
            f"{rules.volume_deviations.fail:g} standard deviations below the mean"
        )
    else:
        display_value = _round_finite(row.observed, 6)
        detail = _format_comparison(row)
        stats = {"mean": row.baseline, "q1": row.q1, "q3": row.q3}
        baseline = {name: _round_finite(value, 6) for name, value in stats.items()}
        expectation = f"the rate is no extreme outlier, or within {rules.drift_move.fail:.0%} of the mean"
    if row.baseline is None:
        baseline = None
    return CheckResult(
        row.check_name,
        2,
        row.status,
        row.observed,
        display_value,
        expectation,
        detail,
        baseline,
    )


def anomaly_checks(
    profile: RunProfile, state: RunState, rules: AnomalyRules = AnomalyRules()
) -> list[CheckResult]:
    """Run the eight tier 2 checks against the runs recorded before this one. State is unchanged."""
    previous_roster = state.roster(before=profile.as_of)
    scored = anomalies.tier2_checks(
        profile.summary, profile.roster, state.history(), previous_roster, rules
    )
    rows = sorted(scored.collect(), key=lambda row: row.position)
    return [_anomaly_result(row, rules) for row in rows]
