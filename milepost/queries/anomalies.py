"""Queries for run summaries, baselines and statistical anomaly checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.models import attribution
from milepost.operators import anomalies, baseline, distributions
from milepost.operators.joins import union_with_label
from milepost.plans.checks import profile_run
from milepost.plans.monitoring import replay_days
from milepost.queries.inputs import (
    AS_OF,
    DELTA,
    SUSPECT,
    TELEMETRY,
    silver,
    table,
    temporary_warehouse,
)
from milepost.sources.run_state import RunState


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history summary rows for the initial and faulty batches."""
    names = TELEMETRY, SUSPECT
    summaries = {
        name: baseline.run_summary(silver(spark, data_dir, name), AS_OF)
        for name in names
    }
    return union_with_label(summaries, "source")


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing baseline and z-score for each recorded run and summary metric."""
    return baseline.rolling_baseline(table(spark, data_dir, "run_history"))


def volume_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume check on every recorded run."""
    return anomalies.volume_backtest(table(spark, data_dir, "run_history"))


def drift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the drift checks on every recorded run."""
    return anomalies.drift_backtest(table(spark, data_dir, "run_history"))


def tier2_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the eight anomaly checks for the current run against the run history."""
    profile = profile_run(silver(spark, data_dir), AS_OF)
    history = table(spark, data_dir, "run_history")
    roster = table(spark, data_dir, "run_vehicles")
    checks = anomalies.tier2_checks(profile.summary, profile.roster, history, roster)
    return checks.select(*anomalies.CHECK_RESULT_COLUMNS)


def dropped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles present in the last recorded run but missing from the current run."""
    roster = baseline.vehicle_roster(silver(spark, data_dir))
    return baseline.dropped_vehicles(roster, table(spark, data_dir, "run_vehicles"))


def daily_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a baseline with one run per day and return each day's check results."""
    with temporary_warehouse(spark) as warehouse:
        return replay_days(silver(spark, data_dir), RunState(spark, warehouse.state))


def vehicle_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check freshness per vehicle to detect stale data that the fleet-wide metric would hide."""
    roster = table(spark, data_dir, "run_vehicles")
    return anomalies.vehicle_freshness(silver(spark, data_dir), roster, AS_OF)


def vehicle_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check disengagement and hard-brake rates for drift per vehicle and day."""
    return anomalies.vehicle_rate_drift(silver(spark, data_dir))


def signal_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-signal distribution drift from the initial to the delta and faulty batches."""
    sources = {name: silver(spark, data_dir, name) for name in (DELTA, SUSPECT)}
    return distributions.signal_distribution_drift(silver(spark, data_dir), sources)


def drift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute disengagement rate drift between the initial and delta batches to data slices."""
    return attribution.compute_drift_attribution(
        silver(spark, data_dir), silver(spark, data_dir, DELTA)
    )
