"""Test the data quality monitors with historical replay and fault injection."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    lit,
    make_dt_interval,
    sequence,
    unix_seconds,
)

from milepost.functions.clock import end_of_day, utc_date
from milepost.functions.predicates import all_not_null
from milepost.operators import anomalies, faults, gates
from milepost.operators.baseline import (
    summarize_vehicle_counts,
    vehicle_roster,
    count_by_vehicle,
)
from milepost.plans.checks import profile_run
from milepost.rules import FAIL, AnomalyRules
from milepost.session import run_concurrently, create_local_df
from milepost.sources.run_state import RunState
from milepost.sources.scratch import materialize

# Maps each fault to the checks expected to detect it.
CHECKS_BY_FAULT = {
    "drop_vehicles": [anomalies.DROPOUT],
    "spike_disengagements": ["drift_disengagement_rate"],
    "null_field": [gates.NULL, "drift_null_rate_speed_mph"],
    "volume_drop": [anomalies.VOLUME],
}


def replay_days(
    silver: DataFrame, state: RunState, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Backfill the baseline, treating each UTC date as a run at the following midnight.

    Stores every day's summary and the last day's roster, and returns every day's tier 2 checks.
    The events are scanned once, regardless of the number of days.
    """
    dated_events = silver.filter(all_not_null("ts"))
    vehicle_counts = materialize(
        count_by_vehicle(dated_events, end_of_day(utc_date("ts")).alias("run_ts"))
    )
    runs = materialize(
        summarize_vehicle_counts(vehicle_counts, col("run_ts"), "run_ts")
    )
    latest_ts = runs.agg(F.max(unix_seconds("run_ts"))).first()[0]
    state.import_baseline(
        runs, vehicle_roster(vehicle_counts.filter(unix_seconds("run_ts") == latest_ts))
    )

    checks = anomalies.replay_checks(
        runs, vehicle_counts.filter(all_not_null("vehicle_id")), rules
    )
    run_date = date_sub(utc_date("run_ts"), 1).alias("run_date")
    return checks.select(run_date, "check_name", "status", "observed", "run_status")


def fault_drill(
    silver: DataFrame,
    as_of: datetime,
    seed: int = 0,
    rules: AnomalyRules = AnomalyRules(),
) -> DataFrame:
    """Inject each fault into a copy of the events and report whether the expected checks fail.

    The baseline is `rules.min_runs` synthetic runs matching the unmodified events. Nothing is
    saved, so the real baseline is unaffected. `silver` is scanned several times.
    """
    spark = silver.sparkSession
    baseline = profile_run(silver, as_of)
    history = baseline.summary.withColumn(
        "age", explode(sequence(lit(1), lit(rules.min_runs)))
    ).withColumn("run_ts", col("run_ts") - make_dt_interval("age"))

    def run_checks(fault: str | None) -> dict[str, str]:
        events = faults.FAULTS[fault](silver, seed) if fault else silver
        profile = profile_run(events, as_of) if fault else baseline
        anomaly_checks = anomalies.tier2_checks(
            profile.summary, profile.roster, history, baseline.roster, rules
        )
        checks = anomaly_checks.unionByName(
            gates.check_nulls(events), allowMissingColumns=True
        )
        return dict(checks.select("check_name", "status").collect())

    after = run_concurrently(
        spark, {fault: partial(run_checks, fault) for fault in (None, *CHECKS_BY_FAULT)}
    )
    before = after.pop(None)
    rows = [
        (fault, check, before[check], after[fault][check], after[fault][check] == FAIL)
        for fault, checks in CHECKS_BY_FAULT.items()
        for check in checks
    ]
    return create_local_df(
        spark,
        rows,
        "fault string, check_name string, status_before string, status_after string, "
        "caught boolean",
    )
