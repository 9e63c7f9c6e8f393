"""Individual pipeline steps, exposed as queries for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from milepost.functions import text
from milepost.functions.measures import RATIO_COLUMNS
from milepost.operators import (
    anomalies,
    audits,
    baseline,
    gates,
    ordering,
    safety,
    scenarios,
    star,
)
from milepost.operators import silver as cleaning
from milepost.operators.parsing import typed_events
from milepost.plans.checks import profile_run
from milepost.plans.warehouse import (
    build_dimension,
    read_silver,
    read_star,
    row_counts,
    star_tables,
)
from milepost.queries.anomalies import tier2_checks
from milepost.queries.inputs import (
    AS_OF,
    DELTA,
    SUSPECT,
    load_drive_events,
    create_persistent_warehouse,
    seed_run_state,
    silver,
    table,
    temporary_gold,
)
from milepost.queries.safety import metric_safety
from milepost.schemas import LOCATION_BUCKET_COLUMNS, ROSTER
from milepost.session import create_local_df
from milepost.sources import bronze, tables
from milepost.sources.run_state import RunState
from milepost.sources.scratch import materialize, materialize_parquet


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery to bronze and count the rows in each date partition."""
    bronze_df = bronze.write_bronze(
        table(spark, data_dir), create_persistent_warehouse(spark).bronze
    )
    return bronze_df.groupBy("date").agg(count("*").alias("row_count"))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze table and read back every row with its partition date."""
    path = create_persistent_warehouse(spark).bronze
    bronze.write_bronze(table(spark, data_dir), path)
    return bronze.read_bronze(spark, path)


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the next delivery before ingestion."""
    return audits.ingest_profile(cleaning.bronze_rows(table(spark, data_dir, DELTA)))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated events and return the number of rows written."""
    observation = Observation()
    tables.write_table(
        silver(spark, data_dir),
        create_persistent_warehouse(spark).silver,
        counted=observation,
    )
    return create_local_df(spark, [(observation.get["rows"],)], "row_count bigint")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table and read back three columns; the rest are pruned from the scan."""
    path = create_persistent_warehouse(spark).silver
    tables.write_table(silver(spark, data_dir), path)
    return tables.read_table(spark, path).select("event_id", "ts", "speed_mph")


def read_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last recorded roster, or return an empty DataFrame if there is none."""
    return tables.read_optional(spark, f"{data_dir}/run_vehicles.parquet", ROSTER)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery, keeping the preferred record for each event."""
    return cleaning.dedup_events(typed_events(table(spark, data_dir)))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each input row to its UTC hour."""
    return cleaning.hour_bucket(table(spark, data_dir).select("event_id", "ts"))


def grid_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each input row to its grid cell."""
    return cleaning.grid_bucket(table(spark, data_dir).select("event_id", "lat", "lon"))


def time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour, date and time-of-day label for each input row."""
    return star.time_attributes(table(spark, data_dir).select("event_id", "ts"), "ts")


def vehicle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model from each vehicle id in the invalid delivery, including malformed ids."""
    vehicle_ids = table(spark, data_dir, SUSPECT).select("vehicle_id").distinct()
    return vehicle_ids.withColumn("model", text.vehicle_model("vehicle_id"))


def miles_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time and miles since the vehicle's previous event, including incomplete events."""
    segments = star.miles_segment(silver(spark, data_dir))
    return segments.select(
        "event_id", "vehicle_id", "ts", "gap_seconds", "miles_segment"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to vehicle/cell pairs, a set that grows with the data."""
    vehicle_cells = (
        silver(spark, data_dir)
        .select("vehicle_id", *LOCATION_BUCKET_COLUMNS)
        .distinct()
    )
    return ordering.surrogate_key(vehicle_cells, vehicle_cells.columns, "visit_key")


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all events by speed, fastest first."""
    events = silver(spark, data_dir).select("event_id", "speed_mph")
    return ordering.global_rank(events, desc("speed_mph"), asc_nulls_last("event_id"))


def _stored_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(
        silver(spark, data_dir), create_persistent_warehouse(spark).gold, star.VEHICLE
    )


def current_vehicle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current vehicle key for the next delivery's events, dropping unmatched events."""
    events = silver(spark, data_dir, DELTA).select("vehicle_id", "event_id")
    return star.VEHICLE.attach_key(events, _stored_vehicles(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next delivery's events that have no match in the vehicle dimension."""
    events = silver(spark, data_dir, DELTA).select("vehicle_id", "event_id")
    return audits.orphan_keys(events, _stored_vehicles(spark, data_dir), "vehicle_id")


def gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the silver table and count the rows in its five tables."""
    with temporary_gold(spark, data_dir) as warehouse:
        return materialize(row_counts(star_tables(read_star(spark, warehouse.gold))))


def metric_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's contribution to the metric, with its three slice labels."""
    columns = "event_id", *safety.SLICE_DIMENSIONS, "miles_segment", "disengagement"
    with temporary_gold(spark, data_dir) as warehouse:
        return materialize_parquet(
            safety.metric_base(read_star(spark, warehouse.gold)).select(*columns)
        )


def scenario_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the vehicle, weather and location dimensions."""
    with temporary_gold(spark, data_dir) as warehouse:
        joined = scenarios.scenario_base(read_star(spark, warehouse.gold))
        return materialize_parquet(
            joined.select("event_id", "vehicle_id", "weather", *LOCATION_BUCKET_COLUMNS)
        )


def _safety_by_labels(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    return safety.safety_by(
        safety.with_slice_labels(load_drive_events(spark, data_dir)), *labels
    )


def safety_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide safety measures."""
    return _safety_by_labels(spark, data_dir)


def safety_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety measures by driving mode (autopilot or manual)."""
    return _safety_by_labels(spark, data_dir, "mode")


def safety_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety measures by weather condition."""
    return _safety_by_labels(spark, data_dir, "weather")


def safety_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety measures by time of day."""
    return _safety_by_labels(spark, data_dir, "time_of_day")


def safety_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both safety ratios by vehicle and weather; a zero denominator yields null."""
    group_keys = "vehicle_id", "weather"
    return _safety_by_labels(spark, data_dir, *group_keys).select(
        *group_keys, *RATIO_COLUMNS
    )


def metric_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autopilot slice of the metric table."""
    return safety.metric_slice(metric_safety(spark, data_dir), "mode", "autopilot")


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null check on the raw delivery, which still contains corrupt duplicates."""
    return gates.check_nulls(table(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the range check on the raw delivery."""
    return gates.check_ranges(table(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness check on the raw delivery."""
    return gates.check_unique(table(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the silver and fact tables."""
    with temporary_gold(spark, data_dir) as warehouse:
        events = read_silver(spark, warehouse.silver)
        fact = read_star(spark, warehouse.gold).fact
        return materialize(gates.check_row_counts(events, fact))


def overall_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe status among the current run's anomaly checks."""
    return gates.overall_status(tier2_checks(spark, data_dir))


def vehicle_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicles in the current run."""
    return baseline.vehicle_roster(silver(spark, data_dir))


def save_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current run's roster for the next run and return it."""
    state = RunState(spark, create_persistent_warehouse(spark).state)
    return state.save_roster(AS_OF, vehicle_roster(spark, data_dir))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the current run and return the full run history."""
    state = seed_run_state(spark, data_dir, create_persistent_warehouse(spark))
    profile_run(silver(spark, data_dir), AS_OF).record_in(state)
    return state.history()


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_history")


def _current_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.run_summary(silver(spark, data_dir), AS_OF)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's baseline: the current run and the nine before it."""
    prior_runs = _history(spark, data_dir).filter(col("run_ts") < AS_OF)
    return baseline.recent_runs(
        prior_runs.unionByName(_current_run_summary(spark, data_dir))
    )


def zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each metric in the current run against its baseline."""
    prior_runs = _history(spark, data_dir).filter(col("run_ts") < AS_OF)
    scored = baseline.rolling_baseline(
        prior_runs.unionByName(_current_run_summary(spark, data_dir))
    )
    return scored.filter(col("run_ts") == AS_OF).select(
        "metric", "value", "mean", "std", "z"
    )


def check_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current run has significantly fewer events than prior runs."""
    result = anomalies.check_volume(
        _current_run_summary(spark, data_dir), _history(spark, data_dir)
    )
    return result.select(*anomalies.CHECK_RESULT_COLUMNS)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current run's latest event is stale."""
    return anomalies.check_freshness(_current_run_summary(spark, data_dir)).select(
        *anomalies.CHECK_RESULT_COLUMNS
    )


def _evaluate_drift(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    results = anomalies.check_drift(
        _current_run_summary(spark, data_dir), _history(spark, data_dir), metrics
    )
    return results.select(*anomalies.CHECK_RESULT_COLUMNS)


def check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current run's disengagement rate has drifted."""
    return _evaluate_drift(spark, data_dir, "disengagement_rate")


def check_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the null rate of any required field has drifted in the current run."""
    return _evaluate_drift(spark, data_dir, *baseline.NULL_RATES)


def check_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether vehicles from the last recorded run are missing from the current run."""
    previous_roster = table(spark, data_dir, "run_vehicles")
    result = anomalies.check_dropout(vehicle_roster(spark, data_dir), previous_roster)
    return result.select(*anomalies.CHECK_RESULT_COLUMNS)
