"""Merge deliveries into a date-partitioned warehouse, with the same results as a full rebuild.

A delivery rewrites only the files with removed or replaced rows, and mileage is recomputed only for
the affected vehicles and days. For all other dates, reads are limited to the event IDs in the
delivery's ID range and a small index of each vehicle's last timestamp per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    equal_null,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from milepost.errors import IncompleteTableError
from milepost.functions.clock import as_utc
from milepost.functions.predicates import is_true, all_not_null
from milepost.operators.joins import (
    build_range_filter,
    build_bloom_filter,
    lookup_join,
    split_by_bloom_filter,
    union_all,
    null_safe_semi_join,
)
from milepost.operators.safety import daily_safety, vehicle_day_totals
from milepost.operators.silver import (
    bloom_deduplicate_events,
    silver_events,
    compute_upsert_changes,
    with_date,
)
from milepost.operators.star import (
    DIMENSIONS,
    FACT_TABLE,
    VEHICLE,
    Dimension,
    Dimensions,
    drive_events,
    with_surrogate_keys,
)
from milepost.plans.checks import silver_gates
from milepost.plans.warehouse import Warehouse, has_lineage, is_outdated, record_lineage
from milepost.schemas import FACT, SILVER, STRING, TIMESTAMP, record
from milepost.session import run_concurrently
from milepost.sources.bronze import append_bronze
from milepost.sources.daily_table import DailyTable, Dates, distinct_dates
from milepost.sources.merge_table import LOT_COLUMN, MergeTable, compute_changes
from milepost.sources.report import QualityFailure, QualityReport
from milepost.sources.scratch import materialize_parquet, temporary_folder
from milepost.sources.tables import (
    append_once,
    read_appended,
    require_complete,
    write_table,
)

DAILY_SAFETY_TABLE = "daily_safety"
VEHICLE_DAYS_TABLE = "vehicle_day_totals"
MILEAGE_CHANGES_TABLE = "mileage_changes"
# Segment mileage differences within this tolerance are treated as floating-point noise.
MILES_TOLERANCE = 1e-7

_VEHICLE_DAY = ["vehicle_id", "date"]


def _day_end_index(silver: DailyTable) -> DailyTable:
    """Return the day-end index. It is stored under silver so that a full rebuild removes it."""
    path = f"{silver.folder.path}/_index/day_ends"
    return DailyTable(silver.spark, path, record(vehicle_id=STRING, last_ts=TIMESTAMP))


def _update_day_end_index(silver: DailyTable, changed_dates: Dates) -> None:
    index = _day_end_index(silver)
    dates = (set(changed_dates) | (silver.dates() - index.dates())) - {None}
    vehicle_events = silver.read(dates).filter(all_not_null("vehicle_id"))
    index.replace(
        vehicle_events.groupBy("vehicle_id", "date").agg(F.max("ts").alias("last_ts")),
        dates,
    )


@dataclass
class SilverChangeSet:
    """The changes one delivery made to silver, used to update downstream tables."""

    silver: MergeTable
    delivery: str
    # Silver rows with an `added` flag: true for upserted rows, false for the rows they replaced.
    changes: DataFrame
    # Directory for intermediate tables; removed once the downstream updates finish.
    scratch: str

    @cached_property
    def vehicle_days(self) -> DataFrame:
        """The (`vehicle_id`, `date`) pairs whose mileage must be recomputed.

        Includes every changed day. If a day's last event changed, it also includes the vehicle's
        next active day, regardless of the gap, because that day's first segment starts at that
        event. `anchor_ts` is the timestamp of the last event before the day, or null if that event
        is also being recomputed.
        """
        changed = self.changes.select(
            *_VEHICLE_DAY, col("ts").alias("changed_ts")
        ).dropna()
        vehicles = changed.select("vehicle_id").distinct()
        day_ends = _day_end_index(self.silver).read().join(vehicles, "vehicle_id")
        window = Window.partitionBy("vehicle_id").orderBy("date")
        end_changed = all_not_null("changed_ts") & ~is_true(
            col("changed_ts") < col("last_ts")
        )
        active_day = when(all_not_null("last_ts"), struct("last_ts", "restated"))
        prev_active_day = F.max(active_day).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        affected_days = (
            union_all([day_ends, changed])
            .groupBy(*_VEHICLE_DAY)
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.max("changed_ts").alias("changed_ts"),
            )
            .withColumn(
                "restated",
                all_not_null("changed_ts") | is_true(lag(end_changed).over(window)),
            )
            .withColumn(
                "anchor_ts",
                when(~prev_active_day["restated"], prev_active_day["last_ts"]),
            )
            .filter("restated")
        )
        return materialize_parquet(
            affected_days.select(*_VEHICLE_DAY, "anchor_ts"), self.scratch
        )

    @cached_property
    def dates(self) -> Dates:
        """The distinct dates in `vehicle_days`."""
        return distinct_dates(self.vehicle_days)

    def affected(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows whose vehicle and date are in `vehicle_days`."""
        return lookup_join(
            df, self.vehicle_days.select(*_VEHICLE_DAY), _VEHICLE_DAY, "left_semi"
        )

    @cached_property
    def events(self) -> DataFrame:
        """The `drive_events` for `vehicle_days`, with the same mileage as a full rebuild."""
        # Anchor rows mark the start of the next day's first segment. They have no weather or
        # position, so they are then filtered out like any other incomplete event.
        anchors = self.vehicle_days.select("vehicle_id", col("anchor_ts").alias("ts"))
        return drive_events(
            union_all(
                [self.affected(self.silver.read(self.dates)).drop(LOT_COLUMN), anchors]
            )
        )

    def restate(self, path: str, df: DataFrame) -> MergeTable:
        """Replace the rows for `vehicle_days` with `df` in a table keyed by vehicle and date."""
        table = MergeTable(self.silver.spark, path, df.drop("date").schema)

        def find_changes() -> DataFrame:
            return compute_changes(self.affected(table.read(self.dates)), df)

        table.upsert(self.delivery, _VEHICLE_DAY, find_changes)
        return table


def silver_changes(silver: MergeTable, feed: DataFrame, scratch: str) -> DataFrame:
    """Return the rows a delivery would upsert into silver (`added`) and those it would replace."""
    incoming = with_date(bloom_deduplicate_events(feed, scratch))
    if not silver.dates():
        return incoming.withColumn("added", lit(True))
    # A resent event may be in any date partition. Locating its file reads only the ID column.
    in_range = silver.read().filter(
        build_range_filter(incoming, "event_id") | isnull("event_id")
    )
    join_keys = ["event_id"]
    matched = materialize_parquet(
        null_safe_semi_join(
            in_range.select(*join_keys, "date", LOT_COLUMN), incoming, join_keys
        ),
        scratch,
    )
    bloom_filter = build_bloom_filter(matched, join_keys)
    existing, _ = split_by_bloom_filter(
        silver.read_lots_of(matched), bloom_filter, join_keys
    )
    candidate_updates, inserts = split_by_bloom_filter(
        incoming, bloom_filter, join_keys
    )
    upsert_changes = materialize_parquet(
        compute_upsert_changes(existing, candidate_updates), scratch
    )
    return union_all([upsert_changes, inserts.withColumn("added", lit(True))])


def merge_delivery(
    feed: DataFrame,
    silver: str,
    delivery: str,
    downstream_steps: Sequence[Callable[[SilverChangeSet], object]] = (),
) -> None:
    """Upsert a named delivery into silver exactly once, then run the `downstream_steps`.

    An incoming row replaces an existing one only if it ranks higher in deduplication. If
    interrupted, retry with the same `downstream_steps`.
    """
    table = MergeTable(feed.sparkSession, silver, SILVER)
    with temporary_folder(feed.sparkSession) as scratch:

        def update_downstream(name: str, changes: DataFrame, dates: Dates) -> None:
            if downstream_steps or _day_end_index(table).folder.exists():
                _update_day_end_index(table, dates)
            revision = SilverChangeSet(table, name, changes, scratch)
            for step in downstream_steps:
                step(revision)

        find_changes = partial(silver_changes, table, feed, scratch)
        table.upsert(delivery, ["event_id"], find_changes, update_downstream)


def log_event_changes(revision: SilverChangeSet, path: str) -> None:
    """Append the delivery's 'inserted' and 'updated' event IDs to a change log."""
    change_type = (
        when(bool_and("added"), "inserted").otherwise("updated").alias("change")
    )
    entries = revision.changes.groupBy("event_id").agg(change_type)
    append_once(
        entries.withColumn("delivery", lit(revision.delivery)), path, revision.delivery
    )


def extend_dimensions(events: DataFrame, gold: str) -> Dimensions:
    """Append new members from silver events to each dimension. Existing keys never change."""
    spark = events.sparkSession
    require_complete(spark, gold)

    def extend(dimension: Dimension) -> DataFrame:
        path = f"{gold}/{dimension.name}"
        existing = read_appended(spark, path, dimension.schema)
        new_members = dimension.additions(existing, events)
        if not existing.inputFiles() or not new_members.isEmpty():
            new_members.write.mode("append").parquet(path)
        return read_appended(spark, path, dimension.schema)

    return run_concurrently(
        spark, {dimension: partial(extend, dimension) for dimension in DIMENSIONS}
    )


def mileage_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the fact events that were 'added' or 'removed', or whose mileage 'changed'."""

    def to_struct(events: DataFrame, alias: str) -> DataFrame:
        return events.select(
            struct("event_id", "vehicle_id", "ts", "miles_segment").alias(alias)
        )

    old_miles = col("old.miles_segment")
    new_miles = col("new.miles_segment")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(
            (old_miles != new_miles) & (F.abs(new_miles - old_miles) > MILES_TOLERANCE),
            "changed",
        )
    )
    latest = coalesce("new", "old")
    return (
        to_struct(old, "old")
        .join(to_struct(new, "new"), equal_null("old.event_id", "new.event_id"), "full")
        .select(
            *(latest[name].alias(name) for name in ("event_id", "vehicle_id", "ts")),
            change_type.alias("change"),
            old_miles.alias("old_miles"),
            new_miles.alias("new_miles"),
        )
        .filter(all_not_null("change"))
    )


def repair_fact(revision: SilverChangeSet, gold: str) -> None:
    """Incrementally update the dimension and fact tables, and log every mileage change."""
    fact = MergeTable(revision.silver.spark, f"{gold}/{FACT_TABLE}", FACT)
    natural_key_cols = {
        name for dimension in DIMENSIONS for name in dimension.natural_key.values()
    }
    projected = revision.events.drop(
        *set(revision.events.columns) - natural_key_cols - set(FACT.names)
    )
    results = run_concurrently(
        fact.spark,
        {
            "dimensions": lambda: extend_dimensions(
                revision.changes.filter("added"), gold
            ),
            "events": lambda: materialize_parquet(
                projected, revision.scratch, compression="zstd"
            ),
        },
    )
    dimensions = results["dimensions"]
    events = results["events"]

    def find_changes() -> DataFrame:
        existing = VEHICLE.attach_member(fact.read(revision.dates), dimensions[VEHICLE])
        old_rows = revision.affected(existing)
        entries = mileage_changes(old_rows, events).withColumn(
            "delivery", lit(revision.delivery)
        )
        # Write the log now, while the old rows are still available for comparison.
        append_once(entries, f"{gold}/{MILEAGE_CHANGES_TABLE}", revision.delivery)
        new_rows = with_date(with_surrogate_keys(events, dimensions))
        changes = compute_changes(old_rows, new_rows)
        if fact.dates().isdisjoint(revision.dates):
            return changes
        # Each side has one row per event, so a row that appears twice is unchanged.
        occurrences = count("*").over(Window.partitionBy(*FACT.names))
        return changes.withColumn("_copies", occurrences).filter("_copies = 1")

    fact.upsert(revision.delivery, ["event_id"], find_changes)


def build_daily_safety(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Rebuild the safety metrics by day and weather, and return the written table.

    Per-vehicle totals are also stored, so a delivery only recomputes the vehicles it affects.
    """
    require_complete(spark, silver)
    totals = vehicle_day_totals(drive_events(read_appended(spark, silver, SILVER)))
    totals_table = MergeTable(
        spark, f"{gold}/{VEHICLE_DAYS_TABLE}", totals.drop("date").schema
    )
    metrics = daily_safety(totals_table.rebuild(totals))
    metrics = write_table(metrics, f"{gold}/{DAILY_SAFETY_TABLE}", partition_by="day")
    record_lineage(spark, totals_table.folder.path, silver)
    return metrics


def restate_daily_safety(revision: SilverChangeSet, gold: str) -> None:
    """Update the daily safety table incrementally, or rebuild it if it is missing or stale."""
    spark = revision.silver.spark
    silver = revision.silver.folder.path
    path = f"{gold}/{VEHICLE_DAYS_TABLE}"
    if not has_lineage(spark, path) or is_outdated(spark, path, silver):
        build_daily_safety(spark, silver, gold)
        return
    totals_table = revision.restate(path, vehicle_day_totals(revision.events))
    metrics = daily_safety(totals_table.read(revision.dates))
    daily_table = DailyTable(
        spark, f"{gold}/{DAILY_SAFETY_TABLE}", metrics.drop("day").schema, "day"
    )
    daily_table.replace(metrics, revision.dates)


def apply_delivery(
    feed: DataFrame, root: str, delivery: str, gated: bool = True
) -> None:
    """Load a named delivery into bronze, silver, the star schema and the daily safety table.

    If `gated`, a delivery that fails the hard gates stays in bronze and raises `QualityFailure`.
    """
    warehouse = Warehouse(root)
    if is_outdated(feed.sparkSession, warehouse.gold, warehouse.silver):
        raise IncompleteTableError(
            f"{warehouse.gold} is older than silver; build it first"
        )
    append_bronze(feed, warehouse.bronze, delivery)
    if gated:
        report = QualityReport(as_utc(None), {}, silver_gates(silver_events(feed)))
        if report.failed:
            raise QualityFailure(report)
    downstream_steps = [
        partial(step, gold=warehouse.gold)
        for step in (repair_fact, restate_daily_safety)
    ]
    merge_delivery(feed, warehouse.silver, delivery, downstream_steps)
