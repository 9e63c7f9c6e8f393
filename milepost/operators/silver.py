"""Transform raw rows into one typed, bucketed row per event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, lit, row_number

from milepost.functions.clock import utc_date, utc_hour
from milepost.functions.geo import snap_to_grid
from milepost.operators.joins import build_bloom_filter, split_by_bloom_filter
from milepost.operators.parsing import typed_events
from milepost.rules import GRID_DECIMALS
from milepost.schemas import EVENT_FIELDS
from milepost.sources import scratch

# Deduplication keeps the earliest row for each event. The other fields break ties, so the result
# never depends on arrival order.
_DEDUP_ORDER = (
    "ts",
    *(name for name in EVENT_FIELDS if name not in ("event_id", "ts")),
)


def with_date(events: DataFrame) -> DataFrame:
    """Add `date`, the event's UTC date and the partition column of the stored layers."""
    return events.withColumn("date", utc_date("ts"))


def bronze_rows(feed: DataFrame) -> DataFrame:
    """Convert every row of a feed to typed event fields plus `date`."""
    return with_date(typed_events(feed))


def _dedup_row_number(*tiebreakers: str) -> Column:
    order = [asc_nulls_last(name) for name in (*_DEDUP_ORDER, *tiebreakers)]
    return row_number().over(Window.partitionBy("event_id").orderBy(*order))


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep the earliest row per `event_id`; all rows with a null id are treated as one event.

    Spark plans this as a top-1 per group on both sides of the shuffle, so each input split emits
    one row per id, regardless of the number of duplicates.
    """
    return (
        events.withColumn("_copy", _dedup_row_number())
        .filter("_copy = 1")
        .drop("_copy")
    )


def hour_bucket(events: DataFrame) -> DataFrame:
    """Add `ts_hour`, the start of the event's UTC hour."""
    return events.withColumn("ts_hour", utc_hour("ts"))


def grid_bucket(events: DataFrame, decimals: int = GRID_DECIMALS) -> DataFrame:
    """Add `lat_bucket` and `lon_bucket`, the event's grid cell."""
    return events.withColumns(
        {
            "lat_bucket": snap_to_grid("lat", decimals),
            "lon_bucket": snap_to_grid("lon", decimals),
        }
    )


def silver_events(bronze: DataFrame) -> DataFrame:
    """Build the silver table. Invalid values are left as is so the quality gates can detect them."""
    return grid_bucket(hour_bucket(dedup_events(typed_events(bronze))))


def bloom_deduplicate_events(bronze: DataFrame, folder: str) -> DataFrame:
    """Compute `silver_events`, shuffling all ids but full rows only for possible duplicates.

    Other rows keep their input order and partitioning. `bronze` must return the same rows on every
    scan. The result is cheap to rescan as long as `folder` is retained.
    """
    events, key = typed_events(bronze), ["event_id"]
    duplicate_ids = events.groupBy(*key).count().filter("count > 1")
    candidates, unique = split_by_bloom_filter(
        events,
        scratch.materialize_parquet(build_bloom_filter(duplicate_ids, key), folder),
        key,
    )
    deduplicated = scratch.materialize_parquet(dedup_events(candidates), folder)
    return grid_bucket(hour_bucket(unique.unionByName(deduplicated)))


def compute_upsert_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, with `added` true, and the existing rows they replace.

    Each input has one row per event. An existing row is kept if the incoming row is identical.
    """
    combined = existing.withColumn("added", lit(False)).unionByName(
        incoming.withColumn("added", lit(True)), allowMissingColumns=True
    )
    ranked = combined.withColumn("_wins", _dedup_row_number("added") == 1)
    return ranked.filter("_wins = added").drop("_wins")
