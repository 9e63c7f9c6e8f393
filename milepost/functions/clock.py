"""Time arithmetic on epoch values, so results are UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# The four six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def as_utc(dt: datetime | None) -> datetime:
    """Convert `dt` to UTC, treating a naive datetime as UTC and None as the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(dt))


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and `ts`."""
    return floor(unix_seconds(ts) / period_seconds)


def utc_hour(ts: Column | str) -> Column:
    """Truncate `ts` to the start of its UTC hour."""
    return timestamp_seconds(period_index(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of `ts`."""
    return date_from_unix_date(period_index(ts, SECONDS_PER_DAY).cast("int"))


def end_of_day(day: Column | str) -> Column:
    """Return midnight UTC at the start of the following day."""
    return timestamp_seconds((unix_date(day).cast("bigint") + 1) * SECONDS_PER_DAY)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return pmod(period_index(ts, SECONDS_PER_HOUR), lit(24))


def day_part(ts: Column | str) -> Column:
    """Return the `DAY_PARTS` bucket for `ts`; a null timestamp maps to the last bucket."""
    part = get(lit(list(DAY_PARTS)), (hour_of_day(ts) / 6).cast("int"))
    return coalesce(part, lit(DAY_PARTS[-1]))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
