"""Helpers for building test events and comparing tables."""

import math
import re
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from milepost.queries.sql import expand
from milepost.schemas import ARRIVAL
from milepost.session import create_local_df

START = datetime(2025, 3, 10, tzinfo=timezone.utc)
DAY = 86400
NAN, INF = float("nan"), float("inf")


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException to bypass `except Exception` handlers."""


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_event(event_id, seconds, vehicle_id="VH_00001", **overrides):
    """Build a default autopilot event `seconds` after START, applying any field overrides."""
    return {
        "event_id": event_id,
        "vehicle_id": vehicle_id,
        "ts": at(seconds),
        "speed_mph": 36.0,
        "accel": 0.0,
        "lat": 37.75,
        "lon": -122.4,
        "autopilot_engaged": True,
        "disengagement": False,
        "hard_brake": False,
        "weather": "clear",
        "received_at": at(seconds),
        **overrides,
    }


def frame(spark, events, schema=ARRIVAL):
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in events], schema
    )


def collect_records(table):
    """Return the rows of a DataFrame or Arrow table as dicts with timezone-aware timestamps."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def column(df, name, order_by=None):
    return [row[name] for row in collect_records(df.orderBy(order_by or name))]


def sql(data_dir, statement):
    """Expand references to the library's SQL files and run the statement in DuckDB on `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    statement = expand(statement)
    for path in Path(data_dir).glob("*.parquet"):
        if re.search(rf"\b{path.stem}\b", statement):
            # Use a table instead of a view: DuckDB relies on Parquet statistics, which exclude NaN.
            connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
    return pa.table(connection.sql(statement))


def _sort_key(row):
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
        if not isinstance(value, float)
    ]
    rounded_floats = [
        f"{value + 0.0:.7g}"
        for _, value in sorted(row.items())
        if isinstance(value, float)
    ]
    return repr(exact_values), rounded_floats


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    actual, expected = (
        sorted(
            table if isinstance(table, list) else collect_records(table), key=_sort_key
        )
        for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def data_files(path):
    """Return the relative paths of a table's Parquet files, excluding those hidden from readers."""
    relative_paths = (file.relative_to(path) for file in Path(path).rglob("*.parquet"))
    return {
        str(file)
        for file in relative_paths
        if not any(part[0] in "_." for part in file.parts)
    }


@contextmanager
def traffic(spark):
    """Yield shuffle and output metrics for the jobs run in the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    spark.range(1).collect()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        try:
            stages.append(sc.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
    # In a long session the status store evicts skipped stages first, then the oldest. If it still
    # has the stage that ran just before the block, no stage that ran inside the block was evicted.
    assert (
        sc.statusStore().lastStageAttempt(first_stage_id - 1).status().name()
        == "COMPLETE"
    )
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written_bytes = sum(stage.outputBytes() for stage in stages)
    metrics.written_rows = sum(stage.outputRecords() for stage in stages)
