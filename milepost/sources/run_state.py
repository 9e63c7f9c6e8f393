"""State persisted between runs: a summary and a vehicle roster for each recorded run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.clock import as_utc
from milepost.schemas import ROSTER, RUN_HISTORY
from milepost.sources.files import Location
from milepost.sources.tables import SUCCESS_MARKER, read_optional, write_table

_IMPORTED_RUN_FOLDER = "run=imported"
_RECORDED = "_RECORDED"


def _run_folder(run_ts: datetime) -> str:
    """Return the run's partition directory name. Names sort chronologically."""
    return f"run={as_utc(run_ts):%Y%m%dT%H%M%S.%fZ}"


class RunState:
    """Manages the `run_history` and `run_vehicles` tables under one directory.

    Each run has its own partition in both tables. Recording a run again therefore overwrites it,
    earlier runs are never rewritten, and a restarted run can still read the previous run's roster.
    A run is considered recorded once both partitions are complete. Its commit marker is stored in
    the history partition, so old rosters can be expired without dropping runs from the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._history = Location(spark, folder) / "run_history"
        self._rosters = Location(spark, folder) / "run_vehicles"

    def import_baseline(self, history: DataFrame, roster: DataFrame) -> None:
        """Seed the baseline with externally recorded runs, overwriting any previous import."""
        write_table(roster, (self._rosters / _IMPORTED_RUN_FOLDER).path)
        write_table(history, (self._history / _IMPORTED_RUN_FOLDER).path)

    def record(self, run_ts: datetime, summary: DataFrame, roster: DataFrame) -> None:
        """Record a run so that it is included in the baseline for later runs."""
        self.save_roster(run_ts, roster)
        self.append_history(run_ts, summary)
        (self._history / f"{_run_folder(run_ts)}/{_RECORDED}").write_text("")

    def save_roster(self, run_ts: datetime, roster: DataFrame) -> DataFrame:
        """Write the run's roster and read it back. This is the first step of `record`."""
        return write_table(roster, (self._rosters / _run_folder(run_ts)).path)

    def append_history(self, run_ts: datetime, summary: DataFrame) -> None:
        """Write the run's summary to the history table. This is the second step of `record`."""
        write_table(summary, (self._history / _run_folder(run_ts)).path)

    def history(self) -> DataFrame:
        """Return the summaries of all runs. Columns missing from older runs are read as null."""
        imported_df = read_optional(
            self._spark, (self._history / _IMPORTED_RUN_FOLDER).path, RUN_HISTORY
        )
        run_paths = [(self._history / run).path for run in self._recorded_runs()]
        if not run_paths:
            return imported_df
        recorded_df = self._spark.read.schema(RUN_HISTORY).parquet(*run_paths)
        return imported_df.join(recorded_df, "run_ts", "left_anti").unionByName(
            recorded_df
        )

    def roster(self, before: datetime | None = None) -> DataFrame:
        """Return the latest vehicle roster, optionally before a timestamp; empty if none exists."""
        runs = [
            run
            for run in self._recorded_runs()
            if not before or run < _run_folder(before)
        ]
        latest_run = max(runs, default=_IMPORTED_RUN_FOLDER)
        return read_optional(self._spark, (self._rosters / latest_run).path, ROSTER)

    def _recorded_runs(self) -> list[str]:
        def is_recorded(run: str) -> bool:
            tables = self._history, self._rosters
            success_flags = (
                (table / f"{run}/{SUCCESS_MARKER}").exists() for table in tables
            )
            return (self._history / f"{run}/{_RECORDED}").exists() or all(success_flags)

        return [
            run
            for run in self._history.data_names()
            if run != _IMPORTED_RUN_FOLDER and is_recorded(run)
        ]
