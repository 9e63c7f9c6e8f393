"""Staged, recoverable overwrites of multiple tables with data derived from those same tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.session import create_child_session, run_concurrently
from milepost.sources.files import Location, WorkFolder
from milepost.sources.merge_table import JOURNAL_DIR, LOT_COLUMN, MergeTable
from milepost.sources.tables import is_complete, rebuilding, write_files, write_table

# Force one scan task per file by preventing Spark from splitting or combining files.
_TASK_PER_FILE_SETTINGS = {
    f"spark.sql.files.{n}": "1t" for n in ("maxPartitionBytes", "openCostInBytes")
}


@dataclass(frozen=True)
class _JournalEntry:
    """The staging location and output layout for one target directory."""

    target: str
    saved: str
    schema: dict
    partition_by: Sequence[str]
    # Whether to write one target file per staged file.
    files: bool
    # Contents of the table's metadata files, such as commit markers, keyed by relative path.
    notes: dict[str, str]

    def publish(self, spark: SparkSession) -> None:
        reader = (
            create_child_session(spark, _TASK_PER_FILE_SETTINGS)
            if self.files
            else spark
        ).read
        rows = reader.schema(StructType.fromJson(self.schema)).parquet(self.saved)
        if LOT_COLUMN in self.partition_by:
            MergeTable(
                spark, self.target, rows.drop(*self.partition_by).schema
            ).rebuild(rows)
        else:
            write_table(rows, self.target, *self.partition_by)
        for name, text in self.notes.items():
            (Location(spark, self.target) / name).write_text(text)


def partition_columns(table: Location) -> list[str]:
    """Infer a table's partition columns from its directory layout."""
    entry = next(iter(table.data_names()), "")
    return (
        [entry.partition("=")[0], *partition_columns(table / entry)]
        if "=" in entry
        else []
    )


def _read_metadata_files(table: Location) -> dict[str, str]:
    names = [name for name in table.names() if name.startswith("_")]
    names += [f"{JOURNAL_DIR}/{name}" for name in (table / JOURNAL_DIR).data_names()]
    return {
        name: (table / name).read_text()
        for name in names
        if not (table / name).is_folder()
    }


class StagedOverwrite:
    """Stages new data in the journal of the `home` table, then overwrites the targets with it.

    `home` is marked as incomplete during the commit. If the commit is interrupted, the next
    `StagedOverwrite` with the same `home` replays it on initialization.
    """

    def __init__(self, spark: SparkSession, home: str):
        self._spark = spark
        self._home = Location(spark, home)
        self._pending = self._home / f"{JOURNAL_DIR}/replacement.json"
        if not is_complete(spark, home):
            self._publish()
        self._work = WorkFolder(self._home / JOURNAL_DIR)
        self._entries: dict[str, _JournalEntry] = {}
        self._serial = count()

    def stage(
        self, target: str, rows: DataFrame, same_files: bool = False
    ) -> DataFrame:
        """Stage `rows` for `target`, which keeps its partition layout, and read them back.

        With `same_files`, the target is written with the same file boundaries as the staged data.
        """
        staging_path = (self._work / str(next(self._serial))).path
        table = Location(self._spark, target)
        write_files(rows, staging_path)
        layout = partition_columns(table), same_files, _read_metadata_files(table)
        self._entries[target] = _JournalEntry(
            target, staging_path, rows.schema.jsonValue(), *layout
        )
        return self._spark.read.schema(rows.schema).parquet(staging_path)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage multiple targets concurrently."""
        writes = {
            target: partial(self.stage, target, rows) for target, rows in tables.items()
        }
        run_concurrently(self._spark, writes)

    def covers(self, path: str) -> bool:
        """Return whether the commit will overwrite or delete `path`."""
        affected_dirs = (self._work.path, *self._entries)
        return any(
            f"{path}/".startswith(f"{directory}/") for directory in affected_dirs
        )

    def commit(self, guarded: Sequence[str] = ()) -> None:
        """Publish all staged data, also marking `guarded` directories as incomplete until done."""
        if self._entries:
            manifest = {
                "entries": list(map(asdict, self._entries.values())),
                "guarded": guarded,
            }
            self._pending.write_text(json.dumps(manifest))
            self._publish()
        self._work.discard()

    def _publish(self) -> None:
        manifest = json.loads(self._pending.read_text())
        writes = {
            e["target"]: partial(_JournalEntry(**e).publish, self._spark)
            for e in manifest["entries"]
        }
        with ExitStack() as stack:
            for directory in (self._home.path, *manifest["guarded"]):
                stack.enter_context(rebuilding(self._spark, directory))
            run_concurrently(self._spark, writes)
