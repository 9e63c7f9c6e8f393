"""Tables that support batch upserts at a cost proportional to the batch size.

Each date partition is split into *lots*: subpartitions written by a single task, so about one file
each. Inserted rows are written as new lots. Deleting a row rewrites its lot with the remaining rows
(copy-on-write). No other files are modified, regardless of the size of the date partition.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from milepost.errors import LayoutError
from milepost.operators.joins import union_all, bloom_anti_join
from milepost.schemas import BOOLEAN, STRING, record
from milepost.session import run_concurrently, create_empty_df
from milepost.sources.daily_table import DailyTable, Dates
from milepost.sources.files import Location, WorkFolder
from milepost.sources.tables import (
    RepartitionFn,
    delivery_file_name,
    gathered,
    read_table,
    rebalanced,
    rebuilding,
    write_files,
)

LOT_COLUMN = "lot"
JOURNAL_DIR = "_journal"

ChangeCallback = Callable[[str, DataFrame, Dates], None]

log = logging.getLogger(__name__)


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Build a change set that deletes `old` rows, read from a `MergeTable`, and inserts `new`."""
    return union_all(
        [old.withColumn("added", lit(False)), new.withColumn("added", lit(True))]
    )


class _Changes(NamedTuple):
    rows: DataFrame
    added_rows: int
    dates: Dates
    # Paths of the lots that contain deleted rows and must be rewritten.
    rewritten: list[str]


class MergeTable(DailyTable):
    """A `DailyTable` subpartitioned by lot. Reads include the extra partition column `lot`."""

    def __init__(self, spark: SparkSession, path: str, fields: StructType):
        super().__init__(spark, path, fields)
        self.schema = record(self.schema, **{LOT_COLUMN: STRING})

    def rebuild(
        self, df: DataFrame, repartition_fn: RepartitionFn = rebalanced
    ) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self._write_lots(df, self.folder, repartition_fn)
        self._keep_columns()
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def read_lots_of(self, df: DataFrame) -> DataFrame:
        """Read only the lots containing the rows of `df`, which must come from this table."""
        lots = df.select(self.column, LOT_COLUMN).distinct().collect()
        return self._read_folders([self._lot_path(*lot) for lot in lots])

    def upsert(
        self,
        batch_id: str,
        keys: Sequence[str],
        get_changes: Callable[[], DataFrame],
        on_change: ChangeCallback | None = None,
    ) -> None:
        """Apply a batch exactly once, rewriting only the lots that contain deleted rows.

        `get_changes` returns table rows with an `added` flag: true for inserts, false for deletes.
        `on_change` is then called with the batch ID, the changes and the affected dates to update
        downstream data; it must be idempotent.

        Writes across partitions are not atomic, so everything needed to replay the batch is staged
        in the journal first. The next call recovers an interrupted batch before applying its own.
        """
        self._require_lots()
        journal = self.folder / JOURNAL_DIR
        pending = json.loads((journal / "pending.json").read_text() or "null")
        if pending and not self._receipt(pending["delivery"]).exists():
            pending_dir = journal / pending["folder"]
            self._publish(
                pending["delivery"],
                pending_dir,
                self._read_changes(pending_dir),
                on_change,
            )
        if self._receipt(batch_id).exists():
            log.info("%s already has delivery %s", self.folder.path, batch_id)
            return

        staging_dir = WorkFolder(journal)
        changes = self._prepare(get_changes(), keys, staging_dir)
        entry = {"delivery": batch_id, "folder": staging_dir.name}
        (journal / "pending.json").write_text(json.dumps(entry))
        self._publish(batch_id, staging_dir, changes, on_change)
        staging_dir.discard()

    def rows_added_by(self, batch_id: str) -> int:
        """Return the number of rows inserted by a committed batch."""
        return int(self._receipt(batch_id).read_text() or 0)

    def _prepare(
        self, df: DataFrame, keys: Sequence[str], staging_dir: Location
    ) -> _Changes | None:
        """Stage the change set, its new lots, and the retained rows of the lots to be rewritten.

        On the initial load the changes make up the whole table, so only the new lots are staged.
        """
        if not self.dates():
            self._write_lots(df.filter("added"), staging_dir / "added", gathered)
            return None
        if LOT_COLUMN not in df.columns:
            df = df.withColumn(LOT_COLUMN, lit(None).cast(STRING))
        write_files(
            df.select(*self.schema.names, "added"), (staging_dir / "changes").path
        )
        changes = self._read_changes(staging_dir)

        inserts_df = changes.rows.filter("added")
        writes = {
            "added": lambda: self._write_lots(
                inserts_df, staging_dir / "added", gathered
            )
        }
        if changes.rewritten:
            deletes_df = changes.rows.filter("NOT added")
            retained_df = bloom_anti_join(
                self._read_folders(changes.rewritten), deletes_df, keys
            )
            writes["kept"] = lambda: write_files(
                retained_df, (staging_dir / "kept").path
            )
        run_concurrently(self.spark, writes)
        return changes

    def _publish(
        self,
        batch_id: str,
        staging_dir: Location,
        changes: _Changes | None,
        on_change: ChangeCallback | None,
    ) -> None:
        with rebuilding(self.spark, self.folder.path):
            if changes and changes.rewritten:
                retained_df = read_table(
                    self.spark, (staging_dir / "kept").path, self.schema
                )
                partition_by = [self.column, LOT_COLUMN]
                self._overwrite(
                    gathered(retained_df, *partition_by),
                    partition_by,
                    changes.rewritten,
                )
            (staging_dir / "added").move_files_to(self.folder)
            self._keep_columns()
        if changes is None:
            inserts_df = self.read().withColumn("added", lit(True))
            counts_by_date = dict(inserts_df.groupBy(self.column).count().collect())
            changes = _Changes(
                inserts_df, sum(counts_by_date.values()), set(counts_by_date), []
            )
        if on_change:
            on_change(batch_id, changes.rows, changes.dates)
        self._receipt(batch_id).write_text(str(changes.added_rows))
        counts = changes.added_rows, len(changes.rewritten)
        log.info(
            "%s: %s added %d rows and rewrote %d lots",
            self.folder.path,
            batch_id,
            *counts,
        )

    def _read_changes(self, staging_dir: Location) -> _Changes | None:
        if staging_dir.data_names() == ["added"]:
            return None
        df = read_table(
            self.spark,
            (staging_dir / "changes").path,
            record(self.schema, added=BOOLEAN),
        )
        lot_to_rewrite = when(~col("added"), col(LOT_COLUMN))
        change_counts = df.groupBy(self.column, lot_to_rewrite).count().collect()
        insert_count = sum(count for _, lot, count in change_counts if not lot)
        rewrite_paths = [
            self._lot_path(day, lot) for day, lot, _ in change_counts if lot
        ]
        return _Changes(
            df, insert_count, {day for day, *_ in change_counts}, rewrite_paths
        )

    def _write_lots(
        self, df: DataFrame, folder: Location, repartition_fn: RepartitionFn
    ) -> None:
        lot_id = concat(
            lit(f"w{uuid.uuid4().hex[:12]}-"), spark_partition_id().cast(STRING)
        )
        df = repartition_fn(df.select(*self.fields.names, self.column), self.column)
        write_files(
            df.withColumn(LOT_COLUMN, lot_id), folder.path, self.column, LOT_COLUMN
        )

    def _keep_columns(self) -> None:
        if not self.folder.data_names():
            write_files(
                create_empty_df(self.spark, self.fields), self._lot_path(None, "empty")
            )

    def _require_lots(self) -> None:
        for day in list(self.dates())[:1]:
            names = Location(self.spark, self._path_of(day)).data_names()
            if not all(name.startswith(f"{LOT_COLUMN}=") for name in names):
                raise LayoutError(
                    f"{self.folder.path} is not laid out in lots; rebuild it by date"
                )

    def _receipt(self, batch_id: str) -> Location:
        return self.folder / f"{JOURNAL_DIR}/{delivery_file_name(batch_id)}"

    def _lot_path(self, day: date | None, lot_id: str) -> str:
        return f"{self._path_of(day)}/{LOT_COLUMN}={lot_id}"
