"""Full builds of the warehouse layers, from bronze through silver to the gold star schema."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from milepost.operators.gates import check_row_counts
from milepost.operators.joins import union_with_label
from milepost.operators.silver import bloom_deduplicate_events, with_date
from milepost.operators.star import (
    DIMENSIONS,
    FACT_TABLE,
    Dimension,
    Dimensions,
    Star,
    derive_dimensions,
    fact_drive_events,
)
from milepost.schemas import FACT, SILVER
from milepost.sources.bronze import read_bronze
from milepost.sources.files import Location
from milepost.sources.merge_table import LOT_COLUMN, MergeTable
from milepost.sources.scratch import materialize_parquet, temporary_folder
from milepost.sources.tables import (
    gathered,
    read_table,
    rebuilding,
    require_complete,
    write_table,
    write_tables,
)

SILVER_TABLE = "silver_events"

# Each full silver build gets a unique ID, which downstream layers record to track lineage.
_BUILD_ID = "_SILVER_BUILD"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Storage paths for each layer under a common root directory."""

    root: str

    @property
    def bronze(self) -> str:
        """Path to the table of raw ingested rows."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the table of deduplicated events."""
        return f"{self.root}/silver/{SILVER_TABLE}"

    @property
    def recovered(self) -> str:
        """Path to the table of events with missing values imputed from the same trip."""
        return f"{self.root}/silver/recovered_events"

    @property
    def gold(self) -> str:
        """Directory for the star schema and safety tables."""
        return f"{self.root}/gold"

    @property
    def scenarios(self) -> str:
        """Directory for the ranked scenario lists."""
        return f"{self.root}/scenarios"

    @property
    def clips(self) -> str:
        """Directory for the replayable clips around mined events."""
        return f"{self.root}/clips"

    @property
    def dashboard(self) -> str:
        """Directory for the dashboard tables."""
        return f"{self.root}/dashboard"

    @property
    def quarantine(self) -> str:
        """Directory for rejected lines and events."""
        return f"{self.root}/quarantine"

    @property
    def state(self) -> str:
        """Directory for the run history and vehicle rosters."""
        return f"{self.root}/state"

    @property
    def report(self) -> str:
        """Path to the latest quality report."""
        return f"{self.root}/reports/quality_report.json"


def _store_events(events: DataFrame, path: str, by_date: bool) -> DataFrame:
    if by_date:
        table = MergeTable(events.sparkSession, path, events.schema)
        return table.rebuild(with_date(events), gathered).select(*events.columns)
    return write_table(events, path)


def _store_fact(fact: DataFrame, path: str, by_date: bool) -> DataFrame:
    if not by_date:
        return write_table(fact, path)
    # Staging a compressed copy usually avoids a much larger shuffle by date.
    with temporary_folder(fact.sparkSession) as temp_dir:
        return _store_events(
            materialize_parquet(fact, temp_dir, compression="zstd"), path, by_date
        )


def store_silver(feed: DataFrame, silver: str, by_date: bool = False) -> DataFrame:
    """Overwrite silver with the deduplicated events from `feed` and return the stored table.

    `by_date` partitions the table by date. This may require a shuffle, but allows later batches
    to be merged without a full rebuild. The feed is scanned multiple times.
    """
    with temporary_folder(feed.sparkSession) as temp_dir:
        events = _store_events(
            bloom_deduplicate_events(feed, temp_dir), silver, by_date
        )
    (Location(feed.sparkSession, silver) / _BUILD_ID).write_text(uuid.uuid4().hex)
    return events


def _build_id(spark: SparkSession, folder: str) -> str:
    return (Location(spark, folder) / _BUILD_ID).read_text() or ""


def record_lineage(spark: SparkSession, folder: str, silver: str) -> None:
    """Record the current silver build ID in `folder` after a full build."""
    (Location(spark, folder) / _BUILD_ID).write_text(_build_id(spark, silver))


def has_lineage(spark: SparkSession, folder: str) -> bool:
    """Return whether a full build has been recorded for `folder`."""
    return (Location(spark, folder) / _BUILD_ID).exists()


def is_outdated(spark: SparkSession, folder: str, silver: str) -> bool:
    """Return whether silver was rebuilt after `folder`, making incremental updates unsafe."""
    return _build_id(spark, folder) != _build_id(spark, silver)


def build_silver(
    spark: SparkSession, bronze: str, silver: str, by_date: bool = False
) -> int:
    """Rebuild the silver table from bronze and return its row count."""
    row_count = store_silver(read_bronze(spark, bronze), silver, by_date).count()
    log.info("%s holds %d events", silver, row_count)
    return row_count


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Read the silver table, whether or not it is partitioned by date."""
    return read_table(spark, silver, SILVER).drop("date", LOT_COLUMN)


def build_dimension(events: DataFrame, gold: str, dimension: Dimension) -> DataFrame:
    """Rebuild one dimension from silver events and return the stored table."""
    return write_table(dimension.build(events), f"{gold}/{dimension.name}")


def build_dimensions(events: DataFrame, gold: str) -> Dimensions:
    """Rebuild all four dimensions and return the stored tables."""
    tables = {dim.name: df for dim, df in derive_dimensions(events).items()}
    written_tables = write_tables(events.sparkSession, tables, gold)
    return {dim: written_tables[dim.name] for dim in DIMENSIONS}


def build_gold(
    spark: SparkSession, silver: str, gold: str, by_date: bool = False
) -> Star:
    """Rebuild the dimensions, then the fact table, from silver and return the stored tables."""
    events = read_silver(spark, silver)
    with rebuilding(spark, gold):
        dimensions = build_dimensions(events, gold)
        fact = _store_fact(
            fact_drive_events(events, dimensions), f"{gold}/{FACT_TABLE}", by_date
        )
        record_lineage(spark, gold, silver)
    return Star(fact, dimensions)


def read_fact(spark: SparkSession, gold: str) -> DataFrame:
    """Read the fact table. Requires a completed gold build."""
    require_complete(spark, gold)
    return read_table(spark, f"{gold}/{FACT_TABLE}", FACT).drop("date", LOT_COLUMN)


def read_star(spark: SparkSession, gold: str) -> Star:
    """Read the fact and dimension tables. Requires a completed gold build."""
    fact = read_fact(spark, gold)
    dimensions = {
        dim: read_table(spark, f"{gold}/{dim.name}", dim.schema) for dim in DIMENSIONS
    }
    return Star(fact, dimensions)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per `table_name` with its `row_count`."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def star_tables(star: Star) -> dict[str, DataFrame]:
    """Return the five star schema tables, keyed by table name."""
    dimensions = {dim.name: df for dim, df in star.dimensions.items()}
    return {**dimensions, FACT_TABLE: star.fact}


def build_warehouse(
    spark: SparkSession, bronze: str, root: str, by_date: bool = False
) -> DataFrame:
    """Build silver and gold without quality gates and return each table's `row_count`.

    The fact table's row also includes `lost_rows`, the number of silver rows missing from it, and
    a `status` that warns if any were lost.
    """
    warehouse = Warehouse(root)
    silver_df = store_silver(read_bronze(spark, bronze), warehouse.silver, by_date)
    star = build_gold(spark, warehouse.silver, warehouse.gold, by_date)
    row_count_check = check_row_counts(silver_df, star.fact).select(
        col("field").alias("table_name"), col("offenders").alias("lost_rows"), "status"
    )
    counts = row_counts({SILVER_TABLE: silver_df, **star_tables(star)})
    return counts.join(row_count_check, "table_name", "left")
