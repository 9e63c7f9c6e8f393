"""Date-partitioned tables that support overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from milepost.errors import LayoutError
from milepost.functions.predicates import is_true
from milepost.schemas import DATE, record
from milepost.session import run_concurrently, create_empty_df
from milepost.sources.files import Location
from milepost.sources.tables import (
    NULL_PARTITION,
    TABLE_OPTIONS,
    rebuilding,
    write_files,
)

# None represents the null date partition.
Dates = Collection[date | None]


def distinct_dates(df: DataFrame, column: str = "date") -> set[date | None]:
    """Collect the distinct dates in `df`. Dates have low cardinality, so the result is small."""
    return {row[0] for row in df.select(column).distinct().collect()}


def in_dates(dates: Dates, column: str = "date") -> Column:
    """Return a null-safe predicate that is true when `column` is in `dates`."""
    matches_date = is_true(col(column).isin([day for day in dates if day]))
    return matches_date | isnull(column) if None in dates else matches_date


class DailyTable:
    """A Parquet table partitioned by a date column. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, fields: StructType, column: str = "date"
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.fields = fields
        self.column = column
        self.schema = record(fields, **{column: DATE})

    def dates(self) -> set[date | None]:
        """Return the dates of the existing partitions."""
        dates = set()
        for name in self.folder.data_names():
            column, _, value = name.partition("=")
            if column != self.column:
                raise LayoutError(
                    f"{self.folder.path} is not laid out by date; rebuild it by date"
                )
            dates.add(None if value == NULL_PARTITION else date.fromisoformat(value))
        return dates

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or list and read only the partitions for `dates`."""
        selected_dates = self.dates() if dates is None else self.dates() & set(dates)
        return self._read_folders([self._path_of(day) for day in selected_dates])

    def replace(self, df: DataFrame, dates: Dates) -> None:
        """Overwrite the partitions for `dates` with `df`, leaving other partitions unchanged."""
        df = df.select(*self.schema.names).hint("rebalance", self.column)
        with rebuilding(self.spark, self.folder.path):
            self._overwrite(df, [self.column], [self._path_of(day) for day in dates])

    def _read_folders(self, partition_paths: Sequence[str]) -> DataFrame:
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*sorted(partition_paths))

    def _overwrite(
        self, df: DataFrame, partition_by: Sequence[str], partition_paths: Sequence[str]
    ) -> None:
        """Overwrite the given partitions with `df`, whose rows must all belong to them."""
        if not partition_paths:
            return
        old_files = {
            path: Location(self.spark, path).data_names() for path in partition_paths
        }
        writer = df.write.options(partitionOverwriteMode="dynamic", **TABLE_OPTIONS)
        writer.mode("overwrite").partitionBy(*partition_by).parquet(self.folder.path)

        # Dynamic overwrite skips partitions that received no rows, so truncate those explicitly.
        truncations = {
            path: partial(write_files, create_empty_df(self.spark, self.fields), path)
            for path, files in old_files.items()
            if files and Location(self.spark, path).data_names() == files
        }
        run_concurrently(self.spark, truncations)

    def _path_of(self, day: date | None) -> str:
        return f"{self.folder.path}/{self.column}={day or NULL_PARTITION}"
