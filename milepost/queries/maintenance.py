"""Warehouse maintenance: incremental refresh, data erasure and compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from milepost.functions.clock import utc_date
from milepost.functions.measures import sum_columns
from milepost.operators.gates import SCHEMA
from milepost.operators.joins import union_all, union_with_label
from milepost.operators.safety import OVERALL, is_slice
from milepost.operators.scenarios import SCENARIOS
from milepost.operators.silver import with_date
from milepost.operators.star import DIMENSIONS, FACT_TABLE
from milepost.plans.compaction import compact_bronze, file_sizes
from milepost.plans.delivery import accept_delivery
from milepost.plans.erasure import erase_vehicles
from milepost.plans.publishing import METRIC_TABLE, build_metric, mine_scenarios
from milepost.plans.warehouse import SILVER_TABLE, Warehouse
from milepost.queries.inputs import (
    DELTA,
    SUSPECT,
    TELEMETRY,
    table,
    temporary_gold,
    temporary_warehouse,
)
from milepost.schemas import BIGINT, BRONZE, DOUBLE, STRING, record
from milepost.session import run_concurrently, create_local_df
from milepost.sources.bronze import append_bronze, write_bronze
from milepost.sources.daily_table import distinct_dates, in_dates
from milepost.sources.report import QualityFailure
from milepost.sources.scratch import materialize
from milepost.sources.tables import NULL_PARTITION, gathered, read_appended, write_table


def _table_stats(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each table's `row_count`, plus `miles` or `key_sum` where applicable."""
    gold_tables = [
        *(dimension.name for dimension in DIMENSIONS),
        FACT_TABLE,
        METRIC_TABLE,
    ]
    paths = {
        "bronze": warehouse.bronze,
        SILVER_TABLE: warehouse.silver,
        **{name: f"{warehouse.gold}/{name}" for name in gold_tables},
        **{name: f"{warehouse.scenarios}/{name}" for name in SCENARIOS},
    }
    key_columns = {dimension.name: dimension.key for dimension in DIMENSIONS}
    # Columns missing from a table are read as null.
    measure_schema = record(
        miles_segment=DOUBLE,
        total_miles=DOUBLE,
        slice_dimension=STRING,
        slice_value=STRING,
    )
    miles = coalesce("miles_segment", when(is_slice(*OVERALL), col("total_miles")))

    def summarize_table(name: str) -> DataFrame:
        key = key_columns.get(name, "no_key")
        return read_appended(
            spark, paths[name], record(measure_schema, **{key: BIGINT})
        ).agg(
            count("*").alias("row_count"),
            F.sum(miles).alias("miles"),
            F.sum(key).alias("key_sum"),
        )

    return materialize(
        union_with_label({name: summarize_table(name) for name in paths}, "table_name")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to ingest four deliveries into an empty warehouse and return table stats after each."""
    stats_by_delivery = {}
    with temporary_warehouse(spark) as warehouse:
        for name in (TELEMETRY, "telemetry_text", SUSPECT, DELTA):
            problems = []
            try:
                accept_delivery(table(spark, data_dir, name), warehouse.root, name)
            except QualityFailure as failure:
                failed = failure.report.failed
                problems = (
                    failure.report.checks[0].shown if SCHEMA in failed else failed
                )
            stats_by_delivery[name] = _table_stats(spark, warehouse).select(
                "table_name",
                lit(not problems).alias("accepted"),
                lit(sorted(problems)).cast("array<string>").alias("problems"),
                "row_count",
                "miles",
            )
    return union_with_label(stats_by_delivery, "delivery")


def vehicle_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase rostered vehicles missing from the next delivery and return before/after stats."""
    active = table(spark, data_dir, DELTA).select("vehicle_id").distinct()
    retired = table(spark, data_dir, "run_vehicles").join(
        active, "vehicle_id", "left_anti"
    )
    with temporary_gold(spark, data_dir) as warehouse:
        build_tasks = {
            "bronze": lambda: write_bronze(table(spark, data_dir), warehouse.bronze),
            "metric": lambda: build_metric(spark, warehouse.gold),
            "lists": lambda: mine_scenarios(spark, warehouse.gold, warehouse.scenarios),
        }
        run_concurrently(spark, build_tasks)
        before = _table_stats(spark, warehouse).selectExpr(
            "table_name", "row_count AS rows_before"
        )
        erase_vehicles(warehouse.root, retired)
        after = _table_stats(spark, warehouse).toDF(
            "table_name", "rows_after", "miles_after", "key_sum"
        )
    return before.join(after, "table_name")


def _folder_date(name: str) -> date | None:
    value = name.partition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's arrivals to bronze, compact it, and return stats per date partition."""
    with temporary_warehouse(spark) as warehouse:
        arrivals = table(spark, data_dir).withColumn("day", utc_date("received_at"))
        arrivals = write_table(
            arrivals, f"{warehouse.root}/arrivals", "day", gather=gathered
        )
        for day in distinct_dates(arrivals, "day"):
            append_bronze(
                arrivals.filter(in_dates([day], "day")), warehouse.bronze, str(day)
            )

        sizes_before = file_sizes(spark, warehouse.bronze)
        compact_bronze(spark, warehouse.bronze)
        file_stats = [
            (
                _folder_date(name),
                len(sizes_before[name]),
                len(sizes),
                sum(sizes),
                max(sizes),
            )
            for name, sizes in file_sizes(spark, warehouse.bronze).items()
        ]
        delivery_count = count_distinct(struct("day")).alias("deliveries")
        row_count = count("*").alias("row_count")
        event_count = count_distinct("event_id").alias("distinct_events")
        partition_stats = [
            with_date(arrivals).groupBy("date").agg(delivery_count),
            read_appended(spark, warehouse.bronze, BRONZE)
            .groupBy("date")
            .agg(row_count, event_count),
            create_local_df(
                spark,
                file_stats,
                "date date, files_before long, files_after long, bytes_after long, "
                "largest_file_bytes long",
            ),
        ]
        combined = union_all(partition_stats)
        return materialize(
            combined.groupBy("date").agg(*sum_columns(*combined.columns[1:]))
        )
