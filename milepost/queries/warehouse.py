"""Full builds of the silver table and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.star import LOCATION, TIME, VEHICLE, WEATHER, Dimension
from milepost.plans.warehouse import (
    build_dimension,
    build_gold,
    build_silver,
    build_warehouse,
    read_silver,
    store_silver,
)
from milepost.queries.inputs import (
    create_persistent_warehouse,
    silver,
    table,
    temporary_warehouse,
)
from milepost.sources.bronze import write_bronze
from milepost.sources.scratch import materialize


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table: the earliest bronze record per event, with hour and grid cell."""
    output = create_persistent_warehouse(spark)
    with temporary_warehouse(spark) as landing:
        write_bronze(table(spark, data_dir), landing.bronze)
        build_silver(spark, landing.bronze, output.silver)
    return read_silver(spark, output.silver)


def _stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return build_dimension(
        silver(spark, data_dir), create_persistent_warehouse(spark).gold, dimension
    )


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather dimension: one keyed row per condition, without normalizing spelling."""
    return _stored_dimension(spark, data_dir, WEATHER)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one keyed row per UTC hour that has events."""
    return _stored_dimension(spark, data_dir, TIME)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one keyed row per grid cell that has events."""
    return _stored_dimension(spark, data_dir, LOCATION)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension: one keyed, current row per vehicle with its model."""
    return _stored_dimension(spark, data_dir, VEHICLE)


def fact_drive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: each complete event with its four dimension keys and segment miles."""
    with temporary_warehouse(spark) as staging:
        store_silver(table(spark, data_dir), staging.silver)
        return build_gold(
            spark, staging.silver, create_persistent_warehouse(spark).gold
        ).fact


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers without gates, count rows, and warn if the fact table is missing events."""
    with temporary_warehouse(spark) as warehouse:
        write_bronze(table(spark, data_dir), warehouse.bronze)
        return materialize(build_warehouse(spark, warehouse.bronze, warehouse.root))
