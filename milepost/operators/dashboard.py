"""Dashboard tables for the KPI cards, hotspot map and safety trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from milepost.functions.clock import SECONDS_PER_HOUR, period_index, utc_hour
from milepost.functions.geo import HexGrid, is_valid_coordinate
from milepost.functions.measures import RATIO_COLUMNS, zero_filled_rate
from milepost.operators.joins import union_all
from milepost.operators.safety import OVERALL, is_slice
from milepost.schemas import LOCATION_BUCKET_COLUMNS

# Legend labels for the trend chart.
AUTOPILOT_SERIES = "autopilot"
MANUAL_SERIES = "manual baseline (0 by definition)"


def metric_cards(metric: DataFrame) -> DataFrame:
    """Return a single row of KPIs. A driving mode with no data reports 0 miles."""

    def get_measure(name: str, dimension: str, value: str) -> Column:
        return F.max(when(is_slice(dimension, value), col(name)))

    return metric.agg(
        *(
            get_measure(name, *OVERALL).alias(name)
            for name in (*RATIO_COLUMNS, "total_miles")
        ),
        *(
            coalesce(get_measure("total_miles", "mode", mode), lit(0.0)).alias(
                f"{mode}_miles"
            )
            for mode in ("autopilot", "manual")
        ),
    ).withColumn("autopilot_minus_manual", col("autopilot_miles") - col("manual_miles"))


def scenario_points(*scenarios: DataFrame) -> DataFrame:
    """Union the scenario DataFrames into one unweighted map point per row."""
    return union_all(df.select(*LOCATION_BUCKET_COLUMNS) for df in scenarios).toDF(
        "lat", "lon"
    )


def hotspot_hexbins(points: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Count points per hexagon so that the map does not have to load individual points."""
    return (
        points.filter(is_valid_coordinate())
        .select(grid.locate("lat", "lon").alias("hexagon"))
        .groupBy("hexagon.q", "hexagon.r")
        .agg(count("*").alias("point_count"))
        .select(
            "q",
            "r",
            grid.center_lat("r").alias("center_lat"),
            grid.center_lon("q", "r").alias("center_lon"),
            "point_count",
        )
    )


def hotspot_center(points: DataFrame) -> DataFrame:
    """Compute the map center as the mean of the points."""
    return points.agg(
        avg("lat").alias("center_lat"),
        avg("lon").alias("center_lon"),
        count("*").alias("point_count"),
    )


def autopilot_hours(events: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate autopilot miles and disengagements by group and `hour`."""
    return (
        events.filter("autopilot_engaged")
        .groupBy(*group_cols, utc_hour("ts").alias("hour"))
        .agg(
            F.sum("miles_segment").alias("autopilot_miles"),
            count_if("disengagement").alias("disengagements"),
        )
    )


def hourly_trend(events: DataFrame) -> DataFrame:
    """Compute interventions per 1,000 autopilot miles for each hour with autopilot driving."""
    return autopilot_hours(events).withColumn("rate", zero_filled_rate())


def trend_series(trend: DataFrame) -> DataFrame:
    """Reshape the hourly trend to long format, adding a zero baseline for manual driving."""
    rate_by_series = create_map(
        lit(AUTOPILOT_SERIES), "rate", lit(MANUAL_SERIES), lit(0.0)
    )
    stacked = trend.select("hour", explode(rate_by_series).alias("series", "rate"))
    return stacked.select("hour", "rate", "series")


def rolling_safety_trend(events: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the hourly trend per weather condition over a rolling window of clock hours."""
    trailing_window = (
        Window.partitionBy("weather")
        .orderBy(period_index("hour", SECONDS_PER_HOUR))
        .rangeBetween(1 - hours, 0)
    )
    return (
        autopilot_hours(events, "weather")
        .select(
            "weather",
            "hour",
            count("*").over(trailing_window).alias("active_hours"),
            F.sum("autopilot_miles").over(trailing_window).alias("autopilot_miles"),
            F.sum("disengagements").over(trailing_window).alias("disengagements"),
        )
        .withColumn("rate", zero_filled_rate())
    )
