"""Queries for sketch-based approximations and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.models import forecast, risk, styles
from milepost.operators import distributions
from milepost.queries.inputs import TRAINING_CUTOFF, silver, table
from milepost.sources.scratch import create_scratch_folder, materialize_parquet
from milepost.sources.tables import write_table


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and acceleration percentiles, including the tails, per weather condition."""
    return distributions.approx_signal_quantiles(silver(spark, data_dir))


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active vehicles and visited cells per day and trailing week from daily sketches."""
    sketches = distributions.coverage_sketches(table(spark, data_dir))
    sketch_table = write_table(
        sketches, f"{create_scratch_folder(spark).path}/coverage_sketches"
    )
    return distributions.fleet_coverage(sketch_table)


def disengagement_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate disengagement odds ratios for poor weather, hard braking and speed."""
    return risk.compute_odds_ratios(silver(spark, data_dir))


def disengagement_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score autopilot events from the cutoff onward with a saved model fit on earlier events."""
    events = materialize_parquet(silver(spark, data_dir).filter("autopilot_engaged"))
    model_dir = create_scratch_folder(spark).path
    risk.RiskModel.train(events.filter(col("ts") < TRAINING_CUTOFF)).save(model_dir)
    return risk.RiskModel.load(spark, model_dir).score(
        events.filter(col("ts") >= TRAINING_CUTOFF)
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into three driving styles and return each vehicle's features and style."""
    return styles.cluster_driving_styles(silver(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly event counts for the last three days."""
    return forecast.forecast_hourly_volume(silver(spark, data_dir), TRAINING_CUTOFF)
