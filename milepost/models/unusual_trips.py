"""Rank trips by anomaly score to find outliers that no mining rule covers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    transform,
    when,
)

from milepost.functions.clock import seconds_between
from milepost.functions.geo import METRES_PER_MILE, distance_m
from milepost.functions.predicates import any_of, in_range, is_finite, is_true
from milepost.operators.ordering import global_rank
from milepost.operators.scenarios import mining_rules
from milepost.operators.trips import TRIP_KEY, trip_events
from milepost.rules import ACCEL, SPEED
from milepost.sources.scratch import materialize

DRIVING_FEATURES = (
    "duration",
    "mean_speed",
    "speed_spread",
    "accel_spread",
    "hard_braking",
    "disengaging",
    "mode_switching",
)
# Sensor faults are rare and extreme. Score them separately so they don't dominate the ranking.
SENSOR_FEATURES = ("frozen_speed", "position_mismatch")
# Added to the correlation matrix's diagonal to keep it invertible when features are collinear.
_RIDGE = 0.05


def extract_trip_features(silver: DataFrame) -> DataFrame:
    """Return one row of features per trip. A feature is null if the trip has no data for it.

    Log and square root transforms bring skewed features closer to a normal distribution. Readings
    from a stuck speed sensor are excluded from the speed statistics.
    """
    events = trip_events(silver, "lat", "lon", "speed_mph", "autopilot_engaged")
    speed = when(in_range(SPEED), col("speed_mph"))
    accel = when(in_range(ACCEL), col("accel"))
    continues_trip = col("continues_trip")
    displacement_m = distance_m("previous_lat", "previous_lon", "lat", "lon")
    distance_error_m = F.abs(displacement_m - col("miles") * METRES_PER_MILE)

    def sqrt_rate(condition: Column | str) -> Column:
        return sqrt(count_if(condition) / count("*"))

    mode_changed = col("autopilot_engaged") != col("previous_autopilot_engaged")
    is_speed_stuck = (speed > 0) & (speed == col("previous_speed_mph"))
    valid_speed = when(~is_true(continues_trip & is_speed_stuck), speed)
    return (
        events.withColumn("excess_m", when(continues_trip, distance_error_m))
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("event_count"),
            bool_or(any_of(mining_rules().values())).alias("meets_mining_rule"),
            log1p(seconds_between(F.min("ts"), F.max("ts"))).alias("duration"),
            avg(valid_speed).alias("mean_speed"),
            stddev_samp(valid_speed).alias("speed_spread"),
            stddev_samp(accel).alias("accel_spread"),
            sqrt_rate("hard_brake").alias("hard_braking"),
            sqrt_rate("disengagement").alias("disengaging"),
            sqrt_rate(continues_trip & mode_changed).alias("mode_switching"),
            sqrt_rate(continues_trip & is_speed_stuck).alias("frozen_speed"),
            log1p(avg(when(is_finite("excess_m"), col("excess_m")))).alias(
                "position_mismatch"
            ),
        )
    )


def _compute_mean_and_covariance(
    trips: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the features' mean vector and covariance matrix in a single aggregation."""
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    means, pair_covariances = trips.selectExpr(
        f"array({', '.join(f'avg({feature})' for feature in features)})",
        f"array({', '.join(f'covar_pop({features[i]}, {features[j]})' for i, j in pairs)})",
    ).first()
    covariance = np.zeros((len(features), len(features)))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = pair_covariance or 0.0
    return np.array([mean or 0.0 for mean in means]), covariance


def _with_mahalanobis_distance(
    trips: DataFrame, features: Sequence[str], means: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Add the z-scores `z`, weighted by each trip's `evidence`, and their Mahalanobis `distance`."""
    stddevs = np.sqrt(covariance.diagonal())
    stddevs = np.where(stddevs > 1e-9, stddevs, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    whitening = (eigenvectors / np.sqrt(eigenvalues.clip(min=0) + _RIDGE)).T

    z_score_exprs = (
        f"zeroifnull(({feature} - {mean}D) / {stddev}D) * evidence"
        for feature, mean, stddev in zip(features, means, stddevs)
    )
    squared_terms = (
        f"pow({' + '.join(f'z[{i}] * {weight}D' for i, weight in enumerate(weights))}, 2)"
        for weights in whitening
    )
    standardized = trips.withColumn("z", expr(f"array({', '.join(z_score_exprs)})"))
    return standardized.withColumn(
        "distance", expr(f"sqrt({' + '.join(squared_terms)})")
    )


def _with_anomaly_score(
    trips: DataFrame,
    features: Sequence[str],
    score_col: str,
    top_feature_col: str,
    inlier_threshold: float,
) -> DataFrame:
    """Add the Mahalanobis distance from the inliers, the most extreme feature, and its z-score."""
    means, overall_covariance = _compute_mean_and_covariance(trips, features)
    inliers = _with_mahalanobis_distance(
        trips, features, means, overall_covariance
    ).filter(col("distance") <= inlier_threshold)
    means, inlier_covariance = _compute_mean_and_covariance(inliers, features)

    # A feature that varies only in outliers keeps 10% of its stddev, so its z-score stays finite.
    scored = _with_mahalanobis_distance(
        trips, features, means, inlier_covariance + 0.01 * overall_covariance
    )
    abs_z_scores = transform("z", lambda value: F.abs(value))
    top_position = array_position(abs_z_scores, array_max(abs_z_scores)).cast("int")
    return scored.select(
        *trips.columns,
        col("distance").alias(score_col),
        element_at(lit(list(features)), top_position).alias(top_feature_col),
        element_at("z", top_position).alias(f"{top_feature_col}_z"),
    )


def score_trip_anomalies(
    silver: DataFrame, prior_events: float = 5.0, inlier_threshold: float = 5.0
) -> DataFrame:
    """Rank all trips by their driving `anomaly_score` and add a separate `sensor_score`.

    The baseline is fitted on all trips, then refitted on those scoring at most `inlier_threshold`,
    so that outliers cannot mask themselves by inflating the covariance. `prior_events` is a
    pseudo-count that shrinks z-scores toward zero, down-weighting trips with few events.
    """
    shrinkage_weight = col("event_count") / (col("event_count") + prior_events)
    trips = materialize(
        extract_trip_features(silver).withColumn("evidence", shrinkage_weight)
    )
    trips = _with_anomaly_score(
        trips, DRIVING_FEATURES, "anomaly_score", "main_trait", inlier_threshold
    )
    trips = _with_anomaly_score(
        trips, SENSOR_FEATURES, "sensor_score", "sensor_trait", inlier_threshold
    )
    trip_scores = trips.drop("evidence", *DRIVING_FEATURES, *SENSOR_FEATURES)
    return global_rank(trip_scores, desc("anomaly_score"), *TRIP_KEY)
