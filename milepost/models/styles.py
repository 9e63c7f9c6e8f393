"""Cluster vehicles into driving styles with k-means.

A single k-means run can converge to a poor local optimum, and restarting Spark ML's KMeans repeats
every pass over the data. This implementation updates many runs in each pass and collects only
their centroids to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    stddev_pop,
    struct,
)

from milepost.functions.predicates import in_range, all_not_null
from milepost.functions.sampling import uniform
from milepost.rules import ACCEL, SPEED
from milepost.sources.scratch import materialize

STYLE_FEATURES = ("mean_speed", "accel_std", "hard_brake_share", "autopilot_share")

Centroids = list[list[float]]


def extract_style_features(silver: DataFrame) -> DataFrame:
    """Compute `STYLE_FEATURES` per vehicle from events with a valid speed and acceleration."""
    return (
        silver.filter(all_not_null("vehicle_id") & in_range(SPEED) & in_range(ACCEL))
        .groupBy("vehicle_id")
        .agg(
            avg("speed_mph").alias("mean_speed"),
            stddev_pop("accel").alias("accel_std"),
            (count_if("hard_brake") / count("*")).alias("hard_brake_share"),
            (count_if("autopilot_engaged") / count("*")).alias("autopilot_share"),
        )
    )


def _standardize_features(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return the features as an array of z-scores, using 0 for any that vary only by rounding error."""
    moments = df.agg(
        *(array(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    return array(
        *(
            (col(name) - mean) / stddev if stddev > 1e-12 * abs(mean) else lit(0.0)
            for name, (mean, stddev) in zip(feature_cols, moments)
        )
    )


def _assign_clusters(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and run (`start`), with the nearest `cluster` and squared `distance`."""
    clusters = range(len(runs[0]))
    axes = range(len(runs[0][0]))
    distances_sql = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - centres[{cluster}][{axis}], 2)" for axis in axes
        )
        for cluster in clusters
    )
    centroids = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    min_distance = array_min("distances")
    return (
        points.select("*", posexplode(centroids).alias("start", "centres"))
        .withColumn("distances", expr(f"array({distances_sql})"))
        .withColumn("distance", min_distance)
        .withColumn(
            "cluster", (array_position("distances", min_distance) - 1).cast("int")
        )
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> list[Centroids]:
    """Seed each run with k-means++, sampling centroids in proportion to squared distance."""
    runs: list[Centroids] = [[] for _ in range(num_runs)]
    weighted_points = points.withColumns(
        {"start": explode(sequence(lit(0), lit(num_runs - 1))), "distance": lit(1.0)}
    )
    for cluster in range(num_clusters):
        sampling_key = col("distance") / -log(
            uniform(seed, lit(cluster), "start", "vehicle_id")
        )
        sampled_point = max_by("point", struct(sampling_key, "vehicle_id"))
        for run, point in weighted_points.groupBy("start").agg(sampled_point).collect():
            runs[run].append(point)
        weighted_points = _assign_clusters(points, runs)
    return runs


def _fit_kmeans(points: DataFrame, runs: list[Centroids], max_iter: int) -> Centroids:
    """Apply Lloyd's algorithm to all runs until the best converges, and return its centroids."""
    mean = array(*(avg(col("point")[axis]) for axis in range(len(runs[0][0]))))
    best_cost = math.inf
    for _ in range(max_iter):
        costs = [0.0] * len(runs)
        cluster_stats = (
            _assign_clusters(points, runs)
            .groupBy("start", "cluster")
            .agg(mean, F.sum("distance"))
        )
        for run, cluster, centroid, cost in sorted(cluster_stats.collect()):
            runs[run][cluster] = centroid
            costs[run] += cost
        previous_cost, best_cost = best_cost, min(costs)
        if best_cost >= previous_cost * (1 - 1e-4):
            break
    # Break near-ties by run order so that floating-point summation order cannot affect the choice.
    return next(
        centroids
        for centroids, cost in zip(runs, costs)
        if cost <= best_cost * (1 + 1e-9)
    )


def cluster_driving_styles(
    silver: DataFrame,
    num_clusters: int = 3,
    num_runs: int = 48,
    max_iter: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return each vehicle's features and `cluster`. Clusters are numbered from slowest to fastest."""
    features_df = materialize(extract_style_features(silver))
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    points = features_df.withColumn(
        "point", _standardize_features(features_df, STYLE_FEATURES)
    )
    centroids = _fit_kmeans(
        points, _init_centroids(points, num_clusters, num_runs, seed), max_iter
    )
    return _assign_clusters(points, [sorted(centroids)]).select(
        *features_df.columns, "cluster"
    )
