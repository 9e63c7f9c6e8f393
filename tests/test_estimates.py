"""Tests that validate sketches and models against brute-force results and held-out data."""

import random
from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from milepost.models.bootstrap import compute_bootstrap_intervals
from milepost.models.forecast import forecast_hourly_volume
from milepost.models.risk import REG_PARAM, RiskModel, compute_odds_ratios
from milepost.models.styles import STYLE_FEATURES, cluster_driving_styles
from milepost.operators.silver import silver_events
from milepost.operators.star import drive_events
from milepost.queries import estimates
from milepost.queries.inputs import TRAINING_CUTOFF, silver
from milepost.queries.safety import safety_bootstrap_intervals
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    column,
    make_event,
    frame,
    collect_records,
    sql,
)


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def _make_silver(spark, rows):
    return silver_events(frame(spark, rows))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = sql(
        tables,
        """SELECT weather, signal, list(value ORDER BY value) AS ordered
           FROM ${dedup_events} UNPIVOT (value FOR signal IN (speed_mph, accel))
           WHERE isfinite(value) GROUP BY ALL""",
    )
    values_by_group = {
        (row["weather"], row["signal"]): row["ordered"]
        for row in collect_records(groups)
    }
    actual = collect_records(estimates.approx_signal_quantiles(spark, tables))
    assert len(actual) == 6 * len(values_by_group)
    for row in actual:
        values = values_by_group[row["weather"], row["signal"]]
        quantile = row["percent"] / 100
        assert row["value_count"] == len(values) and row["value"] in values
        assert bisect_left(values, row["value"]) <= (quantile + 0.001) * len(values) + 1
        assert (
            bisect_right(values, row["value"]) >= (quantile - 0.001) * len(values) - 1
        )


def test_approx_coverage_is_within_five_percent(spark, tables):
    expected = sql(
        tables,
        """WITH visits AS (
               SELECT DISTINCT ts::DATE AS seen, vehicle_id,
                      row(round(lat * 1000) + 0, round(lon * 1000) + 0) AS cell
               FROM telemetry WHERE COLUMNS(['vehicle_id', 'ts', 'lat', 'lon']) IS NOT NULL
           )
           SELECT day,
                  count(DISTINCT vehicle_id) FILTER (seen = day) AS vehicles,
                  count(DISTINCT cell) FILTER (seen = day) AS cells,
                  count(DISTINCT (vehicle_id, cell)) FILTER (seen = day) AS vehicle_cells,
                  count(DISTINCT vehicle_id) AS vehicles_7d,
                  count(DISTINCT cell) AS cells_7d,
                  count(DISTINCT (vehicle_id, cell)) AS vehicle_cells_7d
           FROM (SELECT DISTINCT seen AS day FROM visits)
           JOIN visits ON seen BETWEEN day - 6 AND day
           GROUP BY day ORDER BY day""",
    )
    actual = collect_records(
        estimates.approx_fleet_coverage(spark, tables).orderBy("day")
    )
    for actual_row, expected_row in zip(actual, collect_records(expected), strict=True):
        assert actual_row.pop("day") == expected_row.pop("day")
        assert actual_row == pytest.approx(expected_row, rel=0.05, abs=2)


def _assert_near_true_percentiles(row, counts, miles):
    weights = np.random.default_rng(0).multinomial(
        len(miles), [1 / len(miles)] * len(miles), 20000
    )
    rates = 1000 * (weights @ counts) / (weights @ miles)
    assert 0.005 <= (rates < row["rate_low"]).mean() <= 0.06
    assert 0.94 <= (rates < row["rate_high"]).mean() <= 0.995


def test_bootstrap_intervals(spark, tables):
    actual = safety_bootstrap_intervals(spark, tables).toArrow()
    vehicles = sql(
        tables,
        """SELECT slice_dimension, slice_value, vehicle_id,
                  count(*) FILTER (disengagement) AS k, sum(autopilot_segment) AS miles
           FROM ${sliced_events} WHERE ts IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    expected_rates = sql(
        tables,
        """SELECT slice_dimension, slice_value, intervention_rate_per_1k
           FROM ${metric_safety} WHERE intervention_rate_per_1k IS NOT NULL""",
    )
    assert_same_rows(actual.select(expected_rates.column_names), expected_rates)

    slices = vehicles.set_index("vehicle_id").groupby(
        ["slice_dimension", "slice_value"]
    )
    for row in collect_records(actual):
        slice_totals = slices.get_group((row["slice_dimension"], row["slice_value"]))
        slice_totals = slice_totals[["k", "miles"]].reindex(
            vehicles.vehicle_id.unique(), fill_value=0
        )
        assert row["disengaged_vehicles"] == (slice_totals.k > 0).sum()
        assert row["rate_low"] <= row["rate_high"]
        if row["disengaged_vehicles"] >= 30:
            _assert_near_true_percentiles(
                row, slice_totals.k.to_numpy(), slice_totals.miles.to_numpy()
            )


def test_bootstrap_resamples_large_fleet_by_vehicle(spark):
    rng = random.Random(2)
    speeds = np.array([rng.uniform(10, 90) for _ in range(2500)])
    counts = np.array([rng.random() < 0.3 for _ in speeds])
    rows = [make_event(-1 - n, 0, f"VH_{n}") for n in range(len(speeds))]
    for n, (speed, disengaged) in enumerate(zip(speeds, counts)):
        rows.append(
            make_event(
                n, 3600, f"VH_{n}", speed_mph=speed, disengagement=bool(disengaged)
            )
        )
    intervals = compute_bootstrap_intervals(drive_events(_make_silver(spark, rows)))
    (overall,) = collect_records(intervals.where("slice_dimension = 'overall'"))
    _assert_near_true_percentiles(overall, counts, speeds)


def test_odds_ratios_match_newton_method_solution(spark, tables):
    training_data = (
        sql(
            tables,
            """SELECT weather != 'clear' AS poor_weather, hard_brake, (speed_mph - 40) / 10 AS speed,
                  1 AS intercept, disengagement
           FROM ${dedup_events}
           WHERE autopilot_engaged AND speed_mph BETWEEN 0 AND 120""",
        )
        .to_pandas()
        .dropna()
        .astype(float)
    )
    labels = training_data.pop("disengagement").to_numpy()
    features = training_data.to_numpy()
    weights = np.zeros(4)
    ridge = np.diag([2 * REG_PARAM] * 3 + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)

    actual = estimates.disengagement_odds_model(spark, tables).collect()
    ratios = {row.term: row.odds_ratio for row in actual}
    assert ratios == pytest.approx(dict(zip(training_data, np.exp(weights))), rel=1e-3)
    assert {row[2:] for row in actual} == {(len(labels), labels.sum())}


@pytest.mark.parametrize(
    "rows", [[], [make_event(1, 0)], [make_event(1, 0, disengagement=True)]]
)
def test_models_handle_empty_or_single_class_training_data(spark, rows):
    events = _make_silver(spark, rows)
    assert column(compute_odds_ratios(events), "odds_ratio") == [None] * 4
    (risk,) = column(
        RiskModel.train(events).score(_make_silver(spark, [make_event(2, 0)])), "risk"
    )
    assert 0 < risk < 1


def _auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_risk_scores_outperform_heuristic_baseline_on_holdout(spark, medium_tables):
    events = (
        silver(spark, medium_tables).where("autopilot_engaged").toArrow().to_pandas()
    )
    train = events[events.ts < TRAINING_CUTOFF]
    holdout = events[events.ts >= TRAINING_CUTOFF]
    scores = (
        estimates.disengagement_risk_scores(spark, medium_tables).toArrow().to_pandas()
    )
    scored = holdout.merge(scores, on="event_id", validate="one_to_one")
    assert len(scored) == len(holdout) == len(scores)
    assert (scored.label == scored.disengagement.eq(True)).all()

    baseline = np.where(scored.weather == "clear", 1, 4) * np.where(
        scored.hard_brake.eq(True), 5, 1
    )
    assert _auc(scored.risk, scored.label) > _auc(pd.Series(baseline), scored.label)
    assert 0.5 < scored.risk.mean() / train.disengagement.eq(True).mean() < 2


def test_risk_model_scores_all_edge_case_events_without_label_leakage(
    spark, odd_tables, folder
):
    events = silver(spark, odd_tables)
    model = RiskModel.train(events)
    model.save(folder)
    scores = model.score(events).drop("label")
    risks = column(scores, "risk")
    assert len(risks) == events.count() and all(0 < risk < 1 for risk in risks)
    flipped = events.withColumn("disengagement", ~col("disengagement"))
    assert_same_rows(RiskModel.load(spark, folder).score(flipped).drop("label"), scores)


def _within_cluster_sum_of_squares(points, labels):
    groups = (points[labels == label] for label in set(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def _candidate_clusterings(points):
    """Yield every clustering of up to 9 points, or the results of 300 k-means restarts for more."""
    if len(points) <= 9:
        yield from (
            np.array([0, *rest]) for rest in product(range(3), repeat=len(points) - 1)
        )
        return
    rng = np.random.default_rng(0)
    for _ in range(300):
        centroids = rng.choice(points, 3, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        yield labels


def test_driving_style_clusters_are_near_optimal(spark, tables):
    actual = estimates.driving_style_clusters(spark, tables).toArrow()
    expected_features = sql(
        tables,
        """SELECT vehicle_id, avg(speed_mph) AS mean_speed, stddev_pop(accel) AS accel_std,
                  avg((hard_brake IS TRUE)::INT) AS hard_brake_share,
                  avg((autopilot_engaged IS TRUE)::INT) AS autopilot_share
           FROM ${dedup_events}
           WHERE vehicle_id NOTNULL AND speed_mph BETWEEN 0 AND 120 AND accel BETWEEN -10 AND 10
           GROUP BY vehicle_id""",
    )
    assert_same_rows(actual.drop_columns("cluster"), expected_features)
    features = actual.select(STYLE_FEATURES).to_pandas().to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    best_cost = min(
        _within_cluster_sum_of_squares(points, labels)
        for labels in _candidate_clusterings(points)
    )
    assert (
        _within_cluster_sum_of_squares(points, actual["cluster"].to_numpy())
        <= 1.02 * best_cost
    )
    assert_same_rows(
        cluster_driving_styles(silver(spark, tables).repartition(5)), actual
    )


@pytest.mark.parametrize(
    ("speeds", "styles"), [([], 0), ([30.0] * 4, 1), ([30.0, 60.0], 2)]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, speeds, styles):
    events = [
        make_event(n, 0, f"VH_{n}", speed_mph=speed) for n, speed in enumerate(speeds)
    ]
    clusters = column(cluster_driving_styles(_make_silver(spark, events)), "cluster")
    assert len(clusters) == len(speeds) and len(set(clusters)) == styles


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, medium_tables):
    actual = estimates.hourly_volume_forecast(spark, medium_tables).toArrow()
    expected = sql(
        medium_tables,
        """SELECT hour, count(*) FILTER (ts_hour = hour) AS actual,
                  count(*) FILTER (ts::DATE BETWEEN '2025-03-07' AND '2025-03-13') / 7 AS naive
           FROM range(TIMESTAMPTZ '2025-03-14', TIMESTAMPTZ '2025-03-17', INTERVAL 1 HOUR) h(hour)
           LEFT JOIN ${silver_events} ON hour(ts) = hour(hour)
           GROUP BY hour""",
    )
    assert_same_rows(actual.drop_columns("forecast"), expected)
    hours = actual.to_pandas()
    mae = hours[["forecast", "naive"]].sub(hours.actual, axis=0).abs().mean()
    assert mae.forecast <= 1.15 * mae.naive


def test_forecast_ignores_outages_and_events_after_cutoff(spark):
    noon_offsets = [day * DAY + DAY / 2 for day in (-5, -4, -3, -1) for _ in range(6)]
    rows = [
        make_event(n, seconds)
        for n, seconds in enumerate([*noon_offsets, *[60] * 40, None])
    ]
    hours = collect_records(
        forecast_hourly_volume(_make_silver(spark, rows), at(0), 24).orderBy("hour")
    )
    assert [hour["forecast"] for hour in hours] == pytest.approx(
        [0] * 12 + [6] + [0] * 11
    )
    assert (hours[0]["actual"], hours[12]["naive"]) == (40, pytest.approx(24 / 7))
    assert (
        column(forecast_hourly_volume(_make_silver(spark, []), at(0)), "forecast")
        == [0] * 72
    )


def test_forecast_uses_full_history_but_ignores_outlier_timestamp(spark):
    def forecast_first_hour(daily_counts):
        offsets = [
            day * DAY for day, count in daily_counts.items() for _ in range(count)
        ]
        events = _make_silver(
            spark, [make_event(n, seconds) for n, seconds in enumerate(offsets)]
        )
        return column(forecast_hourly_volume(events, at(0), 1), "forecast")[0]

    history = {day: 10 + day % 5 for day in range(-45, 0)}
    baseline = forecast_first_hour(history)
    assert forecast_first_hour({**history, -40: 14}) > baseline
    assert forecast_first_hour({**history, -9000: 1}) == pytest.approx(baseline)


def test_forecast_does_not_treat_frequently_empty_hours_as_outages(spark):
    daily_counts = {-5: 40, -4: 0, -3: 20, -2: 0, -1: 40}
    offsets = [day * DAY for day, count in daily_counts.items() for _ in range(count)]
    events = _make_silver(
        spark, [make_event(n, seconds) for n, seconds in enumerate(offsets)]
    )
    assert column(forecast_hourly_volume(events, at(0), 1), "forecast") == [
        pytest.approx(20, 0.01)
    ]
