"""Logistic regression models of autopilot disengagement: one explanatory, one for scoring events."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    lit,
    log,
    pmod,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.functions.geo import grid_index
from milepost.functions.predicates import in_range, is_true, poor_weather, all_not_null
from milepost.operators.joins import lookup_join
from milepost.operators.repair import hard_brake_flag
from milepost.rules import SPEED
from milepost.schemas import DOUBLE, STRING, record
from milepost.session import create_local_df
from milepost.sources.scratch import materialize
from milepost.sources.tables import (
    read_table,
    rebuilding,
    require_complete,
    write_table,
)

INTERCEPT = "intercept"
# L2 penalty: the objective is mean log loss plus this times the sum of squared feature coefficients.
REG_PARAM = 0.00005

_NUM_FOLDS = 5
# Pseudocount added to observed and expected disengagements to shrink a location's lift towards 1.
_PRIOR_DISENGAGEMENTS = 2.0
_CELL_KEY = ["north", "east"]
_LIFT_COLUMNS = ("cell_lift", "area_lift")
_COEFFICIENT_SCHEMA = record(term=STRING, coefficient=DOUBLE)
_CELL_LIFT_SCHEMA = record(
    north=DOUBLE, east=DOUBLE, cell_lift=DOUBLE, area_lift=DOUBLE
)


class _LabelCounts(NamedTuple):
    rows: int
    positives: int

    @property
    def both_occur(self) -> bool:
        return 0 < self.positives < self.rows


def _aggregate_weighted_samples(
    events: DataFrame, features: dict[str, Column]
) -> tuple[DataFrame, _LabelCounts]:
    """Aggregate events into one weighted training row per combination of features and label."""
    labelled = events.withColumns(
        {**features, "label": is_true("disengagement").cast("int")}
    )
    samples = materialize(
        labelled.groupBy(*features, "label").agg(F.count("*").alias("weight"))
    )
    counts = samples.agg(F.sum("weight"), F.sum(col("weight") * col("label"))).first()
    return samples, _LabelCounts(*(count or 0 for count in counts))


def _fit_logistic_regression(
    samples: DataFrame, feature_cols: Sequence[str]
) -> dict[str, float]:
    training_df = samples.withColumn("features", array_to_vector(array(*feature_cols)))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 * REG_PARAM,
        standardization=False,
        tol=1e-9,
        maxIter=300,
    )
    model = estimator.fit(training_df)
    return {
        **dict(zip(feature_cols, map(float, model.coefficients))),
        INTERCEPT: model.intercept,
    }


def _condition_features(speed: Column) -> dict[str, Column]:
    return {
        "poor_weather": is_true(poor_weather()).cast("double"),
        "hard_brake": is_true("hard_brake").cast("double"),
        # Centred on a typical speed and scaled to units of 10 mph.
        "speed": zeroifnull((speed - 40) / 10),
    }


def compute_odds_ratios(silver: DataFrame) -> DataFrame:
    """Estimate disengagement odds ratios for poor weather, hard braking and a 10 mph speed increase.

    Uses only autopilot events where all of these are known. The ratios are null unless both label
    classes are present.
    """
    is_complete = all_not_null("disengagement", "hard_brake", "weather") & in_range(
        SPEED
    )
    features = _condition_features(col("speed_mph"))
    samples, label_counts = _aggregate_weighted_samples(
        silver.filter(col("autopilot_engaged") & is_complete), features
    )
    coefficients = (
        _fit_logistic_regression(samples, list(features))
        if label_counts.both_occur
        else {}
    )
    terms = [*features, INTERCEPT]
    return create_local_df(
        silver.sparkSession,
        [
            (
                term,
                math.exp(coefficients[term]) if coefficients else None,
                *label_counts,
            )
            for term in terms
        ],
        "term string, odds_ratio double, training_rows bigint, positive_rows bigint",
    )


def _event_features() -> dict[str, Column]:
    """Return feature columns for driving conditions, speed to the nearest 5 mph, and grid cell."""
    speed = when(in_range(SPEED), rint(col("speed_mph") / 5) * 5)
    cell = {"north": grid_index("lat_bucket"), "east": grid_index("lon_bucket")}
    return {**_condition_features(speed), **cell}


def _count_by_cell_and_fold(samples: DataFrame) -> DataFrame:
    """Count events and disengagements per fold, for each cell and its 3x3 neighbourhood."""
    offsets = lit([[north, east] for north in (-1, 0, 1) for east in (-1, 0, 1)])
    is_centre_cell = (col("step") == lit([0, 0])).cast("int")
    return (
        samples.filter(all_not_null(*_CELL_KEY))
        .groupBy(*_CELL_KEY, "fold")
        .agg(F.sum("weight").alias("n"), F.sum(col("weight") * col("label")).alias("k"))
        .withColumn("step", explode(offsets))
        .withColumns(
            {axis: col(axis) + col("step")[i] for i, axis in enumerate(_CELL_KEY)}
        )
        .groupBy(*_CELL_KEY, "fold")
        .agg(
            *(
                F.sum(col(count_col) * is_centre_cell).alias(f"cell_lift_{count_col}")
                for count_col in "nk"
            ),
            *(F.sum(count_col).alias(f"area_lift_{count_col}") for count_col in "nk"),
        )
    )


@dataclass(frozen=True)
class RiskModel:
    """Predicts disengagement probability from an event's conditions and its location's history."""

    coefficients: dict[str, float]
    # Log lift (observed / expected disengagements) for each cell and its neighbourhood.
    places: DataFrame

    @classmethod
    def train(cls, events: DataFrame) -> RiskModel:
        """Train the model on autopilot events.

        Location lifts are computed out-of-fold during fitting to prevent target leakage, which
        would make location look more predictive than it is.
        """
        fold = pmod(xxhash64("event_id"), lit(_NUM_FOLDS))
        features = _event_features()
        samples, label_counts = _aggregate_weighted_samples(
            hard_brake_flag(events), {**features, "fold": fold}
        )
        base_rate = (label_counts.positives + 0.5) / (label_counts.rows + 1)

        def compute_log_lifts(agg_fn) -> list[Column]:
            return [
                log(
                    (agg_fn(f"{lift}_k") + _PRIOR_DISENGAGEMENTS)
                    / (agg_fn(f"{lift}_n") * base_rate + _PRIOR_DISENGAGEMENTS)
                ).alias(lift)
                for lift in _LIFT_COLUMNS
            ]

        def sum_out_of_fold(count_col: str) -> Column:
            return F.sum(count_col).over(Window.partitionBy(*_CELL_KEY)) - col(
                count_col
            )

        counts = materialize(_count_by_cell_and_fold(samples))
        coefficients = {INTERCEPT: math.log(base_rate / (1 - base_rate))}
        if label_counts.both_occur:
            out_of_fold_lifts = counts.select(
                *_CELL_KEY, "fold", *compute_log_lifts(sum_out_of_fold)
            )
            training_df = samples.join(
                out_of_fold_lifts, [*_CELL_KEY, "fold"], "left"
            ).fillna(0.0, list(_LIFT_COLUMNS))
            condition_cols = [name for name in features if name not in _CELL_KEY]
            coefficients = _fit_logistic_regression(
                materialize(training_df), [*condition_cols, *_LIFT_COLUMNS]
            )
        return cls(
            coefficients, counts.groupBy(*_CELL_KEY).agg(*compute_log_lifts(F.sum))
        )

    def save(self, folder: str) -> None:
        """Save the model to `folder`, overwriting any existing model."""
        spark = self.places.sparkSession
        coefficients_df = create_local_df(
            spark, list(self.coefficients.items()), _COEFFICIENT_SCHEMA
        )
        with rebuilding(spark, folder):
            write_table(coefficients_df, f"{folder}/coefficients")
            write_table(self.places, f"{folder}/places")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        """Load a saved model from `folder`."""
        require_complete(spark, folder)
        coefficients_df = read_table(
            spark, f"{folder}/coefficients", _COEFFICIENT_SCHEMA
        )
        return cls(
            dict(sorted(coefficients_df.collect())),
            read_table(spark, f"{folder}/places", _CELL_LIFT_SCHEMA),
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Return `event_id`, `label` and `risk`. Unknown conditions and locations are neutral."""
        features_df = hard_brake_flag(events).withColumns(_event_features())
        enriched_df = lookup_join(features_df, self.places, _CELL_KEY, "left").fillna(
            0.0, list(_LIFT_COLUMNS)
        )
        log_odds = sum(
            lit(weight) if term == INTERCEPT else col(term) * weight
            for term, weight in self.coefficients.items()
        )
        risk = (1 / (1 + exp(-log_odds))).alias("risk")
        return enriched_df.select(
            "event_id", is_true("disengagement").alias("label"), risk
        )
