"""Business thresholds. Operators take them as arguments; the values here are the defaults."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

PASS, WARN, FAIL = STATUSES = ("pass", "warn", "fail")

# Fields that every event must have.
REQUIRED_FIELDS = ("event_id", "vehicle_id", "ts", "speed_mph")


class Signal(NamedTuple):
    """A measured field, its inclusive valid range and the decimal places that devices report."""

    name: str
    low: float
    high: float
    decimals: int


# Physical limits of speed and acceleration, and the bounding box of the service area.
SPEED = Signal("speed_mph", 0.0, 120.0, 2)
ACCEL = Signal("accel", -10.0, 10.0, 2)
LAT = Signal("lat", 37.70, 37.83, 6)
LON = Signal("lon", -122.52, -122.36, 6)
SIGNALS = (SPEED, ACCEL, LAT, LON)

# Rounding coordinates to this many decimal places gives grid cells of about 110 metres.
GRID_DECIMALS = 3
# Acceleration strictly below this threshold counts as a hard brake.
HARD_BRAKE_BELOW = -4.0
# A gap longer than this between a vehicle's events ends its trip.
TRIP_GAP_SECONDS = 300
# The only weather condition that does not count as poor.
FAIR_WEATHER = "clear"


@dataclass(frozen=True)
class ScenarioRules:
    """Criteria for flagging an event for review."""

    slippery_weather: tuple[str, ...] = ("rain", "snow")
    high_speed_mph: float = 65.0


class Thresholds(NamedTuple):
    """Warning and failure thresholds for a metric."""

    warn: float
    fail: float


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for detecting anomalies against a baseline of prior runs."""

    # The baseline covers up to `window` prior runs and requires at least `min_runs`.
    window: int = 10
    min_runs: int = 3
    # Volume: the fraction of rows missing, or the number of standard deviations below the mean.
    volume_shortfall: Thresholds = Thresholds(0.15, 0.30)
    volume_deviations: Thresholds = Thresholds(1.5, 2.0)
    # Freshness: the age of the latest event.
    lag_seconds: Thresholds = Thresholds(12 * 3600, 24 * 3600)
    # Drift: the relative change from the mean. The value must also be an outlier, measured either
    # in interquartile ranges outside the quartiles or in standard deviations.
    drift_move: Thresholds = Thresholds(0.5, 1.0)
    drift_spreads: Thresholds = Thresholds(1.5, 3.0)
    drift_deviations: Thresholds = Thresholds(2.0, 3.0)
    # Dropout: the failure threshold for the fraction of the previous roster that is missing.
    dropout_share: float = 0.10
