"""Geospatial expressions for grid snapping, distances and hexagonal binning."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    hypot,
    radians,
    rint,
    signum,
    sin,
    sqrt,
    struct,
    when,
)

from milepost.rules import GRID_DECIMALS

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
METRES_PER_MILE = 1609.344


def snap_to_grid(coord_col: str, decimals: int = GRID_DECIMALS) -> Column:
    """Round a coordinate to the grid, with ties rounded away from zero.

    Spark's decimal rounding converts every value to a string. `rint` is a single instruction, and
    only ties need correcting because it rounds half to even.
    """
    scale = 10.0**decimals
    scaled = col(coord_col) * scale
    nearest = rint(scaled)
    rounded = when(F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) * 0.5)
    # Adding zero normalizes -0.0 to 0.0, so each cell has a single representation.
    return rounded.otherwise(nearest) / scale + 0.0


def grid_index(bucket_col: str, decimals: int = GRID_DECIMALS) -> Column:
    """Convert a snapped coordinate to a cell index, so adjacent cells differ by exactly 1."""
    return rint(col(bucket_col) * 10.0**decimals)


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that latitude and longitude are in range; NaN and infinities are invalid."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine great-circle distance in metres, which is accurate at short range."""
    sin_lat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_lon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        sin_lat * sin_lat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_lon * sin_lon
    )
    # Rounding can push antipodal points just above 1. Avoid `least`, which would turn null into 1.
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_M)


@dataclass(frozen=True)
class HexGrid:
    """Pointy-top hexagonal grid in axial coordinates, on a city-scale planar projection."""

    radius_m: float = 150.0
    origin_lat: float = 37.765
    origin_lon: float = -122.44

    @property
    def _column_m(self) -> float:
        return self.radius_m * math.sqrt(3)

    @property
    def _row_m(self) -> float:
        return self.radius_m * 1.5

    @property
    def _metres_per_degree_east(self) -> float:
        return METRES_PER_DEGREE * math.cos(math.radians(self.origin_lat))

    def locate(self, lat: str, lon: str) -> Column:
        """Return a struct with the nearest cell's `q` and `r`; ties go to the larger q, then r."""
        x = (col(lon) - self.origin_lon) * self._metres_per_degree_east
        y = (col(lat) - self.origin_lat) * METRES_PER_DEGREE

        def find_nearest_in_row(r: Column) -> Column:
            q = floor(x / self._column_m - r / 2 + 0.5)
            distance = hypot(x - (q + r / 2) * self._column_m, y - r * self._row_m)
            return struct((-distance).alias("closeness"), q.alias("q"), r.alias("r"))

        row_below = floor(y / self._row_m)
        return greatest(
            find_nearest_in_row(row_below), find_nearest_in_row(row_below + 1)
        )

    def center_lat(self, r: str) -> Column:
        """Return the latitude of a hexagon's centre."""
        return col(r) * self._row_m / METRES_PER_DEGREE + self.origin_lat

    def center_lon(self, q: str, r: str) -> Column:
        """Return the longitude of a hexagon's centre."""
        x = (col(q) + col(r) / 2) * self._column_m
        return x / self._metres_per_degree_east + self.origin_lon
