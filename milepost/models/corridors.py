"""Detect corridors (frequently travelled stretches of road) and measure autopilot safety on each.

Pairwise trip comparison would be quadratic, so corridors are derived from aggregate traffic. The
map is divided into tiles, and each tile's edges to its neighbours are ranked by trip count. An edge
is kept if it ranks in the top two for both of its tiles. The connected components are the
corridors, which follow the main flow through each junction. Each trip is then assigned to the
corridor with the largest share of its events.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from milepost.functions.geo import is_valid_coordinate
from milepost.functions.intervals import compare_interval_to_baseline, poisson_interval
from milepost.functions.measures import miles_on_autopilot, rate_per_1k, sum_columns
from milepost.functions.predicates import all_not_null
from milepost.operators.components import with_component
from milepost.operators.joins import salted_join
from milepost.operators.ordering import number_rows
from milepost.operators.trips import TRIP_KEY, trip_events
from milepost.sources.scratch import materialize

_TOTAL_COLUMNS = ("event_count", "autopilot_miles", "disengagement_count")


@dataclass(frozen=True)
class _TileGrid:
    """A grid of square tiles, numbered in row-major order from the south-west."""

    degrees: float

    @property
    def width(self) -> int:
        return math.ceil(360 / self.degrees) + 2

    def tile(self, lat: str, lon: str) -> Column:
        row = floor((col(lat) + 90) / self.degrees)
        column = floor((col(lon) + 180) / self.degrees)
        return when(is_valid_coordinate(lat, lon), row * self.width + column)

    def touch(self, tile_a: Column, tile_b: Column) -> Column:
        return F.abs(tile_a - tile_b).isin(
            1, self.width - 1, self.width, self.width + 1
        )

    def south_edge(self, tile: str) -> Column:
        return floor(col(tile) / self.width) * self.degrees - 90

    def west_edge(self, tile: str) -> Column:
        return col(tile) % self.width * self.degrees - 180


class Corridors(NamedTuple):
    """Detected corridors and their trip assignments."""

    # One row per `corridor_id`, busiest first, with its `tile_count` and bounding box.
    extents: DataFrame
    # One row per trip with its totals, nullable `corridor_id` and `share` of events on that corridor.
    trips: DataFrame


def _select_top_edges(visits: DataFrame, min_trips: int) -> DataFrame:
    endpoints = {"source": least("node", "other"), "target": greatest("node", "other")}
    edges = (
        visits.filter(all_not_null("other"))
        .withColumns(endpoints)
        .groupBy(*endpoints)
        .agg(count_distinct(*TRIP_KEY).alias("trips"))
        .filter(col("trips") >= min_trips)
    )
    # A tile has at most eight neighbours, so window partitions stay small.
    rank_window = Window.partitionBy("tile").orderBy(desc("trips"), *endpoints)
    return (
        edges.withColumn("tile", explode(array(*endpoints)))
        .withColumn("choice", row_number().over(rank_window))
        .groupBy(*endpoints)
        .agg(F.max("choice").alias("worse_choice"))
        .filter("worse_choice <= 2")
        .select(*endpoints)
    )


def _aggregate_tile_visits(silver: DataFrame, grid: _TileGrid) -> DataFrame:
    """Aggregate events by trip, tile (`node`) and previous tile if adjacent (`other`)."""
    current_tile = grid.tile("lat", "lon")
    previous_tile = grid.tile("previous_lat", "previous_lon")
    source_tile = when(
        col("continues_trip") & grid.touch(current_tile, previous_tile), previous_tile
    )
    return (
        trip_events(silver, "lat", "lon")
        .groupBy(*TRIP_KEY, current_tile.alias("node"), source_tile.alias("other"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum(miles_on_autopilot("miles")).alias("autopilot_miles"),
            count_if("disengagement").alias("disengagement_count"),
        )
    )


def _compute_corridor_extents(
    tiles: DataFrame, grid: _TileGrid, min_tiles: int
) -> DataFrame:
    """Return bounding boxes of components with at least `min_tiles` tiles, numbered busiest first."""
    south = grid.south_edge("node")
    west = grid.west_edge("node")
    components = tiles.groupBy("component").agg(
        *sum_columns("visits"),
        F.min("node").alias("first_tile"),
        F.count("*").alias("tile_count"),
        F.round(F.min(south), 6).alias("south_lat"),
        F.round(F.min(west), 6).alias("west_lon"),
        F.round(F.max(south) + grid.degrees, 6).alias("north_lat"),
        F.round(F.max(west) + grid.degrees, 6).alias("east_lon"),
    )
    eligible_components = components.filter(col("tile_count") >= min_tiles)
    ranked = number_rows(
        eligible_components, [desc("visits"), "first_tile"], "corridor_id"
    )
    return ranked.drop("visits", "first_tile")


def _assign_trips(
    visits: DataFrame, corridor_tiles: DataFrame, min_share: float
) -> DataFrame:
    sort_key = struct((-col("event_count")).alias("lead"), "corridor_id")
    top_corridors = (
        salted_join(visits, corridor_tiles, ["node"])
        .groupBy(*TRIP_KEY, "corridor_id")
        .agg(*sum_columns("event_count"))
        .groupBy(*TRIP_KEY)
        .agg(
            F.min(sort_key)["corridor_id"].alias("best"),
            F.max("event_count").alias("on_best"),
        )
    )
    share = col("on_best") / col("event_count")
    return (
        visits.groupBy(*TRIP_KEY)
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .join(top_corridors, TRIP_KEY, "left")
        .select(
            *TRIP_KEY,
            *_TOTAL_COLUMNS,
            when(share >= min_share, col("best")).alias("corridor_id"),
            when(share >= min_share, share).alias("share"),
        )
    )


def find_corridors(
    silver: DataFrame,
    tile_degrees: float = 0.004,
    min_trips: int = 2,
    min_tiles: int = 3,
    min_share: float = 0.25,
) -> Corridors:
    """Detect corridors and assign trips to them.

    An edge requires at least `min_trips` trips, and a corridor at least `min_tiles` tiles. A trip
    with less than `min_share` of its events on its top corridor is left unassigned.
    """
    grid = _TileGrid(tile_degrees)
    visits = materialize(_aggregate_tile_visits(silver, grid))
    tiles = (
        visits.filter(all_not_null("node"))
        .groupBy("node")
        .agg(F.count("*").alias("visits"))
    )
    tiles = materialize(with_component(tiles, _select_top_edges(visits, min_trips)))
    extents = _compute_corridor_extents(tiles, grid, min_tiles)
    corridor_tiles = materialize(
        tiles.join(extents.select("component", "corridor_id"), "component")
    )
    trips = materialize(_assign_trips(visits, corridor_tiles, min_share))
    return Corridors(extents.drop("component"), trips)


def compare_corridors(corridors: Corridors, z: float = 1.96) -> DataFrame:
    """Compare each corridor's intervention rate and confidence interval with the fleet rate.

    `versus_fleet` is 'higher' or 'lower' only if the interval excludes the fleet rate. Unassigned
    trips are grouped under a null `corridor_id`, so the totals cover all trips.
    """
    count = col("disengagement_count")
    miles = col("autopilot_miles")
    fleet_rate_value = corridors.trips.agg(
        rate_per_1k(F.sum(count), F.sum(miles))
    ).first()[0]
    fleet_rate = lit(fleet_rate_value).cast("double")
    low, high = (rate_per_1k(bound, miles) for bound in poisson_interval(count, z))
    corridor_stats = corridors.trips.groupBy("corridor_id").agg(
        F.count("*").alias("trip_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        avg("share").alias("mean_share_on_corridor"),
        *sum_columns(*_TOTAL_COLUMNS),
    )
    return corridors.extents.join(corridor_stats, "corridor_id", "right").withColumns(
        {
            "intervention_rate_per_1k": rate_per_1k(count, miles),
            "rate_low": low,
            "rate_high": high,
            "relative_rate": try_divide(rate_per_1k(count, miles), fleet_rate),
            "versus_fleet": compare_interval_to_baseline(low, high, fleet_rate),
        }
    )
