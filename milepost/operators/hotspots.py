"""Clustering across adjacent grid cells: spatial hotspots and spatiotemporal incidents."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    struct,
)

from milepost.functions.clock import period_index, seconds_between
from milepost.functions.geo import grid_index, is_valid_coordinate
from milepost.functions.predicates import is_finite, all_not_null
from milepost.operators.components import with_component
from milepost.operators.joins import salted_join
from milepost.operators.ordering import number_rows
from milepost.schemas import LOCATION_BUCKET_COLUMNS
from milepost.sources.scratch import materialize

_GRID = ["north", "east"]


def _with_grid_indices(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            axis: grid_index(bucket)
            for axis, bucket in zip(_GRID, LOCATION_BUCKET_COLUMNS)
        }
    )


def _adjacent_pairs(bins: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return each pair of bins at most 1 apart on all `axes` once, as `here` and `there`.

    Each bin finds its fixed number of neighbours through an equi-join. `there` never precedes
    `here` on the first axis.
    """
    offsets = [list(offset) for offset in product((-1, 0, 1), repeat=len(axes))]
    offsets = offsets[len(offsets) // 2 + 1 :]
    shifted_axes = [
        (col(axis) + col("step")[i]).alias(axis) for i, axis in enumerate(axes)
    ]
    candidates = bins.select(
        *axes, struct("*").alias("here"), explode(lit(offsets)).alias("step")
    ).select(*shifted_axes, "here")
    return candidates.join(bins.select(*axes, struct("*").alias("there")), list(axes))


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        col("here.node").alias("source"), col("there.node").alias("target")
    )


def hotspot_regions(clusters: DataFrame) -> DataFrame:
    """Merge adjacent hotspot cells (those with at least the mean count) into regions.

    `clusters` has a `disengagement_count` per cell. Each region is identified by its first cell.
    """
    clusters = materialize(
        clusters.select(*LOCATION_BUCKET_COLUMNS, "disengagement_count")
    )
    mean_count = clusters.agg(avg("disengagement_count")).first()[0]
    hotspots = _with_grid_indices(
        number_rows(
            clusters.filter(col("disengagement_count") >= mean_count),
            LOCATION_BUCKET_COLUMNS,
            "node",
        )
    )
    valid_nodes = hotspots.filter(is_finite("north") & is_finite("east")).select(
        "node", *_GRID
    )
    cells = materialize(
        with_component(hotspots, _edges(_adjacent_pairs(valid_nodes, _GRID))).drop(
            *_GRID
        )
    )
    regions = cells.groupBy("component").agg(
        min_by("lat_bucket", "node").alias("region_lat"),
        min_by("lon_bucket", "node").alias("region_lon"),
        count("*").alias("region_cells"),
        F.sum("disengagement_count").alias("region_disengagements"),
    )
    return salted_join(cells, regions, ["component"]).drop("component", "node")


def incident_groups(silver: DataFrame, link_seconds: int = 60) -> DataFrame:
    """Cluster hard brakes and disengagements into incidents using connected components.

    Two events are linked when they are in the same or adjacent cells and at most `link_seconds`
    apart. To avoid pairwise comparison, events are binned by cell and `link_seconds` period. All
    events in a bin are linked, and two adjacent bins are linked if and only if the later bin's
    first event is at most `link_seconds` after the earlier bin's last.
    """
    axes = ["period", *_GRID]
    is_incident_event = (col("hard_brake") | col("disengagement")) & all_not_null(
        "event_id", "ts"
    )
    events = materialize(
        _with_grid_indices(silver.filter(is_incident_event & is_valid_coordinate()))
        .withColumn("period", period_index("ts", link_seconds))
        .select("event_id", "vehicle_id", "ts", *axes)
    )
    bins = materialize(
        events.groupBy(*axes).agg(
            F.min("event_id").alias("node"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    is_linked = seconds_between("here.last_ts", "there.first_ts") <= link_seconds
    bin_components = with_component(
        bins, _edges(_adjacent_pairs(bins, axes).filter(is_linked))
    )
    bin_components = materialize(bin_components.select(*axes, "component"))

    incident_events = materialize(salted_join(events, bin_components, axes).drop(*axes))
    incidents = incident_events.groupBy("component").agg(
        F.min("event_id").alias("incident_id"),
        count("*").alias("incident_events"),
        count_distinct("vehicle_id").alias("incident_vehicles"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
    )
    event_components = incident_events.select("event_id", "component")
    return salted_join(event_components, incidents, ["component"]).drop("component")
