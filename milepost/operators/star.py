"""The star schema: four dimensions and a fact table with one row per event."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, grouping, lit, struct
from pyspark.sql.types import StructType

from milepost import schemas
from milepost.functions.clock import day_part, hour_of_day, utc_date
from milepost.functions.measures import miles_driven
from milepost.functions.predicates import all_not_null
from milepost.functions.text import vehicle_model
from milepost.operators.joins import lookup_join, union_all, null_safe_anti_join
from milepost.operators.ordering import number_rows, surrogate_key
from milepost.operators.timeline import (
    SKEW_THRESHOLD_EVENTS,
    SLICE,
    build_tracks,
    with_previous,
)

FACT_TABLE = "fact_drive_events"


def time_attributes(rows: DataFrame, ts: str) -> DataFrame:
    """Add the UTC `hour`, `day` and `time_of_day` of a timestamp column."""
    return rows.withColumns(
        {"hour": hour_of_day(ts), "day": utc_date(ts), "time_of_day": day_part(ts)}
    )


def _vehicle_attributes(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {
            "model": vehicle_model("vehicle_id"),
            "valid_from": col("first_seen"),
            "valid_to": lit(None).cast(schemas.TIMESTAMP),
            "is_current": lit(True),
        }
    )


@dataclass(frozen=True, eq=False)
class Dimension:
    """Defines how a dimension is derived from silver and joined to the fact table."""

    name: str
    key: str
    # Maps each natural key column to its source column in silver.
    natural_key: Mapping[str, str]
    schema: StructType
    # Adds the attribute columns to the members. Its input includes a `first_seen` timestamp.
    attributes: Callable[[DataFrame], DataFrame] = lambda members: members

    def describe(self, members: DataFrame) -> DataFrame:
        """Map distinct members from silver to dimension columns. The surrogate key is optional."""
        renamed = members.withColumnsRenamed(
            {old: new for new, old in self.natural_key.items()}
        )
        enriched = self.attributes(renamed)
        return enriched.select(
            [name for name in self.schema.names if name in enriched.columns]
        )

    def members(self, silver: DataFrame) -> DataFrame:
        """Return the dimension's rows without surrogate keys."""
        first_seen = F.min("ts").alias("first_seen")
        return self.describe(silver.groupBy(*self.natural_key.values()).agg(first_seen))

    def build(self, silver: DataFrame) -> DataFrame:
        """Build the table. Surrogate keys follow natural key order, so a rebuild may change them."""
        return surrogate_key(self.members(silver), list(self.natural_key), self.key)

    def additions(self, table: DataFrame, silver: DataFrame) -> DataFrame:
        """Return the members missing from `table`, with surrogate keys above its maximum."""
        new_members = null_safe_anti_join(
            self.members(silver), table, list(self.natural_key)
        )
        max_key = table.agg(F.max(self.key)).first()[0] or 0
        return surrogate_key(
            new_members, list(self.natural_key), self.key, start=max_key + 1
        )

    def restated(self, table: DataFrame, silver: DataFrame) -> DataFrame:
        """Rebuild the dimension from `silver`, preserving the keys of members already in `table`."""
        member = struct(*self.natural_key).alias("member")
        keys = table.select(member, self.key)
        existing = self.members(silver).select(member, "*").join(keys, "member")
        return existing.select(self.schema.names).unionByName(
            self.additions(table, silver)
        )

    def current_keys(self, table: DataFrame) -> DataFrame:
        """Return each current row's surrogate key and natural key, using silver's column names."""
        current = (
            table.filter("is_current") if "is_current" in self.schema.names else table
        )
        return self._identities(current)

    def attach_key(
        self, events: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the current surrogate key onto silver events. Null natural keys never match."""
        return lookup_join(
            events, self.current_keys(table), list(self.natural_key.values()), how
        )

    def attach_member(self, fact: DataFrame, table: DataFrame) -> DataFrame:
        """Join the natural key onto fact rows, using silver's column names."""
        return lookup_join(fact, self._identities(table), [self.key])

    def _identities(self, table: DataFrame) -> DataFrame:
        return table.select(self.key, *self.natural_key).toDF(
            self.key, *self.natural_key.values()
        )


VEHICLE = Dimension(
    "dim_vehicle",
    "vehicle_key",
    {"vehicle_id": "vehicle_id"},
    schemas.DIM_VEHICLE,
    _vehicle_attributes,
)
TIME = Dimension(
    "dim_time",
    "time_key",
    {"hour_ts": "ts_hour"},
    schemas.DIM_TIME,
    partial(time_attributes, ts="hour_ts"),
)
WEATHER = Dimension(
    "dim_weather", "weather_key", {"condition": "weather"}, schemas.DIM_WEATHER
)
LOCATION = Dimension(
    "dim_location",
    "location_key",
    {name: name for name in schemas.LOCATION_BUCKET_COLUMNS},
    schemas.DIM_LOCATION,
)
DIMENSIONS = (VEHICLE, TIME, WEATHER, LOCATION)

Dimensions = Mapping[Dimension, DataFrame]


class Star(NamedTuple):
    """A fact table and the dimension tables that its foreign keys reference."""

    fact: DataFrame
    dimensions: Dimensions

    def with_members(self, *dimensions: Dimension) -> DataFrame:
        """Join the natural keys of the given dimensions onto the fact table."""
        events = self.fact
        for dimension in dimensions:
            events = dimension.attach_member(events, self.dimensions[dimension])
        return events


def derive_dimensions(silver: DataFrame) -> Dimensions:
    """Build all four dimensions in one scan and one sort, matching `Dimension.build` for each."""
    grouping_sets = {dim: list(dim.natural_key.values()) for dim in DIMENSIONS}
    columns = [name for names in grouping_sets.values() for name in names]
    dim_index = sum(
        i * (1 - grouping(names[0])) for i, names in enumerate(grouping_sets.values())
    )
    members = silver.groupingSets(list(grouping_sets.values()), *columns).agg(
        dim_index.alias("_dimension"), F.min("ts").alias("first_seen")
    )
    keyed = number_rows(
        members, [*map(asc_nulls_last, columns)], "_key", group="_dimension"
    )
    return {
        dim: dim.describe(
            keyed.filter(f"_dimension = {i}").withColumnRenamed("_key", dim.key)
        )
        for i, dim in enumerate(grouping_sets)
    }


def _with_segment_miles(
    silver: DataFrame, vehicles: DataFrame | None, skew_threshold: int
) -> DataFrame:
    events = with_previous(
        build_tracks(silver, crowded_events=skew_threshold), vehicles=vehicles
    )
    return events.drop(SLICE).withColumn(
        "miles_segment", miles_driven(col("gap_seconds"))
    )


def miles_segment(silver: DataFrame) -> DataFrame:
    """Add `miles_segment`: the event's speed times the `gap_seconds` since the previous event.

    Gaps are not capped, so parked time counts as driving at the next reading's speed. An event
    with a null `vehicle_id` or `ts` gets a null gap and 0 miles.
    """
    untracked = silver.filter(~all_not_null("vehicle_id", "ts")).withColumn(
        "miles_segment", lit(0.0)
    )
    return union_all(
        [_with_segment_miles(silver, None, SKEW_THRESHOLD_EVENTS), untracked]
    )


def complete_events(silver: DataFrame) -> DataFrame:
    """Keep the events eligible for the fact table: those with a natural key for every dimension."""
    return silver.filter(
        all_not_null("vehicle_id", "ts", "weather", *schemas.LOCATION_BUCKET_COLUMNS)
    )


def drive_events(
    silver: DataFrame,
    vehicles: DataFrame | None = None,
    skew_threshold: int = SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """Return fact rows with their natural keys, for analyses that need no stored star schema.

    Mileage is computed before filtering, because an incomplete event still ends the previous
    segment. The columns of `vehicles` are joined in as described in `with_previous`.
    """
    return complete_events(_with_segment_miles(silver, vehicles, skew_threshold))


def with_surrogate_keys(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Convert `drive_events` output to fact rows, looking up any missing surrogate key columns."""
    for dimension, table in dimensions.items():
        if dimension.key not in events.columns:
            events = dimension.attach_key(events, table)
    return events.select(*schemas.FACT.names)


def fact_drive_events(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the fact table.

    The vehicle dimension grows with the data, so it is joined in the mileage step to avoid another
    shuffle of the events.
    """
    events = drive_events(silver, VEHICLE.current_keys(dimensions[VEHICLE]))
    return with_surrogate_keys(events.filter(all_not_null(VEHICLE.key)), dimensions)
