"""Erase vehicles from a warehouse, leaving it as if their events had never been ingested."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from milepost.errors import IncompleteTableError, VerificationError
from milepost.operators.gates import check_references
from milepost.operators.joins import (
    lookup_join,
    sparse_lookup_join,
    union_all,
    union_with_label,
)
from milepost.operators.safety import daily_safety, vehicle_day_totals
from milepost.operators.scenarios import rank_scenarios
from milepost.operators.silver import silver_events, with_date
from milepost.operators.star import (
    DIMENSIONS,
    FACT_TABLE,
    VEHICLE,
    WEATHER,
    Dimension,
    Star,
    fact_drive_events,
)
from milepost.plans.incremental import (
    DAILY_SAFETY_TABLE,
    MILEAGE_CHANGES_TABLE,
    VEHICLE_DAYS_TABLE,
)
from milepost.plans.publishing import METRIC_TABLE, build_dashboard, ordered_metric
from milepost.plans.warehouse import Warehouse, is_outdated, read_silver, read_star
from milepost.session import run_concurrently
from milepost.sources.bronze import read_bronze
from milepost.sources.daily_table import distinct_dates, in_dates
from milepost.sources.files import Location
from milepost.sources.replacement import StagedOverwrite, partition_columns
from milepost.sources.scratch import materialize_parquet, temporary_folder
from milepost.sources.tables import NULL_PARTITION


@dataclass(frozen=True)
class _ErasureTargets:
    """The vehicle IDs to erase, and the IDs of events with any record from those vehicles."""

    vehicles: DataFrame
    events: DataFrame

    def _flagged(self, df: DataFrame) -> DataFrame:
        for keys in (self.vehicles, self.events):
            key_name, key_type = keys.dtypes[0]
            join_key = (
                col(key_name) if key_name in df.columns else lit(None)
            ).try_cast(key_type)
            lookup = keys.toDF(f"_{key_name}").withColumn(
                f"_listed_{key_name}", lit(True)
            )
            df = sparse_lookup_join(
                df.withColumn(f"_{key_name}", join_key), lookup, [f"_{key_name}"]
            )
        return df.withColumn(
            "_erased", coalesce("_listed_vehicle_id", "_listed_event_id")
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a target vehicle or event ID."""
        return self._flagged(df).filter("_erased").select(*df.columns)

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no target vehicle or event ID."""
        return self._flagged(df).filter(isnull("_erased")).select(*df.columns)


def _has_files(table: Location) -> bool:
    names = table.data_names()
    return any(
        _has_files(table / n) if "=" in n else n.endswith(".parquet") for n in names
    )


def _find_tables(folder: Location) -> Iterator[str]:
    """Yield all table and standalone Parquet paths, including hidden ones (journals, indexes)."""
    data_names = folder.data_names()
    is_table = all("=" in name or name.startswith("part-") for name in data_names)
    if is_table and _has_files(folder):
        yield folder.path
    for name in folder.names():
        if name.startswith(".") or (is_table and name in data_names):
            continue
        if (folder / name).is_folder():
            yield from _find_tables(folder / name)
        elif name.endswith(".parquet"):
            yield (folder / name).path


def _find_tables_with_erased_rows(
    warehouse: Warehouse, targets: _ErasureTargets, is_exempt: Callable[[str], bool]
) -> list[str]:
    """List the tables containing target rows. Run state is exempt: its rosters hold only IDs."""
    spark = targets.vehicles.sparkSession
    paths = [
        path
        for path in _find_tables(Location(spark, warehouse.root))
        if not (is_exempt(path) or path.startswith(f"{warehouse.state}/"))
    ]
    tables = run_concurrently(
        spark, {path: partial(spark.read.parquet, path) for path in paths}
    )
    matches = {
        path: targets.among(df).select()
        for path, df in tables.items()
        if {"vehicle_id", "event_id"} & set(df.columns)
    }
    matched_tables = (
        union_with_label(matches, "path").distinct().collect() if matches else []
    )
    return sorted(row.path for row in matched_tables)


def _stage_bronze(
    overwrite: StagedOverwrite, path: str, bronze: DataFrame, targets: _ErasureTargets
) -> bool:
    """Stage rewrites of the date partitions containing target rows. Return whether any exist."""
    retained = targets.remove_from(bronze)
    partitions = {
        f"{path}/date={day or NULL_PARTITION}": retained.filter(in_dates([day])).drop(
            "date"
        )
        for day in distinct_dates(targets.among(bronze))
    }
    overwrite.stage_all(partitions)
    return bool(partitions)


def _stage_events(
    overwrite: StagedOverwrite, path: str, events: DataFrame
) -> DataFrame:
    partition_cols = partition_columns(Location(events.sparkSession, path))
    return overwrite.stage(path, with_date(events) if partition_cols else events).drop(
        "date"
    )


def _stage_star(
    overwrite: StagedOverwrite,
    warehouse: Warehouse,
    targets: _ErasureTargets,
    scratch: str,
) -> Star:
    """Stage silver and the star schema, recomputing mileage only for affected vehicles."""
    spark = targets.vehicles.sparkSession
    old_silver = read_silver(spark, warehouse.silver)
    old_star = read_star(spark, warehouse.gold)
    # Rows with a null event_id are deduplicated as one event, so another may now rank first.
    id_is_null = isnull("event_id")
    null_id_event = silver_events(
        targets.remove_from(read_bronze(spark, warehouse.bronze).filter(id_is_null))
    )
    if old_silver.filter(id_is_null).isEmpty():
        null_id_event = null_id_event.limit(0)
    retained = targets.remove_from(old_silver.filter(~id_is_null)).unionByName(
        null_id_event
    )
    silver = _stage_events(overwrite, warehouse.silver, retained)

    def stage_dimension(dimension: Dimension) -> DataFrame:
        members = dimension.restated(old_star.dimensions[dimension], silver)
        return overwrite.stage(f"{warehouse.gold}/{dimension.name}", members)

    dimensions = run_concurrently(
        spark, {dim: partial(stage_dimension, dim) for dim in DIMENSIONS}
    )
    changed = union_all([targets.among(old_silver), silver.filter(id_is_null)])
    affected_vehicles = materialize_parquet(
        changed.select("vehicle_id").distinct(), scratch
    )
    unaffected = lookup_join(
        old_star.with_members(VEHICLE), affected_vehicles, ["vehicle_id"], "left_anti"
    )
    recomputed = fact_drive_events(
        lookup_join(silver, affected_vehicles, ["vehicle_id"], "left_semi"), dimensions
    )
    fact = recomputed.unionByName(unaffected.drop("vehicle_id"))
    return Star(
        _stage_events(overwrite, f"{warehouse.gold}/{FACT_TABLE}", fact), dimensions
    )


def _stage_results(
    overwrite: StagedOverwrite, warehouse: Warehouse, star: Star
) -> None:
    spark = star.fact.sparkSession
    gold = warehouse.gold
    if not check_references(star).filter("offenders > 0").isEmpty():
        raise VerificationError(
            "some fact keys would no longer resolve; nothing was changed"
        )
    tables = {
        f"{warehouse.scenarios}/{name}": df for name, df in rank_scenarios(star).items()
    }
    tables[f"{gold}/{METRIC_TABLE}"] = ordered_metric(star)
    if Location(spark, f"{gold}/{VEHICLE_DAYS_TABLE}").exists():
        totals = vehicle_day_totals(star.with_members(VEHICLE, WEATHER))
        totals = overwrite.stage(f"{gold}/{VEHICLE_DAYS_TABLE}", totals)
        tables[f"{gold}/{DAILY_SAFETY_TABLE}"] = daily_safety(totals)
    overwrite.stage_all(tables)


def _stage_side_tables(
    overwrite: StagedOverwrite, warehouse: Warehouse, targets: _ErasureTargets
) -> None:
    """Stage rewrites of Milepost-managed logs and event copies. Other files are never modified."""
    spark = targets.vehicles.sparkSession
    log_path = f"{warehouse.gold}/{MILEAGE_CHANGES_TABLE}"
    managed_paths = (
        log_path,
        warehouse.quarantine,
        warehouse.clips,
        warehouse.recovered,
    )
    prefixes = (f"{warehouse.bronze}/_", *(f"{folder}/" for folder in managed_paths))

    def is_exempt(path: str) -> bool:
        is_managed = (
            f"{path}/".startswith(prefixes) and Location(spark, path).is_folder()
        )
        return not is_managed or overwrite.covers(path)

    for path in _find_tables_with_erased_rows(warehouse, targets, is_exempt):
        overwrite.stage(path, targets.remove_from(spark.read.parquet(path)))


def erase_vehicles(root: str, vehicles: DataFrame) -> None:
    """Delete all rows for the given `vehicle_id`s, along with any duplicates of their events.

    Unaffected bronze partitions are not rewritten, and remaining dimension members keep their keys.
    Mileage, the metric, the scenario lists and any existing dashboard are recomputed. Matching rows
    are also deleted from the mileage log, clips, recovered events and quarantined events; unparsed
    lines cannot be matched.

    Raises `VerificationError` if any Parquet file under the root, including user-created files,
    still contains a target row afterwards. If interrupted, call this function again.
    """
    spark = vehicles.sparkSession
    warehouse = Warehouse(root.rstrip("/"))
    overwrite = StagedOverwrite(spark, warehouse.bronze)
    if is_outdated(spark, warehouse.gold, warehouse.silver):
        raise IncompleteTableError(
            f"{warehouse.gold} is older than silver; build it first"
        )

    with temporary_folder(spark) as scratch:
        bronze = read_bronze(spark, warehouse.bronze)
        vehicle_ids = materialize_parquet(
            vehicles.select("vehicle_id").distinct(), scratch
        )
        event_ids = (
            lookup_join(bronze, vehicle_ids, ["vehicle_id"], "left_semi")
            .select("event_id")
            .distinct()
        )
        targets = _ErasureTargets(vehicle_ids, materialize_parquet(event_ids, scratch))

        if _stage_bronze(overwrite, warehouse.bronze, bronze, targets):
            star = _stage_star(overwrite, warehouse, targets, scratch)
            _stage_results(overwrite, warehouse, star)
        _stage_side_tables(overwrite, warehouse, targets)
        overwrite.commit(guarded=[warehouse.gold])

        if Location(spark, warehouse.dashboard).exists():
            build_dashboard(
                spark, warehouse.gold, warehouse.scenarios, warehouse.dashboard
            )
        if remaining_paths := _find_tables_with_erased_rows(
            warehouse, targets, is_exempt=lambda path: False
        ):
            raise VerificationError(
                f"erased rows remain in {', '.join(remaining_paths)}"
            )
