"""Incremental merges of registry updates into the SCD Type 2 vehicle history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.errors import MilepostError
from milepost.operators.registry import vehicle_versions
from milepost.schemas import VEHICLE_UPDATE
from milepost.sources.scratch import materialize
from milepost.sources.tables import (
    append_once,
    read_appended,
    read_table,
    rebuilding,
    require_complete,
    write_table,
)

HISTORY_TABLE = "dim_vehicle_history"
LOG_TABLE = "vehicle_updates"


def merge_vehicle_updates(updates: DataFrame, folder: str, batch_id: str) -> DataFrame:
    """Merge a batch of updates into the history in `folder` and return the stored table.

    The full change log is retained alongside the history, because a no-op update can start a new
    version once a late-arriving update precedes it. Only vehicles in the batch are recomputed,
    unless the history is missing or a previous merge was interrupted.
    """
    spark = updates.sparkSession
    history_path = f"{folder}/{HISTORY_TABLE}"
    log_path = f"{folder}/{LOG_TABLE}"
    try:
        require_complete(spark, folder)
        history = read_table(spark, history_path)
    except MilepostError:
        history = None

    updates = updates.select(*VEHICLE_UPDATE.names)
    with rebuilding(spark, folder):
        append_once(updates, log_path, batch_id)
        change_log = read_appended(spark, log_path, VEHICLE_UPDATE)
        if history is None:
            return write_table(vehicle_versions(change_log), history_path)
        affected_ids = updates.select("vehicle_id").distinct()
        recomputed = vehicle_versions(
            change_log.join(affected_ids, "vehicle_id", "left_semi")
        )
        merged = history.join(affected_ids, "vehicle_id", "left_anti").unionByName(
            recomputed
        )
        return write_table(materialize(merged), history_path)
