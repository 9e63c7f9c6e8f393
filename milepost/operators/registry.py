"""Build an SCD Type 2 history from the vehicle registry's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, struct

from milepost.functions.clock import SECONDS_PER_DAY
from milepost.functions.predicates import all_of, all_not_null
from milepost.operators.timeline import summarize_runs, build_tracks, with_previous

ATTRIBUTES = ("firmware", "sensor_kit")


def vehicle_versions(updates: DataFrame) -> DataFrame:
    """Return one row per vehicle and attribute version, valid from one change until the next.

    A vehicle's updates with the same timestamp are deduplicated, keeping the highest id. Updates
    that change no attributes do not create a version.
    """
    deduplicated = (
        updates.groupBy("vehicle_id", col("changed_at").alias("ts"))
        .agg(
            F.max(struct(col("update_id").alias("event_id"), *ATTRIBUTES)).alias(
                "entry"
            )
        )
        .select("vehicle_id", "ts", "entry.*")
    )
    is_unchanged = all_of(equal_null(name, f"previous_{name}") for name in ATTRIBUTES)
    versions = summarize_runs(
        with_previous(
            build_tracks(deduplicated, slice_seconds=SECONDS_PER_DAY), ATTRIBUTES
        ),
        starts=~(all_not_null("gap_seconds") & is_unchanged),
        number="version",
        measures={
            "valid_from": (F.min, "ts"),
            **{name: (F.max, name) for name in ATTRIBUTES},
        },
    )
    end_times = versions.select(
        "vehicle_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["vehicle_id", "version"], "left").select(
        "vehicle_id",
        col("version").cast("int"),
        *ATTRIBUTES,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
