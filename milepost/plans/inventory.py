"""Point-in-time warehouse snapshots, used to detect which tables a run has modified."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.scenarios import SCENARIOS
from milepost.operators.star import DIMENSIONS, FACT_TABLE
from milepost.plans.publishing import METRIC_TABLE
from milepost.plans.warehouse import SILVER_TABLE, Warehouse, row_counts
from milepost.schemas import BIGINT, record
from milepost.sources.files import Location
from milepost.sources.run_state import RunState
from milepost.sources.tables import read_optional

REPORT = "report"


@dataclass(frozen=True)
class Inventory:
    """A snapshot of every table a refresh writes (empty if missing) and the latest report."""

    tables: dict[str, DataFrame]
    report: dict

    def sizes(self) -> dict[str, int]:
        """Return the row count of each table and the number of checks in the report."""
        counts = dict(row_counts(self.tables).collect())
        return {**counts, REPORT: len(self.report.get("checks", []))}

    def changed_since(self, previous: Inventory) -> list[str]:
        """List the outputs changed since `previous`. Relies on each write using new file names."""
        changed_tables = [
            name
            for name, df in self.tables.items()
            if set(df.inputFiles()) != set(previous.tables[name].inputFiles())
        ]
        return (
            changed_tables
            if self.report == previous.report
            else [*changed_tables, REPORT]
        )


def take_inventory(spark: SparkSession, warehouse: Warehouse) -> Inventory:
    """Snapshot the warehouse's file listings. No rows are read until `sizes` is called."""
    gold_tables = [
        *(dimension.name for dimension in DIMENSIONS),
        FACT_TABLE,
        METRIC_TABLE,
    ]
    paths = {
        "bronze": warehouse.bronze,
        SILVER_TABLE: warehouse.silver,
        **{name: f"{warehouse.gold}/{name}" for name in gold_tables},
        **{name: f"{warehouse.scenarios}/{name}" for name in SCENARIOS},
    }
    # Counting rows reads no columns, so use a placeholder schema to skip schema inference.
    placeholder_schema = record(event_id=BIGINT)
    tables = {
        name: read_optional(spark, path, placeholder_schema)
        for name, path in paths.items()
    }
    state = RunState(spark, warehouse.state)
    report = json.loads(Location(spark, warehouse.report).read_text() or "{}")
    return Inventory(
        {**tables, "run_history": state.history(), "run_vehicles": state.roster()},
        report,
    )
