"""Tier 1 data quality checks: deterministic gates that fail a run.

The data-level checks return one row per `check_name` and `field`, with the violation count in
`offenders` (including zero counts) and the `status` of the whole check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from milepost.functions.predicates import out_of_range
from milepost.functions.verdicts import severity, status_from_severity
from milepost.operators.joins import union_with_label
from milepost.operators.star import DIMENSIONS, FACT_TABLE, Star
from milepost.rules import FAIL, PASS, REQUIRED_FIELDS, SIGNALS, WARN, Signal
from milepost.schemas import EVENT
from milepost.session import create_local_df

SCHEMA = "schema"
NULL = "null"
RANGE = "range"
UNIQUENESS = "uniqueness"
INTEGRITY = "referential_integrity"
ROW_COUNTS = "row_counts"


def schema_problems(actual: StructType, expected: StructType = EVENT) -> dict[str, str]:
    """Map each mismatched field to 'missing' or 'wrong_type'. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    return {
        field.name: "wrong_type" if field.name in actual_types else "missing"
        for field in expected
        if actual_types.get(field.name) != field.dataType
    }


def describe_schema_problems(
    actual: StructType, expected: StructType = EVENT
) -> list[str]:
    """The `schema_problems` in words, such as 'lon missing' and 'lat is string not double'."""

    def describe_mismatch(name: str) -> str:
        actual_type, expected_type = (
            schema[name].dataType.simpleString() for schema in (actual, expected)
        )
        return f"{name} is {actual_type} not {expected_type}"

    problems = schema_problems(actual, expected)
    return [
        describe_mismatch(name) if name in actual.names else f"{name} missing"
        for name in problems
    ]


def check_schema(df: DataFrame, expected: StructType = EVENT) -> DataFrame:
    """Return one row per expected field with its `problem`, if any. No data is scanned."""
    problems = schema_problems(df.schema, expected)
    rows = [
        (name, problems.get(name), FAIL if problems else PASS)
        for name in expected.names
    ]
    return create_local_df(
        df.sparkSession, rows, "field string, problem string, status string"
    )


def _as_map(values: Mapping[str, Column]) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, Mapping[str, Column]], verdict: str = FAIL
) -> DataFrame:
    """Compute the violation counts for all checks in a single pass over `df`."""
    counts_by_check = _as_map(
        {name: _as_map(counts) for name, counts in checks.items()}
    )
    has_violations = exists(map_values("counts"), lambda count: count != 0)
    return (
        df.agg(counts_by_check.alias("checks"))
        .select(explode("checks").alias("check_name", "counts"))
        .select(
            "check_name",
            explode("counts").alias("field", "offenders"),
            when(has_violations, verdict).otherwise(PASS).alias("status"),
        )
    )


def _null_counts(fields: Sequence[str]) -> dict[str, Column]:
    return {field: count_if(isnull(field)) for field in fields}


def out_of_range_counts(signals: Sequence[Signal]) -> dict[str, Column]:
    """Return an aggregate expression per signal that counts its out-of-range values."""
    return {signal.name: count_if(out_of_range(signal)) for signal in signals}


def check_nulls(
    events: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Report a failure if any required field contains a null."""
    return _evaluate_checks(events, {NULL: _null_counts(fields)})


def check_ranges(events: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Report a failure if any signal is out of range."""
    return _evaluate_checks(events, {RANGE: out_of_range_counts(signals)})


def check_unique(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Report a failure if there are more rows than distinct keys, so null keys also fail."""
    return _evaluate_checks(
        events, {UNIQUENESS: {key: F.count("*") - count_distinct(key)}}
    )


def tier1_checks(events: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Run the null, range and uniqueness checks. Only uniqueness shuffles, and only the ids."""
    row_checks = {
        NULL: _null_counts(REQUIRED_FIELDS),
        RANGE: out_of_range_counts(signals),
    }
    return _evaluate_checks(events, row_checks).unionByName(check_unique(events))


def check_references(star: Star) -> DataFrame:
    """Report a failure if any foreign key in the fact is null or missing from its dimension.

    `field` holds the dimension name. Rows are counted per key before the join to avoid skew.
    """
    foreign_keys = _as_map(
        {dimension.name: col(dimension.key) for dimension in DIMENSIONS}
    )
    fact_keys = star.fact.select(explode(foreign_keys).alias("dimension", "key"))
    dim_keys = union_with_label(
        {
            dimension.name: table.select(
                col(dimension.key).alias("key"), lit(1).alias("known")
            )
            for dimension, table in star.dimensions.items()
        },
        "dimension",
    )
    # Use an outer join because Spark would push an anti-join down below the aggregation.
    joined = (
        fact_keys.groupBy(*fact_keys.columns)
        .count()
        .join(dim_keys, fact_keys.columns, "left")
    )
    orphan_counts = {
        dimension.name: zeroifnull(
            F.sum(when(col("dimension") == dimension.name, col("count")))
        )
        for dimension in DIMENSIONS
    }
    return _evaluate_checks(joined.filter(isnull("known")), {INTEGRITY: orphan_counts})


def check_row_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Warn if row counts differ, as when the fact drops events without weather or position."""
    signed_counts = silver.agg(F.count("*").alias("rows")).union(
        fact.agg(-F.count("*"))
    )
    return _evaluate_checks(
        signed_counts, {ROW_COUNTS: {FACT_TABLE: F.sum("rows")}}, verdict=WARN
    )


def overall_status(checks: DataFrame) -> DataFrame:
    """Return a single row with the most severe status across all check results."""
    return checks.agg(status_from_severity(F.max(severity())).alias("overall_status"))
