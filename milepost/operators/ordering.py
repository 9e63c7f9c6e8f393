"""Row numbers and running totals for datasets too large to sort in one task.

An unpartitioned window sorts all rows in a single task. These operators instead use Spark's range
partitioning to split the rows into evenly sized blocks, regardless of distribution, and offset each
block by the totals of the preceding blocks. The sorted blocks are materialized eagerly because
their boundaries are sampled and could differ between evaluations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from milepost.functions.measures import sum_columns
from milepost.sources.scratch import materialize


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into evenly sized blocks. `_block` and `_serial` both increase in sort order."""
    position_cols = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    group: str | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers; `order_by` should leave no ties.

    With `group`, a low-cardinality integer column, a single sort numbers each group from `start`.
    """
    blocks = sort_into_blocks(df, [group, *order_by] if group else order_by)

    # Only one row per block and group is collected. `_serial` is consecutive within a block.
    block_stats = blocks.groupBy("_block", group or lit(False)).agg(
        F.min("_serial"), count("*")
    )
    block_stats = sorted(block_stats.collect())
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    group_starts = {}
    rows_seen = 0
    for block, group_value, first_serial, row_count in block_stats:
        offsets[block] = start + rows_seen - first_serial
        group_starts.setdefault(group_value, rows_seen)
        rows_seen += row_count

    row_number_sql = (
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    )
    if group and block_stats:
        row_number_sql += f" - map({', '.join(f'{k}L, {v}L' for k, v in group_starts.items())})[{group}]"
    return blocks.select(expr(row_number_sql).alias(output_col), *df.columns)


def surrogate_key(
    members: DataFrame, natural_key: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign surrogate keys to distinct members in ascending natural key order, nulls last."""
    return number_rows(
        members, [asc_nulls_last(column) for column in natural_key], output_col, start
    )


def global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Rank all rows from 1 without gaps or ties, and return them in rank order."""
    return number_rows(df, order_by, "rank")


def running_totals(
    df: DataFrame, group: str, order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<col>` and a group total `total_<col>` per column.

    `group` must not be null. Groups may be of any size.
    """
    blocks = sort_into_blocks(df, [group, order_by]).drop("_serial")

    group_window = Window.partitionBy(group)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(group, "_block")
        .agg(*sum_columns(*value_cols))
        .select(
            group,
            "_block",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )

    block_window = Window.partitionBy(group, "_block").orderBy(order_by)
    running_sums = {
        f"running_{name}": F.sum(name).over(block_window)
        + zeroifnull(f"_before_{name}")
        for name in value_cols
    }
    temp_cols = ["_block", *(f"_before_{name}" for name in value_cols)]
    return (
        blocks.join(offsets, [group, "_block"])
        .withColumns(running_sums)
        .drop(*temp_cols)
    )
