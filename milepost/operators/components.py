"""Connected components of a graph whose edges do not fit in one task.

Each pass sorts the edges by node and splits them into chunks. A task contracts the connected
nodes within each chunk, and the remaining edges between contracted nodes form the next, smaller
graph. Representatives are chosen by a hash that is reseeded in each pass, so even a long chain
needs only logarithmically many passes (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). When node ids have spatial or temporal locality, one or two passes are typical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from milepost.sources.scratch import materialize

# Tasks contract this many rows at a time, which bounds memory use regardless of graph size.
CHUNK_ROWS = 500_000


def union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of the given pairs (union-find). `root` maps elements to their set minimum."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def iter_chunks(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of at most `max_rows` rows."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= max_rows:
            yield buffer[:max_rows]
            buffer = buffer[max_rows:]
    if buffer:
        yield buffer


def _label_chunk(chunk: pa.Table) -> pa.RecordBatch:
    """Label each `node` with the lowest-priority node connected to it within this chunk."""
    node, other, node_priority, other_priority = (column.to_numpy() for column in chunk)
    ids, first_indices, inverse_indices = np.unique(
        [node, other], return_index=True, return_inverse=True
    )
    priority = np.concatenate([node_priority, other_priority])[first_indices]
    by_priority = np.argsort(priority, kind="stable")
    node_rank, other_rank = np.argsort(by_priority)[inverse_indices.reshape(2, -1)]

    unique_ranks = np.unique(node_rank)
    representatives = by_priority[
        union_sets(np.arange(len(ids)), node_rank, other_rank)[unique_ranks]
    ]
    labels = {
        "node": ids[by_priority[unique_ranks]],
        "label": ids[representatives],
        "priority": priority[representatives],
    }
    return pa.record_batch(labels)


def _contract_edges(edges: DataFrame, seed: int, chunk_rows: int) -> DataFrame:
    """Assign one `label` per `node`, such that nodes with the same label are connected."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_chunk, iter_chunks(batches, chunk_rows))

    endpoint_cols = ["node", "other"]
    return (
        edges.selectExpr("stack(2, source, target, target, source) AS (node, other)")
        .orderBy(*endpoint_cols)
        .select(
            *endpoint_cols,
            *(
                xxhash64(lit(seed), name).alias(f"{name}_priority")
                for name in endpoint_cols
            ),
        )
        .mapInArrow(label_partition, "node bigint, label bigint, priority bigint")
        .groupBy("node")
        .agg(min_by("label", "priority").alias("label"))
    )


def _relabel(edges: DataFrame, endpoint_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node at one endpoint of each edge with its label."""
    return (
        edges.join(labels.toDF(endpoint_col, "label"), endpoint_col)
        .drop(endpoint_col)
        .withColumnRenamed("label", endpoint_col)
    )


def _component_id(depth: int) -> Column:
    """Build a component id from the pass and label, since labels are unique only within a pass."""
    return struct(lit(depth).alias("depth"), "label")


def with_component(
    nodes: DataFrame, edges: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add a `component` column identifying the connected component of each row's `node`.

    `edges` has the bigint columns `source` and `target`. No task holds more than `chunk_rows`
    edges at once, even for a single high-degree node.
    """
    levels = [nodes.withColumn("label", col("node"))]
    while not (edges := materialize(edges.filter("source != target"))).isEmpty():
        labels = materialize(_contract_edges(edges, len(levels), chunk_rows))
        levels.append(labels)
        edges = _relabel(_relabel(edges, "source", labels), "target", labels).distinct()

    # Resolve labels in reverse to limit skew: each join key covers only the nodes contracted in
    # one pass, rather than a whole component.
    resolved = levels.pop().withColumn("component", _component_id(len(levels)))
    while levels:
        component_lookup = resolved.select(col("node").alias("label"), "component")
        joined = levels.pop().join(component_lookup, "label", "left")
        component = coalesce("component", _component_id(len(levels)))
        resolved = joined.withColumn("component", component)
    return resolved.select(*nodes.columns, "component")
