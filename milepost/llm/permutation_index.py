"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

See Amato and Savino, "Approximate similarity search in metric spaces using inverted files" (2008).
A vector is represented by its nearest pivots, in order. Each pivot's posting list holds the vectors
whose permutations contain it, and its position in each. A query reads the posting lists of its own
nearest pivots, ranks vectors by Spearman's footrule, and reranks only the best by exact cosine.

The index is sharded by a hash of the id, so neither a popular pivot nor a heavily duplicated vector
causes skew. Each shard reranks its own candidates, which keeps recall from falling as the
collection grows. Queries are joined to the shards in blocks, and neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from milepost.llm.batches import lengths_to_offsets, spans
from milepost.sources.scratch import materialize, materialize_parquet

# Also rerank vectors within this fraction of the gap from the k-th best distance to the maximum.
_RERANK_MARGIN = 0.3
_SAME_DIRECTION_COSINE = 0.95
_SHARD_SCHEMA = (
    "shard long, ids array<long>, vectors array<double>, "
    "file_offsets array<long>, members array<int>, places array<short>"
)
_BLOCK_SCHEMA = "block long, query_ids array<long>, query_vectors array<double>, permutations array<int>"


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length `pivots` and a `shards` table with one row of vectors and postings per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda component: F.abs(component) < math.inf)
    is_nonzero = exists(embedding, lambda component: component != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(embedding).alias("embedding"))


def _hash_bucket(row_count: int, rows_per_bucket: int) -> tuple[Column, int]:
    bucket_count = max(math.ceil(row_count / rows_per_bucket), 1)
    return pmod(xxhash64("vec_id"), lit(bucket_count)), bucket_count


def _to_scaled_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    """Return the vectors scaled by powers of two, preserving cosines and keeping squares finite."""
    matrix = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_pivot_permutations(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the `prefix` nearest pivots of each vector, nearest first."""
    distances = vectors.astype(np.float32) @ -pivots.T
    nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _to_single_row_table(key: dict[str, pa.Scalar], **arrays: np.ndarray) -> pa.Table:
    list_columns = {name: pa.array([values.ravel()]) for name, values in arrays.items()}
    return pa.table({name: [value] for name, value in key.items()} | list_columns)


def build_index(
    vectors: DataFrame,
    pivot_count: int = 2048,
    prefix: int = 96,
    shard_rows: int = 4096,
) -> PermutationIndex:
    """Index each row's `embedding` under its `vec_id`, using its `prefix` nearest pivots.

    The pivots are a hash-based sample of at most `pivot_count` vectors. Rows with a null id are
    dropped, as are vectors that are null, zero, not of the most common dimension, or contain a null
    or non-finite component. Duplicate ids are resolved by keeping the vector that sorts first.
    """
    valid_vectors = materialize_parquet(_clean_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(
        size("embedding").alias("dimension")
    ).count()
    dimension, row_count = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == dimension)

    sample = valid_vectors.select("embedding").distinct().orderBy(xxhash64("embedding"))
    pivots = _to_scaled_matrix(sample.limit(pivot_count).toArrow(), dimension)
    pivots = (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).astype(np.float32)
    # Drop near-duplicate pivots, which would fill whole permutations with a single direction.
    pivots = pivots[~np.triu(pivots @ pivots.T > _SAME_DIRECTION_COSINE, 1).any(axis=0)]
    prefix = min(prefix, len(pivots))

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = _to_scaled_matrix(rows, dimension)
        postings = _compute_pivot_permutations(matrix, pivots, prefix).ravel()
        row_indices, positions = np.divmod(np.argsort(postings, kind="stable"), prefix)
        return _to_single_row_table(
            {"shard": key[0]},
            ids=rows["vec_id"].to_numpy(),
            vectors=matrix,
            file_offsets=lengths_to_offsets(
                np.bincount(postings, minlength=len(pivots))
            ),
            members=row_indices.astype(np.int32),
            places=positions.astype(np.int16),
        )

    shard, shard_count = _hash_bucket(row_count, shard_rows)
    shards = (
        valid_vectors.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return PermutationIndex(pivots, prefix, materialize(shards), shard_count)


def footrule_distances(
    shard: dict[str, np.ndarray], permutation: np.ndarray
) -> np.ndarray:
    """Return the Spearman footrule distance from `permutation` to each permutation in a shard.

    The distance is the sum of absolute differences in pivot positions. A pivot missing from a
    permutation is ranked just after its last entry. Permutations with no pivot in common are
    therefore a fixed distance apart, and only the query's own posting lists can reduce it.
    """
    prefix = len(permutation)
    starts = shard["file_offsets"][permutation]
    sizes = shard["file_offsets"][permutation + 1] - starts
    postings = spans(starts, sizes)
    max_positions = np.maximum(
        shard["places"][postings], np.repeat(np.arange(prefix), sizes)
    )
    overlap = np.bincount(
        shard["members"][postings], prefix - max_positions, len(shard["ids"])
    )
    return prefix * (prefix + 1) - 2 * overlap.astype(np.int64)


def _select_candidates(
    distances: np.ndarray, prefix: int, k: int, candidates: int
) -> np.ndarray:
    """Select the top `candidates` by footrule distance, plus any within a margin of the k-th best.

    The footrule cannot distinguish near-duplicates, so a cluster of them must be reranked in full.
    """
    sorted_distances = np.sort(distances)
    max_distance = prefix * (prefix + 1)
    kth_distance, candidate_cutoff = sorted_distances.take([k, candidates], mode="clip")
    margin_cutoff = kth_distance + _RERANK_MARGIN * (max_distance - kth_distance)
    return np.flatnonzero(distances <= max(margin_cutoff, candidate_cutoff))


def _search_shard(
    shard_block: dict[str, np.ndarray], k: int, candidates: int
) -> pa.RecordBatch:
    """Return the top `k` matches in one shard for each query in one block."""
    ids = shard_block["ids"]
    query_ids = shard_block["query_ids"]
    vectors = shard_block["vectors"].reshape(len(ids), -1)
    norms = np.linalg.norm(vectors, axis=1)
    queries = (
        np.split(shard_block[name], len(query_ids))
        for name in ("query_vectors", "permutations")
    )

    results = []
    for query_id, query, permutation in zip(query_ids, *queries):
        selected = _select_candidates(
            footrule_distances(shard_block, permutation),
            len(permutation),
            k,
            candidates,
        )
        selected = selected[ids[selected] != query_id]
        cosines = (vectors[selected] * query).sum(axis=1) / (
            norms[selected] * np.linalg.norm(query)
        )
        # Shard vectors are ordered by id, so a stable sort breaks ties by the smaller id.
        top_k = np.argsort(-cosines, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[selected[top_k]], cosines[top_k])
        )
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _search_batches(
    batches: Iterator[pa.RecordBatch], k: int, candidates: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard_block = {
                name: batch[name][row].values.to_numpy() for name in batch.column_names
            }
            yield _search_shard(shard_block, k, candidates)


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    candidates: int = 256,
    block_rows: int = 1024,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the cosine similarity `score`. Each shard
    reranks at least its top `candidates` by footrule distance. A query never matches its own id,
    and ties go to the smaller id. Queries are cleaned like indexed rows; invalid ones are dropped.
    """
    pivots = index.pivots
    prefix = index.prefix
    dimension = index.pivots.shape[1]
    queries = materialize_parquet(
        _clean_vectors(queries).filter(size("embedding") == dimension)
    )

    def build_query_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(rows, dimension)
        return _to_single_row_table(
            {"block": key[0]},
            query_ids=rows["vec_id"].to_numpy(),
            query_vectors=matrix,
            permutations=_compute_pivot_permutations(matrix, pivots, prefix),
        )

    block, _ = _hash_bucket(queries.count(), block_rows)
    by_block = queries.withColumn("block", block).groupBy("block")
    blocks = by_block.applyInArrow(build_query_block, _BLOCK_SCHEMA)
    shard_ids = sequence(lit(0).cast("long"), lit(index.shard_count - 1))
    replicated_blocks = blocks.withColumn("shard", explode(shard_ids))
    search = partial(_search_batches, k=k, candidates=candidates)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_blocks.join(index.shards.hint("merge"), "shard")
        .drop("shard", "block")
        .mapInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
