from collections import defaultdict

import numpy as np
import pytest

from milepost.llm.permutation_index import (
    build_index,
    footrule_distances,
    find_nearest_neighbours,
)
from milepost.llm.queries import nearest_embeddings
from milepost.session import create_local_df
from tests.llm.support import read_rows, with_clashing_columns
from tests.support import INF, NAN, collect_records

VECTOR = "vec_id long, embedding array<double>"


def collect_neighbours(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(collect_records(neighbours_df), key=lambda row: row["rank"]):
        neighbours_by_query[row["query_id"]].append((row["vec_id"], row["score"]))
    return dict(neighbours_by_query)


def recall(neighbours_by_query, matrix, k=5):
    """Verify every reported cosine similarity and return recall@k against an exact search."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        ids, scores = zip(*neighbours)
        assert scores == pytest.approx(
            sorted(cosines[list(ids)], reverse=True), abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return hits / k / len(neighbours_by_query)


def test_recall_on_random_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(12_000, 64))
    vectors_df = create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR)
    queries_df = vectors_df.filter("vec_id < 200")
    neighbours = collect_neighbours(
        find_nearest_neighbours(build_index(vectors_df), queries_df, block_rows=64)
    )
    assert len(neighbours) == 200 and recall(neighbours, matrix) >= 0.95


def test_inverted_index_computes_footrule_distance(spark):
    matrix = np.random.default_rng(1).normal(size=(40, 6))
    index = build_index(
        create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR), 12, prefix=4
    )
    (shard,) = collect_records(index.shards)
    pivot_ranks = np.minimum(
        np.argsort(np.argsort(matrix @ -index.pivots.T, axis=1), axis=1), 4
    )
    arrays = {name: np.array(values) for name, values in shard.items()}
    distances = footrule_distances(arrays, np.argsort(pivot_ranks[7])[:4])
    assert (
        distances.tolist() == np.abs(pivot_ranks - pivot_ranks[7]).sum(axis=1).tolist()
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 8))
    matrix[::3] = matrix[0]
    vectors_df = create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR)
    index = build_index(vectors_df, shard_rows=200)
    neighbours = collect_neighbours(
        find_nearest_neighbours(index, vectors_df.filter("vec_id = 6"), candidates=10)
    )
    assert [vec_id for vec_id, _ in neighbours[6]] == [0, 3, 9, 12, 15]


def test_large_near_duplicate_cluster_is_fully_reranked(spark):
    matrix = np.random.default_rng(3).normal(size=(3000, 64))
    matrix[:1000] = matrix[-1] + matrix[:1000] / 100
    vectors_df = create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 50"), candidates=20
    )
    assert recall(collect_neighbours(neighbours_df), matrix) >= 0.99


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    vectors_df = with_clashing_columns(create_local_df(spark, rows, VECTOR))
    neighbours = collect_neighbours(
        find_nearest_neighbours(build_index(vectors_df), vectors_df)
    )
    assert neighbours.keys() == {0, 1, 2}
    assert neighbours[0] == [(1, pytest.approx(0.5**0.5)), (2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors_df = create_local_df(spark, rows, VECTOR)
    assert find_nearest_neighbours(build_index(vectors_df), vectors_df).collect() == []


def test_query_meets_recall_target(spark, medium_tables):
    rows = sorted(read_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"])
    neighbours = collect_neighbours(nearest_embeddings(spark, medium_tables))
    assert neighbours.keys() == set(range(0, len(rows), 50))
    assert recall(neighbours, np.array([row["embedding"] for row in rows])) >= 0.9
