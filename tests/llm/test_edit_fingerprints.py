import random
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, col, expr, rpad

from milepost.llm.batches import SLICE_BYTES, limit_arrow_batch_size
from milepost.llm.edit_embedding import (
    SharedRandomWalks,
    fingerprint_to_hex,
    bands,
    fingerprint_similarity,
    with_edit_fingerprint,
)
from milepost.llm.edit_matches import (
    EditThreshold,
    _verify_tile_pairs,
    _find_roots,
    edit_distance,
    group_by_edit_distance,
    verified_edit_distance,
    text_digest,
    group_distinct_texts,
)
from milepost.session import create_local_df
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_records, traffic


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def add_typos(text, num_edits, rng):
    """Apply `num_edits` random insertions, substitutions or deletions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("#", 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 15))
@settings(deadline=None, database=None, max_examples=500)
def test_bounded_distance_matches_levenshtein(left, right, limit):
    expected = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        expected if expected <= limit else None
    )


def test_large_distances_are_exact_at_limit_boundary():
    rng = random.Random(5)
    texts = [random_text(seed, 40 + 9 * seed) for seed in range(10)]
    pairs = [(text, add_typos(text, rng.randrange(35, 120), rng)) for text in texts]
    pairs += [
        (texts[9], texts[9][50:] + "#" * 20),
        (texts[0], ""),
        (texts[1], texts[8]),
    ]
    for left, right in pairs:
        expected = levenshtein(left, right)
        for pair in ((left, right), (right, left)):
            actual = [
                edit_distance(*pair, limit)
                for limit in (expected - 1, expected, 2 * expected)
            ]
            assert actual == [None, expected, expected]


def test_edit_threshold_scales_with_text_length():
    text = random_text(7, 4000)[:20_000]
    assert EditThreshold().distance(text, text[:9000] + "#" * 40 + text[9000:]) == 40
    assert EditThreshold().distance(text[:400], text[:400] + "#" * 40) is None
    assert EditThreshold(edits=32).distance(text, text + "#" * 40) is None


def test_vectorized_walks_match_sequential_reference():
    walks = SharedRandomWalks.from_seed(4)
    period = walks.departures.shape[1]
    texts = [np.frombuffer(random_text(n, n * n).encode(), np.uint8) for n in range(35)]
    for text, trace in zip(texts, walks.walk(texts)):
        step, expected = 0, []
        while len(expected) < len(text):
            advances = (
                walks.departures[text[len(expected)], step % period]
                == (step + 1) % period
            )
            step += 1
            expected += [step % 256] * int(advances)
        assert trace[:, 0].tolist() == expected


def test_fingerprint_is_independent_of_other_texts_in_batch():
    walks = SharedRandomWalks.from_seed(0)
    texts = pa.array([random_text(n, 7 * n).encode() for n in range(40)])
    unbatched = [
        walks.fingerprints(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert walks.fingerprints(texts).to_pylist() == unbatched


def test_similarity_reflects_edits_at_any_position(spark):
    text = random_text(1, 400)
    unrelated = random_text(2, 400)
    long_text = random_text(3, 150_000)
    pairs = [
        (text, text),
        (None, ""),
        (text, add_typos(text, 2, random.Random(0))),
        (text, text[:1200] + unrelated[1200:]),
        (long_text, long_text[:600_000] + long_text[:300_000]),
        (text, unrelated),
        (text, ""),
    ]
    df = with_clashing_columns(
        create_local_df(spark, pairs, "one string, other string")
    )
    df = with_edit_fingerprint(
        with_edit_fingerprint(df, "one", "left"), "other", "right"
    )
    fingerprints = col("left"), col("right")
    distance = verified_edit_distance((col("one"), col("other")), fingerprints)
    result = df.select(
        fingerprint_similarity(*fingerprints),
        distance,
        fingerprint_to_hex(fingerprints[0]),
    )
    similarities, distances, hex_strings = zip(*result.collect())

    assert similarities[:2] == (1, 1) and similarities[2] > 0.85
    assert 0.4 < similarities[3] < 0.65 and 0.55 < similarities[4] < 0.8
    assert max(similarities[5:]) < 0.2
    assert distances == (0, None, 2, None, None, None, None)
    assert hex_strings[1] == "0" * 256 and len(hex_strings[0]) == 256


def test_groups_match_verified_candidate_pairs_with_high_recall(spark):
    rng = random.Random(2)
    texts = [
        add_typos(random_text(n % 12, 150), rng.randrange(5), rng) for n in range(120)
    ]
    docs = documents(spark, texts)
    banded = collect_by_id(
        with_edit_fingerprint(docs).withColumn("all", bands(col("fingerprint")))
    )

    expected, true_pairs, recalled_pairs = list(range(len(texts))), 0, 0
    for i, j in combinations(range(len(texts)), 2):
        if edit_distance(texts[i], texts[j], 4) is not None:
            true_pairs += 1
            if set(banded[i]["all"]) & set(banded[j]["all"]):
                recalled_pairs += 1
                low, high = sorted((expected[i], expected[j]))
                expected = [low if group == high else group for group in expected]
    actual = collect_by_id(group_by_edit_distance(docs, EditThreshold(edits=4)))
    assert [actual[doc_id]["group_id"] for doc_id in range(len(texts))] == expected
    assert recalled_pairs / true_pairs > 0.98


def test_grouping_handles_edge_case_rows(spark):
    docs = documents(
        spark, [None, "", "a", "a", "a", "b"], ids=[4, 3, 7, 7, None, None]
    )
    actual = [
        tuple(row.values())
        for row in collect_records(group_by_edit_distance(with_clashing_columns(docs)))
    ]
    expected = [(4, 3), (3, 3), (7, 7), (7, 7), (None, 7), (None, None)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_grouping_handles_empty_input(spark):
    assert group_by_edit_distance(documents(spark, [])).collect() == []


def test_texts_without_shared_bands_are_not_shuffled_or_written(spark):
    texts = [random_text(seed, 4000) for seed in range(150)]
    docs = documents(spark, [*texts, texts[3], texts[5] + "!"])
    with traffic(spark) as metrics:
        groups = {
            i: row["group_id"]
            for i, row in collect_by_id(group_by_edit_distance(docs)).items()
        }
    assert groups == {**{i: i for i in range(150)}, 150: 3, 151: 5}
    assert max(metrics.shuffled_bytes, metrics.written_bytes) < 0.8 * sum(
        map(len, texts)
    )


def test_near_duplicates_are_not_shuffled_once_per_shared_band(spark):
    rng = random.Random(3)
    text = random_text(1, 14_000)
    texts = [add_typos(text, 1, rng) for _ in range(30)]
    with traffic(spark) as metrics:
        groups = {
            row["group_id"]
            for row in collect_records(group_by_edit_distance(documents(spark, texts)))
        }
    assert groups == {0}
    assert metrics.shuffled_bytes < 8 * sum(len(text.encode()) for text in texts)


def test_precomputed_fingerprints_are_reused(spark):
    text = random_text(1, 400)
    texts = [text, add_typos(text, 100, random.Random(4)), random_text(2, 400)]
    docs = documents(spark, texts)
    zero_fingerprints = docs.select(
        "doc_id", text_digest(), expr("array_repeat(0L, 16) AS fingerprint")
    )
    assert sorted(
        row["group_id"] for row in collect_records(group_distinct_texts(docs))
    ) == [0, 1, 2]
    actual = collect_records(group_distinct_texts(docs, fingerprints=zero_fingerprints))
    assert sorted(row["group_id"] for row in actual) == [0, 0, 2]


def test_arrow_batches_are_limited_to_slice_size(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    df = spark.range(300, numPartitions=1).select(rpad("id", 50_000, "x").alias("text"))
    with limit_arrow_batch_size(spark):
        sizes = [size for (size,) in df.select(batch_bytes("text")).collect()]
    assert len(sizes) == 300 and max(sizes) < SLICE_BYTES + 100_000


def test_probe_pairs_are_verified_only_once():
    compared = []
    threshold = SimpleNamespace(
        distance=lambda *texts: compared.append("".join(sorted(texts)))
    )
    shared_bands = {"bands": [7], "own_bands": [7]}
    members = [
        {
            "node": node,
            "group": node,
            "text": text,
            "probes": node > 0,
            "is_probe": False,
            **shared_bands,
        }
        for node, text in enumerate("abc")
    ]
    probes = [{**row, "is_probe": True} for row in members if row["probes"]]
    _verify_tile_pairs(pa.Table.from_pylist(members + probes), threshold)
    assert sorted(compared) == ["ab", "ac", "bc"]


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "salted"])
def test_every_child_node_resolves_to_its_root(spark, folder, monkeypatch, small):
    monkeypatch.setattr("milepost.operators.joins._is_small", lambda *_: small)
    edges = [*((node, node + 1) for node in range(9)), (20, 21), (20, 22)]
    roots = _find_roots(
        create_local_df(spark, edges, "source long, target long"), folder
    )
    actual = {row["node"]: row["root"] for row in collect_records(roots)}
    assert actual == {**dict.fromkeys(range(1, 10), 0), 21: 20, 22: 20}
