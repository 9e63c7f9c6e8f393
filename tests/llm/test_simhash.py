import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from milepost.llm.golay import fuzzy_keys, nearby_codewords
from milepost.llm.queries import simhash_groups
from milepost.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    with_simhash,
)
from milepost.session import create_local_df
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import collect_records


def plain_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    """Return the lowest index in each fingerprint's connected component (Hamming distance <= 4)."""
    labels = list(range(len(fingerprints)))
    for (i, left), (j, right) in combinations(enumerate(fingerprints), 2):
        if ((left ^ right) % 2**64).bit_count() <= 4 and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_golay_code_is_perfect():
    nearest_codewords = [
        nearby_codewords(words)[:, 0] for words in np.split(np.arange(1 << 23), 64)
    ]
    assert np.bincount(np.concatenate(nearest_codewords)).tolist() == [2048] * 4096


def test_fingerprints_within_hamming_distance_four_share_a_key():
    bit_positions = (
        bits
        for error_count in range(5)
        for bits in combinations(range(64), error_count)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    random_raw = np.random.PCG64(0).random_raw
    for batch in np.array_split(error_masks, 100):
        originals = random_raw(len(batch)).view(np.int64)
        keys_and_indices = map(fuzzy_keys, (originals, originals ^ batch))
        composite_keys = [
            row_indices << 40 | keys for keys, row_indices in keys_and_indices
        ]
        assert len(
            np.unique(np.intersect1d(*composite_keys, assume_unique=True) >> 40)
        ) == len(batch)


@pytest.mark.parametrize("tile_side", [1024, 8])
def test_dense_and_chained_clusters_match_brute_force(spark, tile_side):
    rng = random.Random(7)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(0, 64, 5)]), rng.randint(1, 6)
        )
        base = rng.choice(rng.choice([fingerprints, fingerprints[:1]]))
        fingerprints.append(base ^ sum(1 << bit for bit in flipped_bits))
    signed = sorted({value - 2**63 for value in fingerprints})
    nodes_df = create_local_df(
        spark, list(enumerate(signed)), "position long, node long"
    )
    results = sorted(cluster_fingerprints(nodes_df, tile_side=tile_side).collect())
    first_positions = {}
    assert [
        first_positions.setdefault(r.component, r.position) for r in results
    ] == reference_components(signed)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÉCOLE A\vB\x1cC\u00a0D",
        "a b c d e",
        random_text(1, 40_000),
    ]
    results_by_id = collect_by_id(
        with_simhash(with_clashing_columns(documents(spark, texts)))
    )
    assert [
        results_by_id[doc_id]["fingerprint"] % 2**64 for doc_id in results_by_id
    ] == list(map(plain_simhash, texts))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    texts = [
        text,
        f"{text} more",
        text.upper().replace("É", "é"),
        other_text,
        other_text,
        None,
        "",
        "x",
        "x",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[5, 2, None, 7, 7, 9, 8, None, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect()) == [
        (0, "x"),
        (2, f"{text} more"),
        (7, other_text),
        (8, ""),
    ]
    component_ids = [
        row["component_id"] or 0
        for row in collect_records(find_near_duplicate_groups(docs_df))
    ]
    assert sorted(component_ids) == [0, 0, 2, 2, 2, 7, 7, 8, 8]


def test_deduplication_shuffles_texts_once(spread_spark):
    deduplicated_df = drop_near_duplicates(
        documents(spread_spark, [random_text(1, 20), random_text(2, 20)])
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    # One shuffle is for the texts; the other is for the IDs of the retained rows.
    assert plan.count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables):
    rows = sorted(read_rows(small_tables), key=lambda row: row["doc_id"])
    fingerprints = [plain_simhash(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root_index]["doc_id"])
        for row, fingerprint, root_index in zip(
            rows, fingerprints, reference_components(fingerprints)
        )
    ]
    assert sorted(map(tuple, simhash_groups(spark, small_tables).collect())) == expected
