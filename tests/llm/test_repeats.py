import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.prefix_free import TRIGGER_BYTES, parse, suffix_order
from milepost.llm.queries import repeated_passages
from milepost.llm.repeats import remove_duplicate_substrings
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import collect_records

BLOCKS = [b"\0" * 9, b"\0", b"a", b"\xff", b"abcabd" * 5]
BLOCKS += [random_text(seed, 25).encode() for seed in range(3)]


def brute_force_deduplicate(texts, length):
    """Yield the removed byte ranges and the remaining bytes for each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removal_mask[offset : offset + length] = b"\1" * length
            seen.add(data[offset : offset + length])
        removed_ranges = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield removed_ranges, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, length, **options):
    docs_df = documents(spark, texts).repartition(3)
    results_by_id = collect_by_id(
        remove_duplicate_substrings(with_clashing_columns(docs_df), length, **options)
    )
    actual = [
        (results_by_id[i]["removed"], results_by_id[i]["kept"])
        for i in range(len(texts))
    ]
    assert actual == list(brute_force_deduplicate(texts, length))


@given(st.lists(st.sampled_from(BLOCKS), min_size=1, max_size=25).map(b"".join))
@settings(deadline=None, database=None)
def test_suffix_array_from_prefix_free_parse_matches_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda offset: text[offset:])
    assert suffix_order(text, np.arange(len(text))).tolist() == expected


def test_repetitive_text_is_reconstructed_from_small_dictionary():
    text = random_text(1, 400).encode() * 50
    dictionary, phrase_ids, _ = parse(text)
    assert (
        b"".join(dictionary[phrase_id][:-TRIGGER_BYTES] for phrase_id in phrase_ids)
        == text
    )
    assert sum(map(len, dictionary)) < len(text) / 20


def test_boundaries_overlaps_and_long_texts(spark):
    passage = random_text(1, 60, "abcdefgh")
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage[:100]})",
        passage[:60],
        passage[60:120],
        "a" * 100,
        "a" * 5000,
        "xyz" * 34 + "!",
        None,
        "",
        "é" * 49 + "è" + "é" * 60,
        random_text(2, 30_000) + passage + random_text(2, 15_000),
    ]
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.parametrize("length, crowd", [(1, 4096), (12, 4096), (40, 2)])
def test_random_texts_match_brute_force_with_skewed_anchors(spark, length, crowd):
    rng = random.Random(length)
    fragments = [random_text(seed, rng.randint(1, 9), "ab\0é") for seed in range(14)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, length, crowd=crowd)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    docs_df = documents(
        spark,
        [text, text, text, f"{other_text}!", f"{other_text}?"],
        ids=[None, 7, 7, 9, 9],
    )
    results = [
        (row["doc_id"], row["kept"].decode())
        for row in collect_records(remove_duplicate_substrings(docs_df))
    ]
    assert results.count((7, text)) == 2 and (None, "") in results
    assert sorted(len(text) for doc_id, text in results if doc_id == 9) == [
        1,
        len(other_text) + 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables):
    rows = sorted(read_rows(small_tables), key=lambda row: row["doc_id"])
    results_by_id = collect_by_id(repeated_passages(spark, small_tables))
    for row, (removed_ranges, remaining_bytes) in zip(
        rows, brute_force_deduplicate([row["text"] for row in rows], 100)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected = [
            row["doc_id"],
            size,
            size - len(remaining_bytes),
            len(removed_ranges),
            digest,
        ]
        assert list(results_by_id[row["doc_id"]].values()) == expected
