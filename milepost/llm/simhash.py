"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated, bucketed by Golay blocking key, then compared within each bucket. A
bucket emits at most one edge per member instead of every matching pair. Skewed buckets are split
into tiles that together still cover every candidate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from milepost.functions.names import named
from milepost.llm.batches import text_bytes, rebatch_by_key, with_batch_columns, words
from milepost.llm.golay import MAX_DISTANCE, fuzzy_keys
from milepost.operators.components import union_sets, with_component
from milepost.operators.joins import lookup_join, salted_join
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize_parquet

SHINGLE_WORDS = 4
TILE_SIZE = 1024

_SEED = 42


def _simhash(text: bytes, shingle_words: int) -> bytes:
    tokens = words(text)
    shifted = (
        islice(tokens, offset, None)
        for offset in range(min(shingle_words, len(tokens)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, 1 << 14), np.uint64)):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            chunk
        )
    return np.packbits(bit_weights > 0).tobytes()


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, the bitwise majority of the text's shingle hashes.

    Shingles are lowercased word n-grams, including duplicates. A text with fewer than
    `shingle_words` words is one shingle. A text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(_simhash(text, shingle_words) for text in texts.to_pylist())
        return [np.frombuffer(packed, np.int64)]

    return with_batch_columns(
        docs, text_bytes(), compute_fingerprints, "fingerprint long"
    )


def _emit_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["node"].to_numpy()
        keys, row_indices = fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "node": fingerprints[row_indices]})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each tile's matching pairs, and emit edges from members to their root."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        nodes = batch["node"].to_numpy()
        indices = np.arange(len(nodes))
        remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - indices - 1
        roots, left = indices.copy(), indices
        for offset in range(1, remaining_in_tile.max() + 1):
            left = left[remaining_in_tile[left] >= offset]
            diff_bits = (nodes[left] ^ nodes[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            roots = union_sets(roots, matches, matches + offset)
        yield pa.record_batch(
            {
                "source": nodes[roots != indices],
                "target": nodes[roots[roots != indices]],
            }
        )


def cluster_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Add `component` to distinct fingerprints (`node`), linking those within `max_distance` bits.

    Pairwise comparisons are limited to tiles of at most about `2 * tile_side` fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    nodes = materialize_parquet(nodes)
    # Each fingerprint fans out to many blocking keys, so repartition even when the input is small.
    repartitioned = nodes.select("node").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    postings = repartitioned.mapInArrow(_emit_blocking_keys, "key long, node long")
    strip_counts = postings.groupBy("key").agg(
        ceil(count("*") / tile_side).alias("strips")
    )
    skewed_keys = materialize_parquet(strip_counts.filter("strips > 1"))

    num_strips = coalesce("strips", lit(1))
    strip_id = pmod(xxhash64("node"), num_strips)
    tile_id = xxhash64(
        "key", least(strip_id, "other_strip"), greatest(strip_id, "other_strip")
    )
    edges = (
        lookup_join(postings, skewed_keys, ["key"], "left")
        .withColumn("other_strip", explode(sequence(lit(0), num_strips - 1)))
        .select(tile_id.alias("tile"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "source long, target long",
        )
    )
    return with_component(nodes, edges.distinct())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Texts without words all have fingerprint 0, so they share a group. Rows with a null or duplicate
    id are grouped like any other; a group with only null ids has a null `component_id`.
    """
    fingerprints = materialize_parquet(
        with_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    )
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("doc_id")
    )
    nodes = materialize_parquet(cluster_fingerprints(nodes, max_distance))
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    groups = salted_join(nodes, component_ids, ["component"])
    groups = groups.select(col("node").alias("fingerprint"), "component_id")
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by row hash.
    """
    # Using plain columns as the join key lets the join reuse the deduplication shuffle.
    key_cols = {
        "unnumbered": isnull("doc_id"),
        "number": zeroifnull("doc_id"),
        "content": xxhash64(*(named(name).cast("string") for name in docs.columns)),
    }
    aliased_keys = (expr.alias(name) for name, expr in key_cols.items())
    keyed_docs = docs.select(*aliased_keys, "text", struct("*").alias("row"))

    fingerprints = with_simhash(keyed_docs, shingle_words).withColumn(
        "first", struct(*key_cols)
    )
    min_key = F.min("first").alias("first")
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(min_key)
    groups = cluster_fingerprints(nodes, max_distance).groupBy("component").agg(min_key)
    canonical_keys = materialize_parquet(groups.select("first.*"))

    row_num = row_number().over(Window.partitionBy(*key_cols).orderBy("content"))
    deduplicated = keyed_docs.select(*key_cols, "row", row_num.alias("copy")).filter(
        "copy = 1"
    )
    return deduplicated.join(canonical_keys, list(key_cols)).select("row.*")
