"""Near-duplicate detection: fingerprint bands generate candidates, edit distance verifies them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from milepost.llm.batches import limit_arrow_batch_size
from milepost.llm.edit_embedding import bands, with_edit_fingerprint
from milepost.operators.components import with_component
from milepost.operators.joins import (
    build_bloom_filter,
    lookup_join,
    salted_join,
    split_by_bloom_filter,
)
from milepost.session import shuffle_cleanup
from milepost.sources.scratch import materialize_parquet, temporary_folder

_STRIP = 64
# Up to this many edits, the diagonal algorithm is faster than the banded one on long texts.
_SMALL_EDIT_THRESHOLD = 32
_BLOCK = 256
_EDGE_SCHEMA = "source long, target long"


def _common_prefix_length(left: str, left_pos: int, right: str, right_pos: int) -> int:
    """Return the length of the common prefix at the given positions, using galloping search."""
    limit = min(len(left) - left_pos, len(right) - right_pos)
    length = 0
    step = 1
    while step := min(step, limit - length):
        if left.startswith(
            right[right_pos + length : right_pos + length + step], left_pos + length
        ):
            length, step = length + step, step * 2
        else:
            step //= 2
    return length


def _diagonal_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds `limit`.

    Tracks the furthest point on each diagonal (Ukkonen, 1985), in about O(length + limit^2) time.
    """
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(limit + 1 if abs(target_diagonal) <= limit else 0):
        get_prev, furthest = furthest.get, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            pos = max(
                get_prev(diagonal, -1) + 1,
                get_prev(diagonal + 1, -1) + 1,
                get_prev(diagonal - 1, -1),
            )
            pos = min(pos, len(left), len(right) - diagonal)
            furthest[diagonal] = pos + _common_prefix_length(
                left, pos, right, pos + diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return edits
    return None


def _banded_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds `limit`.

    The text lengths must differ by at most `limit`. Each column of the DP matrix is stored as two
    bit vectors of positive (`vp`) and negative (`vn`) vertical deltas (Myers, 1999). They cover
    rows `top` to `bottom`, the band within `limit` of the current block of columns.
    """
    code_points = np.frombuffer(left.encode("utf-32-le", "surrogatepass"), np.uint32)
    char_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(right)
    }
    top = bottom = vp = vn = top_distance = 0

    def get_distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(right) + 1, _BLOCK):
        block = right[start : start + _BLOCK]
        end = start + len(block)
        first = max(start - limit, 0)
        last = min(end + limit, len(left))
        vp |= (1 << last - top) - (1 << bottom - top)
        top_distance, vp, vn = (
            get_distance_at(first) + len(block),
            vp >> first - top,
            vn >> first - top,
        )
        top, bottom, band_mask = first, last, (1 << last - first) - 1
        match_masks = {char: char_masks[char] >> top & band_mask for char in set(block)}
        for char in block:
            eq = match_masks[char]
            d0 = ((eq & vp) + vp ^ vp) | eq | vn
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp, vn = (
                (vp & d0) << 1 | band_mask ^ (d0 | hp)
            ) & band_mask, hp & d0 & band_mask
        # Exit early: distances never decrease along the diagonal that ends in the result.
        if (row := end + len(left) - len(right)) >= 0 and get_distance_at(row) > limit:
            return None
    return get_distance_at(len(left))


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `limit`."""
    if abs(len(left) - len(right)) > limit:
        return None
    diagonal_limit = min(_SMALL_EDIT_THRESHOLD, isqrt(len(left)) // 4)
    distance = _diagonal_edit_distance(left, right, min(limit, diagonal_limit))
    if distance is not None or limit <= diagonal_limit:
        return distance
    # Strip the common prefix and suffix. Neither this nor reversing both texts changes the distance.
    for _ in range(2):
        prefix_length = _common_prefix_length(left, 0, right, 0)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return _banded_edit_distance(left, right, limit)


@dataclass(frozen=True)
class EditThreshold:
    """Maximum distance for a match: `share` of the longer text's length, capped at `edits` if set."""

    edits: int | None = None
    share: float = 0.05

    def distance(self, left: str | None, right: str | None) -> int | None:
        """Return the edit distance, or None if it exceeds the threshold or either text is None."""
        if left is None or right is None:
            return None
        relative_limit = int(self.share * max(len(left), len(right)))
        limit = (
            relative_limit if self.edits is None else min(self.edits, relative_limit)
        )
        return edit_distance(left, right, limit)


def shares_band(left: Column, right: Column) -> Column:
    """Return whether two fingerprints share a band, making their texts a candidate pair."""
    return arrays_overlap(bands(left), bands(right))


def verified_edit_distance(
    texts: tuple[Column, Column],
    fingerprints: tuple[Column, Column],
    threshold: EditThreshold = EditThreshold(),
) -> Column:
    """Return a pair's edit distance if it shares a band and is within `threshold`, else null.

    Only the texts of candidate pairs are read. Materialize the fingerprints first if memory is
    limited: a task that both computes them and verifies pairs needs a Python worker for each step.
    """

    @arrow_udf("int")
    def distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(threshold.distance, left.to_pylist(), right.to_pylist())),
            pa.int32(),
        )

    is_candidate = shares_band(*fingerprints)
    return distances(*(when(is_candidate, make_valid_utf8(text)) for text in texts))


def _verify_tile_pairs(tile: pa.Table, threshold: EditThreshold) -> pa.Table:
    """Verify a tile's probes against its members, skipping pairs that are already connected.

    A probe with `own_bands` only verifies pairs whose lowest shared band is in that list. A pair of
    probes occurs twice, once in each order, and is verified by the probe with the lower node id.
    """
    rows, edges = tile.to_pylist(), []
    parents = {row["group"]: row["group"] for row in rows}

    def find_root(row: dict) -> int:
        group_id = row["group"]
        while parents[group_id] != group_id:
            group_id = parents[group_id]
        return group_id

    def should_verify(probe: dict, member: dict) -> bool:
        if member["probes"] and member["node"] < probe["node"]:
            return False
        if probe["own_bands"] is None:
            return True
        shared_bands = set(probe["bands"]).intersection(member["bands"])
        return min(shared_bands, default=None) in probe["own_bands"]

    sides = ([row for row in rows if row["is_probe"] == side] for side in (True, False))
    for probe, member in product(*sides):
        if find_root(probe) == find_root(member) or not should_verify(probe, member):
            continue
        if threshold.distance(probe["text"], member["text"]) is not None:
            parents[find_root(member)] = find_root(probe)
            edges.append({"source": probe["node"], "target": member["node"]})
    return pa.Table.from_pylist(
        edges, pa.schema({"source": pa.int64(), "target": pa.int64()})
    )


def _build_match_edges(
    members: DataFrame, texts: DataFrame, threshold: EditThreshold, scratch_dir: str
) -> DataFrame:
    """Build edges connecting each bucket's probes to their matches, without materializing all pairs.

    `members` has `bucket`, `node`, its current `group`, `own_bands` and `is_probe`. Probes and
    members are hash-partitioned into strips, and each pair of strips (a tile) is one unit of work.
    """
    members = materialize_parquet(members, scratch_dir)
    counts = {"probe_strips": count_if("is_probe"), "member_strips": F.count("*")}
    agg_exprs = (ceil(count / _STRIP).alias(name) for name, count in counts.items())
    strip_counts = members.groupBy("bucket").agg(*agg_exprs).filter("probe_strips > 0")
    with_counts = materialize_parquet(
        lookup_join(members, strip_counts, ["bucket"]), scratch_dir
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "bucket",
            "node",
            "group",
            "own_bands",
            col("is_probe").alias("probes"),
            lit(side == "probe").alias("is_probe"),
            pmod(xxhash64("node"), f"{side}_strips").alias(f"{side}_strip"),
            explode(sequence(lit(0), col(f"{other_side}_strips") - 1)).alias(
                f"{other_side}_strip"
            ),
        )

    probes = assign_tiles(with_counts.filter("is_probe"), "probe", "member")
    tiles = salted_join(
        probes.unionByName(assign_tiles(with_counts, "member", "probe")),
        texts,
        ["node"],
    )
    by_tile = tiles.groupBy("bucket", "probe_strip", "member_strip")
    return materialize_parquet(
        by_tile.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, threshold), _EDGE_SCHEMA
        ),
        scratch_dir,
    )


def _find_roots(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each child `node` with the `root` of its tree, given parent-to-child edges."""
    ancestors = edges.selectExpr("target AS node", "source AS root")
    while True:
        next_ancestors = ancestors.selectExpr("node AS root", "root AS further")
        joined = materialize_parquet(
            lookup_join(ancestors, next_ancestors, ["root"], "left"), scratch_dir
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return ancestors
        ancestors = joined.select("node", coalesce("further", "root").alias("root"))


def _assign_groups(texts: DataFrame, edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each `node` with the minimum `first` id in its connected component."""
    nodes = materialize_parquet(
        with_component(texts.select("node", "first"), edges), scratch_dir
    )
    group_ids = nodes.groupBy("component").agg(F.min("first").alias("first"))
    return materialize_parquet(
        lookup_join(nodes.drop("first"), group_ids, ["component"]).drop("component"),
        scratch_dir,
    )


def _find_shared_bands(nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return a row per `band` and `node` for the bands shared by multiple distinct texts."""
    postings = nodes.select("node", explode(bands(col("fingerprint"))).alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min("node").alias("lowest"), F.count("*").alias("n")
    )
    buckets = materialize_parquet(buckets.filter("n > 1"), scratch_dir)
    candidates, _ = split_by_bloom_filter(
        postings, build_bloom_filter(buckets, ["band"]), ["band"]
    )
    return materialize_parquet(
        lookup_join(materialize_parquet(candidates, scratch_dir), buckets, ["band"]),
        scratch_dir,
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame, scratch_dir: str) -> DataFrame:
    """Fetch each node's `text` and `bands`. A Bloom filter drops most other texts at the scan."""
    hashed_docs = docs.select(text_digest(), coalesce("text", lit("")).alias("text"))
    candidates, _ = split_by_bloom_filter(
        hashed_docs, build_bloom_filter(nodes, ["digest"]), ["digest"]
    )
    texts = (
        candidates.groupBy("digest")
        .agg(F.min("text").alias("text"))
        .join(nodes, "digest")
    )
    with_bands = texts.select(
        "node", "first", "text", bands(col("fingerprint")).alias("bands")
    )
    return materialize_parquet(with_bands, scratch_dir)


def _cluster_candidates(
    shared_bands: DataFrame,
    texts: DataFrame,
    threshold: EditThreshold,
    scratch_dir: str,
) -> DataFrame:
    """Group distinct texts with `_assign_groups`, as if every candidate pair had been verified.

    The first pass compares each text only with the lowest node that it shares a band with, which
    connects a group of near-duplicates at one comparison per text. In the second pass, bands with
    the same lowest node form one bucket, so a text is shuffled once for all of them. An edge can
    only be missing if an endpoint is outside its bucket's largest group, so only those nodes are
    used as probes.
    """
    assignments = (
        shared_bands.filter("node != lowest")
        .groupBy("node")
        .agg(F.min("lowest").alias("bucket"))
    )
    representatives = assignments.selectExpr("bucket AS node", "bucket").distinct()
    first_pass = assignments.unionByName(representatives).selectExpr(
        "*",
        "node AS group",
        "node = bucket AS is_probe",
        "CAST(NULL AS array<long>) AS own_bands",
    )
    edges = _build_match_edges(first_pass, texts, threshold, scratch_dir)

    by_bucket = shared_bands.groupBy(col("lowest").alias("bucket"), "node")
    members = by_bucket.agg(collect_list("band").alias("own_bands"))
    with_roots = members.join(_find_roots(edges, scratch_dir), "node", "left")
    members = materialize_parquet(
        with_roots.withColumn("group", coalesce("root", "node")).drop("root"),
        scratch_dir,
    )
    group_sizes = members.groupBy("bucket", "group").count()
    largest_group = F.max(struct("count", "group"))["group"].alias("largest")
    members = lookup_join(
        members, group_sizes.groupBy("bucket").agg(largest_group), ["bucket"]
    )
    second_pass = members.withColumn("is_probe", expr("group != largest"))
    return _assign_groups(
        texts,
        edges.unionByName(
            _build_match_edges(second_pass, texts, threshold, scratch_dir)
        ),
        scratch_dir,
    )


def text_digest() -> Column:
    """Return the SHA-256 `digest` of the `text` column, treating null as empty."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def group_distinct_texts(
    docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    seed: int = 0,
    fingerprints: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct text's `digest` and the `group_id` that `group_by_edit_distance` assigns.

    `docs` is scanned twice, so that only texts that share a band are shuffled or materialized. A
    caller that has the `doc_id`, `digest` and `fingerprint` of every row can pass them as
    `fingerprints`, which skips the first scan and most of the work.
    """
    spark = docs.sparkSession
    if fingerprints is None:
        fingerprinted = with_edit_fingerprint(docs.select("doc_id", "text"), seed=seed)
        fingerprints = fingerprinted.withColumn("digest", text_digest())
    with temporary_folder(spark) as scratch_dir, shuffle_cleanup(
        spark
    ), limit_arrow_batch_size(spark):
        nodes = (
            fingerprints.select("doc_id", "digest", "fingerprint")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first"),
                F.first("fingerprint").alias("fingerprint"),
            )
        )
        nodes = materialize_parquet(
            nodes.withColumn("node", monotonically_increasing_id()), scratch_dir
        )
        shared_bands = _find_shared_bands(nodes, scratch_dir)
        candidates = materialize_parquet(
            nodes.join(shared_bands, "node", "left_semi"), scratch_dir
        )
        clusters = _cluster_candidates(
            shared_bands,
            _fetch_node_texts(candidates, docs, scratch_dir),
            threshold,
            scratch_dir,
        )
        groups = nodes.join(
            clusters.selectExpr("node", "first AS reached"), "node", "left"
        )
        return materialize_parquet(
            groups.select("digest", coalesce("reached", "first").alias("group_id"))
        )


def group_by_edit_distance(
    docs: DataFrame, threshold: EditThreshold = EditThreshold(), seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id` and `group_id`, the smallest id in its component of matches.

    Every match is verified, and identical texts always share a group. Recall for other matches
    decreases with their edit distance. Null text is treated as empty. Rows with a null or
    duplicate id are processed like any other; a group with only null ids has a null `group_id`.
    """
    digests = materialize_parquet(docs.select("doc_id", text_digest()))
    return salted_join(
        digests, group_distinct_texts(docs, threshold, seed), ["digest"]
    ).drop("digest")
