"""Exact substring deduplication with a sharded suffix array, keeping first occurrences.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the lowest rolling hash
among its shorter substrings. Equal windows have equal anchors, so the suffix array can be sharded
by anchor. Consecutive windows that share an anchor are shuffled together as a *fragment*.

1. Count anchors. A fragment with a unique anchor cannot be a duplicate and is never shuffled.
2. Deduplicate identical fragments, keeping the earliest, so later steps process only one copy.
3. Split skewed anchors that still have too many fragments, using anchors of longer substrings.
4. Suffix-sort each shard by prefix-free parsing, which makes equal windows adjacent. The earliest
   of each run is the *original*, and all other windows are duplicates.

Hashes are only used for partitioning. Windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    equal_null,
    flatten,
    get,
    isnull,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from milepost.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    run_starts,
    split_batches,
    spans,
    text_bytes,
    rebatch_by_key,
)
from milepost.llm.prefix_free import rolling_hashes, suffix_order
from milepost.operators.joins import lookup_join, union_all
from milepost.session import overridden
from milepost.sources.scratch import materialize_parquet, temporary_folder

Batches = Iterator[pa.RecordBatch]

# Defines corpus order: `unnumbered` sorts null ids last; `variant` orders texts that share an id.
_DOCUMENT_KEY = ["unnumbered", "number", "variant"]
_DOCUMENT_KEY_SCHEMA = "unnumbered boolean, number long, variant int"
# A window range in a document is packed into a long: start in the high 32 bits, length in the low.
_LOW_32_BITS_MASK = 0xFFFFFFFF
_SCAN_WINDOWS = 1 << 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def _iter_fragments(
    data: bytes, offsets: np.ndarray, length: int, width: int
) -> Iterator[tuple]:
    """Yield arrays of fragment rows, starts, window counts and anchors for concatenated texts."""
    for base in range(0, len(data) - length + 1, _SCAN_WINDOWS):
        chunk = np.frombuffer(data[base : base + _SCAN_WINDOWS + length - 1], np.uint8)
        hashes = rolling_hashes(chunk, width).view(np.int64)
        indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes))
        min_indices = (
            _sliding_minimum(indexed_hashes, length - width + 1) & _LOW_32_BITS_MASK
        )

        end = base + len(min_indices)
        starts = np.union1d(
            base + run_starts(min_indices), offsets[(offsets > base) & (offsets < end)]
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        n_windows = (
            np.minimum(np.append(starts[1:], end), offsets[rows + 1] - length + 1)
            - starts
        )
        valid = n_windows > 0
        yield rows[valid], starts[valid], n_windows[valid], hashes[
            min_indices[starts[valid] - base]
        ]


def _batch_with_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | columns
    )


def _concat_texts(batch: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    return b"".join(batch["text"].to_pylist()), lengths_to_offsets(
        value_lengths(batch["text"])
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_flag_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each maximal run of set flags within a text."""
    bounds = np.union1d(run_starts(flags), offsets)
    starts = bounds[:-1][flags[bounds[:-1]]]
    ends = bounds[1:][flags[bounds[:-1]]]
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def _original_window_mask(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Return a per-byte mask marking the start of each window listed in the `originals` column."""
    ranges = pc.list_flatten(batch["originals"]).to_numpy()
    starts = np.repeat(offsets[:-1], value_lengths(batch["originals"])) + (ranges >> 32)
    return _coverage_mask(starts, starts + (ranges & _LOW_32_BITS_MASK), offsets[-1])


def _extract_anchors(batches: Batches, length: int, width: int) -> Batches:
    for batch in split_batches(batches):
        data, offsets = _concat_texts(batch)
        for rows, starts, n_windows, anchors in _iter_fragments(
            data, offsets, length, width
        ):
            ranges = (starts - offsets[rows]) << 32 | n_windows
            yield _batch_with_document_keys(batch, rows, windows=ranges, anchor=anchors)


def _extract_fragments(batches: Batches, length: int, width: int) -> Batches:
    for batch in split_batches(batches):
        data, offsets = _concat_texts(batch)
        is_original = _original_window_mask(batch, offsets)
        shift = batch["start"].to_numpy() - offsets[:-1]
        for fragments in _iter_fragments(data, offsets, length, width):
            rows, starts, n_windows, anchors = (
                values[~is_original[fragments[1]]] for values in fragments
            )
            bounds = zip(starts.tolist(), (starts + n_windows + length - 1).tolist())
            texts = pa.array([data[start:end] for start, end in bounds], pa.binary())
            yield _batch_with_document_keys(
                batch, rows, start=starts + shift[rows], text=texts, anchor=anchors
            )


def _sort_shards(batches: Batches, length: int) -> Batches:
    for shard in rebatch_by_key(batches, "anchor"):
        # Sort in corpus order so that a window's first occurrence has the lowest position.
        shard = shard.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
        )
        data, offsets = _concat_texts(shard)
        order = suffix_order(data, spans(offsets[:-1], np.diff(offsets) - length + 1))
        windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)

        is_original = np.zeros(len(data), bool)
        is_original[np.minimum.reduceat(order, run_starts(windows[order]))] = True
        rows, starts, ends = _find_flag_runs(is_original, offsets)
        doc_positions = shard["start"].to_numpy()[rows] + starts - offsets[rows]
        yield _batch_with_document_keys(
            shard, rows, windows=doc_positions << 32 | ends - starts
        )


def _remove_repeated_spans(batches: Batches, length: int) -> Batches:
    for batch in split_batches(batches):
        data, offsets = _concat_texts(batch)
        window_start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_window_start = _coverage_mask(offsets[:-1], window_start_limits, len(data))
        _, starts, ends = _find_flag_runs(
            is_window_start & ~_original_window_mask(batch, offsets), offsets
        )
        is_removed = _coverage_mask(starts, ends + length - 1, len(data))

        rows, starts, ends = _find_flag_runs(is_removed, offsets)
        run_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        output_offsets = (
            offsets - lengths_to_offsets(ends - starts)[run_offsets]
        ).astype(np.int32)
        buffers = map(
            pa.py_buffer, (output_offsets, np.frombuffer(data, np.uint8)[~is_removed])
        )
        runs = pa.record_batch(
            {"start": starts - offsets[rows], "end": ends - offsets[rows]}
        )
        yield pa.record_batch(
            {
                "doc_id": pc.if_else(batch["unnumbered"], None, batch["number"]),
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    run_offsets, runs.to_struct_array()
                ),
                "kept": pa.Array.from_buffers(
                    pa.binary(), len(batch), [None, *buffers]
                ),
            }
        )


def _merge_adjacent_ranges(ranges: Column) -> Column:
    """Merge adjacent ranges in a sorted array of packed window ranges."""

    def range_start(window_range: Column) -> Column:
        return shiftright(window_range, 32)

    def range_end(window_range: Column) -> Column:
        return range_start(window_range) + window_range.bitwiseAND(_LOW_32_BITS_MASK)

    def has_gap_after(i: Column) -> Column:
        return ~equal_null(range_end(get(ranges, i)), range_start(get(ranges, i + 1)))

    starts = transform(F.filter(ranges, lambda _, i: has_gap_after(i - 1)), range_start)
    ends = transform(F.filter(ranges, lambda _, i: has_gap_after(i)), range_end)
    return zip_with(starts, ends, lambda start, end: shiftleft(start, 32) + end - start)


def _collect_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    """Collect window ranges into one list per document.

    Each task holds few ranges per document, so they are shuffled without partial aggregation.
    """
    by_document = ranges.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
    range_lists = by_document.agg(collect_list("windows").alias(output_col)).withColumn(
        output_col, sort_array(output_col)
    )
    return materialize_parquet(
        range_lists.withColumn(output_col, _merge_adjacent_ranges(col(output_col)))
    )


def _find_unique_anchor_windows(
    corpus: DataFrame, length: int, width: int
) -> DataFrame:
    """Return the window ranges whose anchor occurs only once in the corpus."""
    schema = f"{_DOCUMENT_KEY_SCHEMA}, windows long, anchor long"
    location_columns = [*_DOCUMENT_KEY, "windows"]
    return (
        corpus.mapInArrow(partial(_extract_anchors, length=length, width=width), schema)
        .groupBy("anchor")
        .agg(
            count("*").alias("count"),
            *(F.min(name).alias(name) for name in location_columns),
        )
        .filter("count = 1")
        .select(*location_columns)
    )


def _deduplicate_fragments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Return the first occurrence of each fragment, excluding those known to be originals."""
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start long, text binary, anchor long"
    return (
        segments.mapInArrow(
            partial(_extract_fragments, length=length, width=width), schema
        )
        .groupBy("anchor", "text")
        .agg(F.min(struct(*_DOCUMENT_KEY, "start")).alias("earliest"))
        .select("earliest.*", "text", "anchor")
    )


def _split_skewed_anchors(
    segments: DataFrame, length: int, widths: list[int], crowd: int, folder: str
) -> Iterator[DataFrame]:
    """Yield tables with at most `crowd` fragments per anchor. The last width must be `length`."""
    for width in widths:
        fragments = materialize_parquet(
            _deduplicate_fragments(segments, length, width), folder, compression="zstd"
        )
        skewed_anchors = (
            fragments.groupBy("anchor").count().filter(col("count") > crowd)
        )
        if (
            width == length
            or (skewed_anchors := materialize_parquet(skewed_anchors, folder)).isEmpty()
        ):
            yield fragments
            return
        yield lookup_join(fragments, skewed_anchors, ["anchor"], "left_anti")
        segments = lookup_join(fragments, skewed_anchors, ["anchor"], "left_semi")
        segments = segments.withColumn("originals", array().cast("array<long>"))


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, crowd: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Returns one
    row per row of `docs`: `doc_id`, `n_bytes`, the maximal `removed` byte ranges (`start`, `end`),
    and the `kept` bytes, which may contain partial multi-byte characters. Other columns are ignored.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    `crowd` is the maximum number of fragments that must be sorted together (the skew threshold);
    it does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    widths = [max(length // 3, 1), max(3 * length // 4, 1), length]
    corpus = docs.select(
        isnull("doc_id").alias("unnumbered"),
        zeroifnull("doc_id").cast("long").alias("number"),
        F.hash("text").alias("variant"),
        text_bytes().alias("text"),
    )

    # Each step is materialized, so its shuffle files can be deleted before the next step runs.
    with temporary_folder(spark) as folder, overridden(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        unique_ranges = _collect_ranges_by_document(
            _find_unique_anchor_windows(corpus, length, widths[0]), "originals"
        )
        corpus = corpus.join(unique_ranges, _DOCUMENT_KEY, "left")
        segments = corpus.withColumn("start", lit(0).cast("long"))
        first_occurrences = (
            union_all(_split_skewed_anchors(segments, length, widths, crowd, folder))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_sort_shards, length=length),
                f"{_DOCUMENT_KEY_SCHEMA}, windows long",
            )
        )
        first_occurrences = _collect_ranges_by_document(first_occurrences, "earliest")

    originals = flatten(array_compact(array("originals", "earliest")))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return (
        corpus.join(first_occurrences, _DOCUMENT_KEY, "left")
        .select(*_DOCUMENT_KEY, "text", originals.alias("originals"))
        .mapInArrow(partial(_remove_repeated_spans, length=length), schema)
    )
