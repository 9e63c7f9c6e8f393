"""Score texts with a word-level probabilistic suffix tree.

This follows Ron, Singer and Tishby, "The power of amnesia" (1996). The root is the add-one smoothed
unigram distribution. A longer context is considered if it is frequent, and becomes a state if its
next-token distribution diverges enough from that of its suffix. Each token is scored in the longest
state that is a suffix of its history.

Counts cover the full training corpus and the frequency threshold is fixed, so the vocabulary and
tree levels are unbounded and stored as tables. A token's log probability is the sum of its root log
probability, the backoff weight of each state that is a suffix of its history, and a correction from
each such state that stores the token. A text's score is therefore its root score plus one term per
frequent n-gram: that n-gram's correction and, if it is a state, its backoff weight. The most
frequent terms are broadcast, and the rest are looked up in a sharded table. Words and n-grams are
identified by 64-bit hashes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    nvl2,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from milepost.llm.batches import (
    run_starts,
    split_batches,
    slices_by_size,
    text_bytes,
    with_batch_columns,
)
from milepost.llm.packets import (
    PACKET_SCHEMA,
    pack_records,
    assign_shards,
    iter_packets,
    iter_shard_records,
)
from milepost.llm.terms import BloomFilter, TermTable, scrambled, split_by_frequency
from milepost.operators.joins import SALTS_PER_TASK, union_all
from milepost.session import shuffle_cleanup, get_shuffle_partitions
from milepost.sources.scratch import materialize_parquet, temporary_folder

# Words are lowercased, so an uppercase letter is safe to use as the end-of-text token.
_END_TOKEN = b"E"
# Absolute discount: subtracted from each continuation count and redistributed via backoff.
_DISCOUNT = 0.75
# Approximate number of counts or terms a task processes at once, and text size per scoring batch.
_RECORDS_PER_SHARD = 500_000
_SCORING_BATCH_BYTES = 1 << 20
# The corpus size is unknown while counting words, so each task gets several small shards.
_WORD_SHARDS_PER_TASK = 8
# Arrays built from this much text fit in the CPU cache.
_CACHED_BYTES = 1 << 17
# Approximate cap on counts shuffled per wave (pass): per token or absolute, whichever is larger.
_WAVE_COUNTS_PER_TOKEN = 0.4
_WAVE_COUNTS = 5_000_000
# Target number of lookups per scoring wave: per corpus token or absolute, whichever is larger.
_WAVE_LOOKUPS_PER_TOKEN = 0.25
_LOOKUPS_PER_WAVE = 5_000_000
# When scoring takes several waves, each wave's lookups are split into this many rounds.
_LOOKUP_ROUNDS = 3
# Rows containing packets are large, and a reader buffers thousands of rows per row group.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_WORD_COUNT_DTYPE = np.dtype([("key", "i8"), ("count", "u4")])
_NGRAM_COUNT_DTYPE = np.dtype([("context", "i8"), ("suffix", "i8"), ("count", "u4")])
_TERM_DTYPE = np.dtype([("key", "i8"), ("term", "f8"), ("deeper", "u2")])
# A lookup request is a key and the slot that accumulates its result. A batch has two slots per
# text, for n-grams and for rare words. Slots compress well when packed separately from the keys.
_LOOKUP_REQUEST_DTYPE = np.dtype([("key", "i8")])
_REQUEST_SLOT_DTYPE = np.dtype([("slot", "u4")])
_LOOKUP_RESULT_DTYPE = np.dtype([("term", "f8"), ("slot", "u4"), ("deeper", "i8")])


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of `data`, which needs eight bytes of padding after the last range."""
    int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    lengths = ends - starts
    hashes = scrambled(
        scrambled(int64_view[starts] << 8 * np.maximum(8 - lengths, 0)) + lengths
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = scrambled(
        hashes[over_8_bytes] ^ int64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    bounds = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    digests = (xxh3_64_intdigest(data[start:end]) for start, end in bounds)
    hashes[over_16_bytes] = np.fromiter(digests, np.uint64).view(np.int64)
    return hashes


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and each text's offset into it."""
    parts = (part for text in texts.to_pylist() for part in (text.lower(), _END_TOKEN))
    data = b" ".join([b"", *parts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == ord(" ")) | (codes >= ord("\t")) & (codes <= ord("\r"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    offsets = np.append(0, np.flatnonzero(codes[starts] == ord(_END_TOKEN)) + 1)
    return _hash_ranges(data, starts, ends), offsets


def _key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute each n-gram's key from the keys of its context and suffix (n-1)-grams."""
    return scrambled(contexts) + suffixes


def _extend_ngrams(
    ngrams: np.ndarray, valid: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context and a validity mask, given the `length`-grams ending at each.

    The previous text's end token also serves as the start-of-text marker.
    """
    has_context = np.roll(valid, 1)
    if length > 1:
        has_context[offsets[:-1]] = False
    return np.roll(ngrams, 1), has_context


@dataclass(frozen=True)
class TreeLevel:
    """The states for one context length, and all frequent n-grams that are one word longer."""

    states: DataFrame
    sequences: DataFrame


@dataclass(frozen=True)
class _NgramTermTable:
    """Lookup table of each n-gram's contribution to a text's score and total state depth."""

    keys: pd.Index
    terms: np.ndarray
    deeper: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | np.ndarray) -> _NgramTermTable:
        """Build a table from the `key`, `term` and `deeper` columns."""
        keys, terms, depth_deltas = (
            np.asarray(rows[name]).astype(_TERM_DTYPE[name])
            for name in _TERM_DTYPE.names
        )
        return cls(pd.Index(keys), terms, depth_deltas)

    def add(
        self, keys: np.ndarray, text_ids: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Add each key's two values to its text's column of `sums`; return a mask of keys found."""
        indices = self.keys.get_indexer(keys)
        found = indices >= 0
        indices = indices[found]
        text_ids = text_ids[found]
        for row, values in zip(sums, (self.terms, self.deeper)):
            row += np.bincount(text_ids, values[indices], len(row))
        return found


@dataclass(frozen=True)
class SuffixTree:
    """The broadcast part of a model, with a Bloom filter of the n-grams that are not broadcast."""

    words: TermTable
    sequences: _NgramTermTable
    unshipped: BloomFilter | None
    depth: int
    shards: int

    def score(self, texts: pa.Array) -> list:
        """Compute partial scores from the broadcast terms, and lookup requests for the rest.

        Returns each text's token count, total state depth, root score, tree score and number of
        unresolved words. The first text also carries all word and n-gram requests for the batch,
        as one packet per shard.
        """
        tokens, offsets = _tokenize(texts)
        is_common, root_terms = self.words.find(tokens)
        rare_indices = np.flatnonzero(~is_common)
        base_scores = np.add.reduceat(root_terms, offsets[:-1])
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        sums = np.zeros((2, len(texts)))
        ngrams, valid = tokens, np.ones(len(tokens), bool)
        requests = [np.stack([~tokens[rare_indices], 2 * text_ids[rare_indices] + 1])]
        for length in range(self.depth + 1):
            if length:
                contexts, has_context = _extend_ngrams(ngrams, valid, offsets, length)
                ngrams = _key(contexts, ngrams)
                valid = valid & has_context
            indices = np.flatnonzero(valid)
            keys, slots = ngrams[indices], text_ids[indices]
            found = self.sequences.add(keys, slots, sums)
            if self.unshipped:
                lookup_indices = np.flatnonzero(~found)
                lookup_indices = lookup_indices[
                    self.unshipped.passes(keys[lookup_indices])
                ]
                requests.append(
                    np.stack([keys[lookup_indices], 2 * slots[lookup_indices]])
                )
                found[lookup_indices] = True
            if length:
                valid[indices] = found

        keys, slots = np.concatenate(requests, axis=1)
        shard_ids = assign_shards(keys, self.shards)
        packets = pack_records(shard_ids, _LOOKUP_REQUEST_DTYPE, keys)
        packets = packets.append_column(
            "askers", pack_records(shard_ids, _REQUEST_SLOT_DTYPE, slots)["packet"]
        )
        return [
            np.diff(offsets),
            sums[1].astype(np.int64),
            base_scores,
            base_scores + sums[0],
            np.diff(np.searchsorted(rare_indices, offsets)),
            pa.ListArray.from_arrays(
                [0, *[len(packets)] * len(texts)], packets.to_struct_array()
            ),
        ]


@dataclass(frozen=True)
class _PortableTree:
    """Wrapper that unpickles as its `tree`, including code that a plain broadcast would omit."""

    tree: SuffixTree

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.tree),)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted tree and its vocabulary: the `count` of each `key` over `train_tokens` tokens."""

    tree: SuffixTree
    vocabulary: DataFrame
    levels: tuple[TreeLevel, ...]
    unshipped: DataFrame | None
    train_tokens: int
    distinct_tokens: int
    # Recommended number of scoring passes for a corpus similar to the training corpus.
    waves: int
    # The part of the vocabulary that is not broadcast.
    rare_words: DataFrame


def _count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each token `key`."""
    num_shards = _WORD_SHARDS_PER_TASK * get_shuffle_partitions(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = [
                _tokenize(chunk["text"])[0]
                for chunk in split_batches([batch], size=_CACHED_BYTES)
            ]
            keys, counts = np.unique(np.concatenate(tokens), return_counts=True)
            yield pack_records(
                assign_shards(keys, num_shards), _WORD_COUNT_DTYPE, keys, counts
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in iter_shard_records(batches, _WORD_COUNT_DTYPE):
            key_indices, keys = pd.factorize(records["key"].copy())
            counts = np.bincount(key_indices, records["count"]).astype(np.int64)
            yield pa.record_batch([keys, counts], ["key", "count"])

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, PACKET_SCHEMA
    )
    by_shard = partial_counts.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(merge_counts, "key long, count long")


def _estimate_shard_count(docs: DataFrame, num_records: int) -> int:
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(num_records / _RECORDS_PER_SHARD),
    )


def _count_frequent_ngrams(
    docs: DataFrame,
    prev_ngrams: DataFrame,
    depth: int,
    min_count: int,
    total_tokens: int,
    folder: str,
) -> DataFrame:
    """Return the `key`, `context`, `suffix` and `count` of frequent n-grams of `depth` + 1 tokens.

    An n-gram can only be frequent if both its context and suffix are in `prev_ngrams`. Each wave
    scans the full corpus for a subset of the keys, so only that wave's partial counts are on disk.
    """
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(prev_ngrams).words
    )
    (max_candidates,) = prev_ngrams.agg(F.sum("count")).first()
    waves = math.ceil(
        max_candidates / max(_WAVE_COUNTS_PER_TOKEN * total_tokens, _WAVE_COUNTS)
    )
    num_shards = _estimate_shard_count(docs, max_candidates // waves)

    def find_candidates(texts: pa.Array, wave: int) -> tuple[np.ndarray, ...]:
        ngrams, offsets = _tokenize(texts)
        valid = np.ones(len(ngrams), bool)
        for length in range(1, depth):
            contexts, valid = _extend_ngrams(ngrams, valid, offsets, length)
            ngrams = _key(contexts, ngrams)
        contexts, has_context = _extend_ngrams(ngrams, valid, offsets, depth)
        keys = _key(contexts, ngrams)
        indices = np.flatnonzero(
            valid & has_context & ((keys >> 32 & 0xFFFF) * waves >> 16 == wave)
        )
        for subgrams in (ngrams, contexts):
            indices = indices[
                BloomFilter(bloom_broadcast.value).passes(subgrams[indices])
            ]
        return keys[indices], contexts[indices], ngrams[indices]

    def count_batch(texts: pa.Array, wave: int) -> pa.RecordBatch:
        candidates = [
            find_candidates(texts[chunk], wave)
            for chunk in slices_by_size(texts, _CACHED_BYTES)
        ]
        keys, contexts, suffixes = map(np.concatenate, zip(*candidates))
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        first = order[starts]
        counts = np.diff(starts, append=len(keys))
        return pack_records(
            assign_shards(keys[first], num_shards),
            _NGRAM_COUNT_DTYPE,
            contexts[first],
            suffixes[first],
            counts,
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in iter_shard_records(batches, _NGRAM_COUNT_DTYPE):
            keys = _key(records["context"], records["suffix"])
            order = np.argsort(keys)
            starts = run_starts(keys[order])
            counts = np.add.reduceat(records["count"][order].astype(np.int64), starts)
            indices = order[starts[counts >= min_count]]
            columns = [
                keys[indices],
                records["context"][indices],
                records["suffix"][indices],
            ]
            yield pa.record_batch(
                [*columns, counts[counts >= min_count]],
                ["key", *_NGRAM_COUNT_DTYPE.names],
            )

    def count_wave(wave: int) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                count_batch(batch["text"], wave) for batch in split_batches(batches)
            )

        partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
            count_partition, PACKET_SCHEMA
        )
        by_shard = partial_counts.repartition(num_shards, "shard").sortWithinPartitions(
            "shard"
        )
        return by_shard.mapInArrow(
            merge_counts, "key long, context long, suffix long, count long"
        )

    frequent_ngrams = union_all(
        [materialize_parquet(count_wave(wave), folder) for wave in range(waves)]
    )
    bloom_broadcast.unpersist()
    return frequent_ngrams


def _find_skewed_keys(prev_ngrams: DataFrame, total_tokens: int) -> DataFrame:
    """Return potentially skewed join keys (`crowded`) and the number of salts for each (`parts`).

    A key's count bounds the number of n-grams that extend it, and the counts sum to at most
    `total_tokens`, so the size bound of the result depends only on the number of tasks.
    """
    num_salts = ceil(
        col("count")
        * SALTS_PER_TASK
        * get_shuffle_partitions(prev_ngrams.sparkSession)
        / total_tokens
    )
    return prev_ngrams.select(
        col("key").alias("crowded"), num_salts.alias("parts")
    ).where("parts > 1")


def _salted_join(
    ngrams: DataFrame,
    lookup: DataFrame,
    on: str,
    skewed_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join with salting, shuffling each side once and replicating only skewed `lookup` rows."""

    def with_salt_count(rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(skewed_keys.withColumnRenamed("crowded", on)), on, "left"
        )

    num_salts = coalesce("parts", lit(1))
    salted = with_salt_count(ngrams).withColumn("part", pmod("key", num_salts))
    replicated = with_salt_count(lookup).withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("parts")
        .join(replicated.drop("parts"), [on, "part"], how)
        .drop("part")
    )


def _select_states(nodes: DataFrame) -> DataFrame:
    states = nodes.where("deeper > 0")
    return states.selectExpr("key AS context", "count AS seen", "kinds", "log_backoff")


def _grow_tree_level(
    ngrams: DataFrame,
    prev_ngrams: DataFrame,
    depth: int,
    penalty: float,
    total_tokens: int,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Promote contexts that diverge from their suffix to states, and smooth their distributions.

    The first result is `prev_ngrams` as finalized nodes, where `deeper` is a state's depth minus
    that of its longest suffix state. The second is `ngrams`, each with the `depth` of the state
    that predicts its last token; it is only readable while `folder` exists.
    """
    count, suffix_prob, context_count, num_continuations = map(
        col, ("count", "inherited", "seen", "kinds")
    )
    skewed_keys = materialize_parquet(
        _find_skewed_keys(prev_ngrams, total_tokens), folder
    )
    suffixes = prev_ngrams.selectExpr(
        "key AS suffix", "probability AS inherited", "depth"
    )
    ngrams = materialize_parquet(
        _salted_join(ngrams, suffixes, "suffix", skewed_keys).drop("suffix"), folder
    )
    continuation_stats = ngrams.groupBy("context").agg(
        F.count("*").alias("kinds"),
        F.sum(count).alias("kept"),
        F.sum(count * log(count / suffix_prob)).alias("evidence"),
        greatest(1 - F.sum(suffix_prob), lit(math.ulp(1.0))).alias("inherited_rest"),
        F.max("depth").alias("depth"),
    )
    contexts = prev_ngrams.selectExpr("key AS context", "count AS seen", "term")

    # The count times the Kullback-Leibler divergence, with rare continuations as one outcome.
    rare_count = context_count - col("kept")
    rare_suffix_prob = col("inherited_rest")
    gain = col("evidence") - col("kept") * log(context_count)
    gain += rare_count * log(
        greatest(rare_count, lit(1)) / context_count / rare_suffix_prob
    )
    is_state = gain > penalty * math.log(total_tokens) * num_continuations
    discount_mass = _DISCOUNT * num_continuations / context_count
    nodes = contexts.join(continuation_stats, "context", "left").select(
        col("context").alias("key"),
        context_count.alias("count"),
        "term",
        when(is_state, depth - col("depth")).otherwise(0).alias("deeper"),
        num_continuations,
        when(
            is_state,
            log10(discount_mass + rare_count / context_count / rare_suffix_prob),
        ).alias("log_backoff"),
    )
    nodes = materialize_parquet(nodes)

    smoothed_prob = (count - _DISCOUNT) / context_count + discount_mass * suffix_prob
    return nodes, _salted_join(
        ngrams, _select_states(nodes), "context", skewed_keys, "left"
    ).select(
        "key",
        "count",
        coalesce(smoothed_prob, suffix_prob).alias("probability"),
        zeroifnull(log10(smoothed_prob / suffix_prob) - col("log_backoff")).alias(
            "term"
        ),
        nvl2(context_count, lit(depth), "depth").alias("depth"),
    )


def _build_nodes(
    docs: DataFrame,
    root: DataFrame,
    max_depth: int,
    min_count: int,
    penalty: float,
    total_tokens: int,
) -> list[DataFrame]:
    """Build a table of frequent n-grams per length, from unigrams up, with `_grow_tree_level`."""
    spark, nodes = docs.sparkSession, []
    prev_ngrams = root.where(col("count") >= min_count).selectExpr(
        "*", "0D AS term", "0 AS depth"
    )
    with temporary_folder(spark) as staging_folder, shuffle_cleanup(spark):
        while (depth := len(nodes) + 1) <= max_depth and not prev_ngrams.isEmpty():
            with temporary_folder(spark) as folder:
                ngrams = _count_frequent_ngrams(
                    docs, prev_ngrams, depth, min_count, total_tokens, folder
                )
                level_nodes, next_ngrams = _grow_tree_level(
                    ngrams, prev_ngrams, depth, penalty, total_tokens, folder
                )
                nodes.append(level_nodes)
                prev_ngrams = materialize_parquet(next_ngrams, staging_folder)
        leaves = materialize_parquet(prev_ngrams.select("key", "count", "term"))
    return [
        *nodes,
        leaves.selectExpr("*", "0 AS deeper", "CAST(NULL AS double) AS log_backoff"),
    ]


def _compute_terms(nodes: list[DataFrame]) -> DataFrame:
    """Return each `key`'s `count` and its contributions to score (`term`) and depth (`deeper`).

    Inner nodes are kept even if they contribute nothing, so that a missing context or suffix rules
    out a longer n-gram.
    """
    unigrams, *higher_orders = nodes
    tables = [unigrams.where("deeper > 0"), *higher_orders[:-1]]
    tables += [leaves.where("term != 0") for leaves in higher_orders[-1:]]
    term = (col("term") + zeroifnull("log_backoff")).alias("term")
    return union_all(table.select("key", "count", term, "deeper") for table in tables)


def fit_language_model(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 3,
    penalty: float = 0.25,
    shipped_words: int = 2_000_000,
    shipped_sequences: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on each row's `text`, tokenized into lowercased words and one end token.

    An n-gram is frequent if it occurs at least `min_count` times. A context of up to `max_depth`
    words becomes a state if it gains more than `penalty * ln(tokens)` nats per stored continuation.
    At most `shipped_words` words and `shipped_sequences` states and continuations are broadcast;
    these limits only affect performance. Null text is treated as empty, and duplicate rows are
    counted each time. If the input is empty, every token is unknown and has probability 1.
    """
    with shuffle_cleanup(docs.sparkSession):
        vocabulary = materialize_parquet(_count_words(docs))
        count = col("count")
    total_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum(count)), F.count("*")
    ).first()
    root = vocabulary.withColumn(
        "probability", (count + 1) / (total_tokens + vocab_size + 1)
    )

    nodes = _build_nodes(docs, root, max_depth, min_count, penalty, total_tokens)
    levels = [
        TreeLevel(_select_states(contexts), ngrams)
        for contexts, ngrams in pairwise(nodes)
    ]

    broadcast_terms, sharded_terms = split_by_frequency(
        _compute_terms(nodes), shipped_sequences
    )
    is_common = count >= total_tokens / shipped_words
    common_words = root.where(is_common).withColumn("term", log10("probability"))
    broadcast_tables = (
        TermTable.of(common_words.select("key", "term").toArrow()),
        _NgramTermTable.of(broadcast_terms.select(*_TERM_DTYPE.names).toArrow()),
    )
    rare_words = vocabulary.where(~is_common)
    bloom_filter = None
    lookup_terms = (
        rare_words if sharded_terms is None else union_all([rare_words, sharded_terms])
    )
    num_terms, num_lookups = lookup_terms.agg(
        F.count("*"), zeroifnull(F.sum(count))
    ).first()
    if sharded_terms is not None:
        with shuffle_cleanup(docs.sparkSession):
            bloom_filter = BloomFilter.of(sharded_terms)
        num_lookups += bloom_filter.leakage() * len(nodes) * total_tokens
    waves = max(
        math.ceil(
            num_lookups / max(_WAVE_LOOKUPS_PER_TOKEN * total_tokens, _LOOKUPS_PER_WAVE)
        ),
        1,
    )
    tree = SuffixTree(
        *broadcast_tables,
        bloom_filter,
        len(levels),
        _estimate_shard_count(docs, num_terms),
    )
    return LanguageModel(
        tree,
        vocabulary,
        tuple(levels),
        sharded_terms,
        total_tokens,
        vocab_size,
        waves,
        rare_words,
    )


def _resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve lookup request packets. Input must be sorted by `shard`, with term packets first.

    Term packets have a null `row`. Each result uses the requesting `row` as its shard.
    """
    current_shard = None
    term_packets = []
    term_table = None
    for batch in batches:
        row_ids, result_packets = [], []
        request_metadata = zip(batch["row"].to_pylist(), batch["askers"])
        for (shard, packet), (row_id, packed_slots) in zip(
            iter_packets([batch]), request_metadata
        ):
            if shard != current_shard:
                current_shard = shard
                term_packets = []
                term_table = None
            if row_id is None:
                term_packets.append(packet)
                continue
            if term_table is None:
                term_table = _NgramTermTable.of(
                    np.frombuffer(b"".join(term_packets), _TERM_DTYPE)
                )
            slots, slot_indices = np.unique(
                np.frombuffer(packed_slots.as_py(), "u4"), return_inverse=True
            )
            sums = np.zeros((2, len(slots)))
            if term_table.add(
                np.frombuffer(packet, "i8").copy(), slot_indices, sums
            ).any():
                results = np.empty(len(slots), _LOOKUP_RESULT_DTYPE)
                results["slot"], (results["term"], results["deeper"]) = slots, sums
                row_ids.append(row_id)
                result_packets.append(results.tobytes())
        if row_ids:
            yield pa.record_batch([row_ids, result_packets], ["shard", "packet"])


def _sum_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum `term` and `deeper` per `row`, separately for n-grams and rare words (`is_word`)."""
    for first_row, results in iter_shard_records(batches, _LOOKUP_RESULT_DTYPE):
        terms, depth_deltas = (
            np.bincount(results["slot"], results[name]) for name in ("term", "deeper")
        )
        text_ids, is_word = np.divmod(np.arange(len(terms)), 2)
        columns = [
            first_row + text_ids,
            is_word == 1,
            terms,
            depth_deltas.astype(np.int64),
        ]
        yield pa.record_batch(columns, ["row", "is_word", "term", "deeper"])


def _run_lookups(
    partial_scores: DataFrame, model: LanguageModel, num_rounds: int, folder: str
) -> DataFrame:
    """Resolve the requests in `asked` and sum the results, with one round's shuffle on disk."""
    num_shards = model.tree.shards
    # Word keys are bit-inverted because a word may also be a state. Here `deeper` counts matches.
    terms = model.rare_words.selectExpr(
        "~key AS key", "log10(count + 1) AS term", "1 AS deeper"
    )
    if model.unshipped is not None:
        terms = terms.unionByName(model.unshipped.select(*_TERM_DTYPE.names))
    requests = partial_scores.select("row", inline("asked"))

    def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *values = (batch[name].to_numpy() for name in _TERM_DTYPE.names)
            yield pack_records(
                assign_shards(keys, num_shards), _TERM_DTYPE, keys, *values
            )

    def run_round(round_id: int) -> DataFrame:
        term_packets = terms.where(
            pmod("key", lit(num_shards)) % num_rounds == round_id
        ).mapInArrow(pack_terms, PACKET_SCHEMA)
        return (
            union_all(
                [term_packets, requests.where(col("shard") % num_rounds == round_id)]
            )
            .repartition(num_shards, "shard")
            .sortWithinPartitions("shard", asc_nulls_first("row"))
            .mapInArrow(_resolve_lookups, PACKET_SCHEMA)
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                _sum_lookup_results,
                "row long, is_word boolean, term double, deeper long",
            )
        )

    return union_all(
        [
            materialize_parquet(run_round(round_id), folder)
            for round_id in range(num_rounds)
        ]
    )


def _finalize_scores(
    partial_scores: DataFrame, lookup_results: DataFrame, model: LanguageModel
) -> DataFrame:
    """Combine each `row`'s partial scores and lookup results into the output columns."""
    lookup_totals = lookup_results.groupBy("row").agg(
        expr("sum(term) FILTER (WHERE NOT is_word) AS term"),
        expr("sum(deeper) FILTER (WHERE NOT is_word) AS deeper"),
        expr("sum(term) FILTER (WHERE is_word) AS log_counts"),
        expr("sum(deeper) FILTER (WHERE is_word) AS known"),
    )
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    rare_score = zeroifnull("log_counts") - col("rare") * math.log10(smoothed_total)
    score = col("score") + zeroifnull("term") + rare_score
    return partial_scores.join(lookup_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("rare") + zeroifnull("known")).alias("n_known"),
        (col("base_score") + rare_score).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        ((col("depth") + zeroifnull("deeper")) / col("n_tokens")).alias("mean_depth"),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, waves: int | None = None
) -> DataFrame:
    """Score the `text` of every row in `docs`, including rows with null or duplicate ids.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`
    (the text's log10 probability at the root and in the tree), `perplexity` and `mean_depth`
    (of the states used). Other columns are ignored. A null or empty text is just its end token.

    Rows are processed in `waves` passes, so lookup requests for non-broadcast terms are on disk for
    only one subset of the rows at a time. The number of waves does not affect the results.
    """
    spark, docs, waves = (
        docs.sparkSession,
        docs.select("doc_id", "text"),
        waves or model.waves,
    )
    # Unlike a closure, a broadcast is deserialized once per worker rather than once per task.
    tree_broadcast = spark.sparkContext.broadcast(_PortableTree(model.tree))
    schema = (
        "n_tokens long, depth long, base_score double, score double, rare long, "
        "asked array<struct<shard: long, packet: binary, askers: binary>>"
    )

    def score_wave(wave: int) -> DataFrame:
        wave_docs = docs.where(pmod(xxhash64("doc_id", "text"), lit(waves)) == wave)
        scored = with_batch_columns(
            wave_docs,
            text_bytes(),
            lambda texts: tree_broadcast.value.score(texts),
            schema,
            _SCORING_BATCH_BYTES,
        )
        # These ids are consecutive within a partition, and therefore within a batch.
        scored = scored.drop("text").withColumn("row", monotonically_increasing_id())
        with temporary_folder(spark) as folder, shuffle_cleanup(spark):
            partial_scores = materialize_parquet(
                scored, folder, **_SMALL_ROW_GROUP_OPTIONS
            )
            lookup_results = _run_lookups(
                partial_scores, model, _LOOKUP_ROUNDS if waves > 1 else 1, folder
            )
            return materialize_parquet(
                _finalize_scores(partial_scores, lookup_results, model)
            )

    return union_all([score_wave(wave) for wave in range(waves)])
