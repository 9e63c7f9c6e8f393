"""Compression-based language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest matching context. If it
was never seen there, an escape is encoded and the model backs off to the next shorter context,
excluding the bytes already ruled out (method C with exclusion; Moffat, "Implementing the PPM data
compression scheme", 1990). Counts are fixed after training, so a text's code length depends only on
that text. The language with the shortest code length is predicted.

No n-grams are pruned. A byte's code length is the sum of 8 bits, an escape cost for each matching
context, and a correction for each context in which the byte was seen. If these terms are too large
to broadcast, the least frequent ones stay in a DataFrame and are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from milepost.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    split_batches,
    spans,
    text_bytes,
    with_batch_columns,
)
from milepost.llm.terms import BloomFilter, TermTable, split_by_frequency
from milepost.operators.joins import salted_join
from milepost.sources.scratch import materialize_parquet, temporary_folder

UNDETERMINED = "und"

# UTF-8 never uses this byte, so it can pad the context at the start of a text.
_PADDING = b"\xff" * 7
_ALPHABET_SIZE = 256
# An n-gram key stores its order in the byte above the longest n-gram.
_ORDER_SHIFT = 8 * len(_PADDING)


def _ngram_mask(order: int) -> int:
    """Return the bit mask for an n-gram's last byte and the `order` context bytes before it."""
    return (1 << 8 * (order + 1)) - 1


def _encode_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Pack each text byte into an integer, with the byte in the low bits and its context above."""
    padded = _PADDING + _PADDING.join(texts.to_pylist())
    lengths = value_lengths(texts)
    windows = np.ndarray(len(padded) - len(_PADDING), ">i8", padded, strides=1)
    text_positions = spans(lengths_to_offsets(lengths + len(_PADDING))[:-1], lengths)
    return windows.astype(np.int64)[text_positions] & _ngram_mask(order)


def _iter_ngram_keys(ngrams: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the context keys, which are negative, and then the n-gram keys for each order."""
    for order in range(max_order + 1):
        keys = ngrams & _ngram_mask(order) | order << _ORDER_SHIFT
        yield from (~(keys >> 8), keys)


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts.cast(pa.string(), safe=False), r"\pL")
    return matches.to_numpy(zero_copy_only=False)


def _predict_languages(
    languages: list[str],
    bits: np.ndarray,
    sizes: np.ndarray,
    is_classifiable: np.ndarray,
) -> list:
    """Return each text's most likely language, its posterior probability and its bits per byte."""
    min_bits = bits.min(axis=1)
    posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    best_indices = np.where(is_classifiable, bits.argmin(axis=1), len(languages))
    return [
        pa.array([*languages, UNDETERMINED]).take(best_indices),
        np.where(is_classifiable, posterior, 0.0),
        pa.array(min_bits / np.maximum(sizes, 1), mask=~is_classifiable),
    ]


@dataclass(frozen=True)
class BroadcastTrees:
    """Broadcast terms per language, sorted by language, and a Bloom filter of the remaining keys."""

    order: int
    trees: dict[str, TermTable]
    unshipped: BloomFilter | None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the bits per UTF-8 text (rows) and language (columns), using broadcast terms."""
        ngram_ids, ngrams = pd.factorize(
            _encode_ngrams(texts, self.order), size_hint=1 << 16
        )
        lengths = value_lengths(texts)
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            ngram_bits = np.log2(_ALPHABET_SIZE) + sum(
                tree.find(keys)[1] for keys in _iter_ngram_keys(ngrams, self.order)
            )
            bits[lengths > 0, column] = np.add.reduceat(ngram_bits[ngram_ids], starts)
        return bits

    def identify(self, texts: pa.Array) -> list:
        """Predict each text's language, assuming that all terms are broadcast."""
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        is_classifiable = _has_letter(texts) & bool(self.trees)
        return _predict_languages(
            [*self.trees], bits, value_lengths(texts), is_classifiable
        )

    def begin(self, texts: pa.Array) -> list:
        """Return each text's partial code lengths, byte count, has-letter flag and keys to join."""
        ngram_ids, ngrams = pd.factorize(
            _encode_ngrams(texts, self.order), size_hint=1 << 16
        )
        lookups = []
        for keys in _iter_ngram_keys(ngrams, self.order):
            is_broadcast = np.any(
                [tree.find(keys)[0] for tree in self.trees.values()], axis=0
            )
            positions = np.flatnonzero(
                (~is_broadcast & self.unshipped.passes(keys))[ngram_ids]
            )
            lookups.append(np.stack([positions, keys[ngram_ids[positions]]]))
        lookups = np.concatenate(lookups, axis=1)
        positions, keys = lookups[:, np.argsort(lookups[0], kind="stable")]
        lengths = value_lengths(texts)
        join_keys = pa.ListArray.from_arrays(
            np.searchsorted(positions, lengths_to_offsets(lengths)), keys
        )
        return [
            pa.array(self.code_lengths(texts).tolist()),
            lengths,
            _has_letter(texts),
            join_keys,
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Context trees for all languages, split into broadcast terms and a DataFrame of any others."""

    shipped: BroadcastTrees
    unshipped: DataFrame | None


def _count_ngrams(docs: DataFrame, max_order: int) -> DataFrame:
    """Return the `count` of each `gram` per `lang`, for every `order` up to `max_order`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = np.unique(
                    _encode_ngrams(texts, max_order), return_counts=True
                )
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})

    total = F.sum("count").alias("count")
    suffixes = array(
        *(col("gram").bitwiseAND(_ngram_mask(order)) for order in range(max_order + 1))
    )
    return (
        docs.where(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_bytes().alias("text"))
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total)
        .select("lang", "count", posexplode(suffixes).alias("order", "gram"))
        .groupBy("lang", "order", "gram")
        .agg(total)
    )


def _ngram_suffix(col_name: str, length: str) -> Column:
    """Return the last `length` bytes of an n-gram column."""
    return expr(f"{col_name} & (shiftleft(1L, 8 * greatest({length}, 0)) - 1)")


def _compute_terms(counts: DataFrame, folder: str) -> DataFrame:
    """Compute the bits (`term`) each `key` adds per `lang`, and its `count` across languages."""
    # A suffix's count is the sum over the n-grams that share it. At order -1, each byte has count 1.
    suffix_window = Window.partitionBy("lang", "order", _ngram_suffix("gram", "order"))
    backoff_count = when(
        col("order") > 0, F.sum("count").over(suffix_window)
    ).otherwise(1)
    contexts = (
        counts.withColumn("shorter", backoff_count)
        .groupBy("lang", "order", shiftright("gram", 8).alias("context"))
        .agg(
            # The escape weight is the number of distinct bytes seen in the context.
            F.count("*").alias("escape"),
            (F.sum("count") + F.count("*")).alias("weight"),
            # The weight of those bytes in the backoff context, where an escape excludes them.
            F.sum("shorter").alias("excluded"),
            collect_list(struct("gram", "count", "shorter")).alias("grams"),
        )
    )
    contexts = materialize_parquet(contexts, folder)
    backoff_weights = contexts.selectExpr(
        "lang", "order + 1 AS order", "context AS tail", "weight AS below"
    )
    contexts = contexts.withColumn("tail", _ngram_suffix("context", "order - 1"))
    contexts = contexts.join(backoff_weights, ["lang", "order", "tail"], "left").fillna(
        _ALPHABET_SIZE, "below"
    )

    escape, weight = col("escape"), col("weight")
    remaining = greatest(col("below") - col("excluded"), lit(1))
    order_tag = shiftleft(col("order").cast("long"), _ORDER_SHIFT)

    def build_term(key: Column, count: Column, ratio: Column) -> Column:
        return struct(key.alias("key"), count.alias("count"), log2(ratio).alias("term"))

    def build_correction(ngram: Column) -> Column:
        ratio = ngram["shorter"] / ngram["count"] * escape / remaining
        return build_term(order_tag + ngram["gram"], ngram["count"], ratio)

    context_key = bitwise_not(shiftright(order_tag, 8) + col("context"))
    escape_term = build_term(
        context_key, weight - escape, weight / escape * remaining / col("below")
    )
    terms = inline(array_append(transform("grams", build_correction), escape_term))
    total_count = F.sum("count").over(Window.partitionBy("key"))
    return contexts.select("lang", terms).withColumn("count", total_count)


def fit_identifier(
    docs: DataFrame, order: int = 4, max_nodes: int = 5_000_000
) -> LanguageIdentifier:
    """Fit an identifier on the full text of rows with a `lang`, using contexts up to `order` bytes.

    At most `max_nodes` n-grams and contexts are broadcast; this limit only affects performance.
    Duplicate rows are counted each time; null and empty texts add no counts.
    """
    if not 0 <= order < len(_PADDING):
        raise ValueError(f"order must be from 0 to {len(_PADDING) - 1}")
    with temporary_folder(docs.sparkSession) as folder:
        terms = materialize_parquet(_compute_terms(_count_ngrams(docs, order), folder))
    broadcast_terms, remaining_terms = split_by_frequency(terms, max_nodes)
    nodes = broadcast_terms.drop("count").toArrow()
    languages = sorted(row.lang for row in terms.select("lang").distinct().collect())
    trees = {
        lang: TermTable.of(nodes.filter(pc.equal(nodes["lang"], lang)))
        for lang in languages
    }
    bloom_filter = None if remaining_terms is None else BloomFilter.of(remaining_terms)
    return LanguageIdentifier(
        BroadcastTrees(order, trees, bloom_filter), remaining_terms
    )


def _predict_with_joined_terms(
    docs: DataFrame, identifier: LanguageIdentifier, schema: str
) -> DataFrame:
    """Predict each text's language, joining the non-broadcast terms to complete its code lengths."""
    languages = [*identifier.shipped.trees]
    partial_schema = (
        "bits array<double>, bytes long, has_letter boolean, asked array<long>"
    )
    rows = docs.select(struct("*").alias("doc"), "text")
    rows = with_batch_columns(
        rows, text_bytes(), identifier.shipped.begin, partial_schema
    ).drop("text")
    rows = materialize_parquet(rows.withColumn("row", monotonically_increasing_id()))

    join_keys = rows.select("row", explode("asked").alias("key"))
    # Decimal sums are order-independent, so languages with equal counts still tie.
    term_sums = (
        salted_join(join_keys, identifier.unshipped, ["key"])
        .groupBy("row", "lang")
        .agg(F.sum(col("term").cast("decimal(18,14)")).cast("double").alias("term"))
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("lang", "term"))).alias("more"))
    )
    extra_bits = col("more")
    bits = zip_with(
        "bits",
        lit(languages),
        lambda partial_bits, lang: partial_bits + zeroifnull(extra_bits[lang]),
    )

    @arrow_udf(schema)
    def predict(bits: pa.Array, sizes: pa.Array, has_letter: pa.Array) -> pa.Array:
        code_lengths = bits.flatten().to_numpy().reshape(-1, len(languages))
        columns = _predict_languages(
            languages,
            code_lengths,
            sizes.to_numpy(),
            has_letter.to_numpy(zero_copy_only=False),
        )
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    prediction = inline(array(predict(bits, "bytes", "has_letter")))
    scored_docs = rows.join(term_sums, "row", "left").select("doc", prediction)
    prediction_cols = scored_docs.columns[1:]
    input_cols = (
        col("doc")[name].alias(name) for name in docs.drop(*prediction_cols).columns
    )
    return scored_docs.select(*input_cols, *prediction_cols)


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, its posterior `score` and `bits_per_byte`, based only on the full `text`.

    Ties are broken by language name. A text that is null or has no letters is labelled `und` with
    score 0, as is every text if the identifier has no trained languages.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    if identifier.unshipped is not None:
        return _predict_with_joined_terms(docs, identifier, schema)
    return with_batch_columns(docs, text_bytes(), identifier.shipped.identify, schema)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.8,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows confidently identified as one of `languages` (default: any trained language).

    Drops texts that have no letters, are ambiguous between languages, or compress poorly under
    every model, such as texts in an unknown script. The remaining rows are unchanged.
    """
    allowed_languages = set(
        identifier.shipped.trees if languages is None else languages
    ) - {UNDETERMINED}
    return (
        with_language(docs.select(struct("*").alias("row"), "text"), identifier)
        .where(
            col("lang_pred").isin(sorted(allowed_languages))
            & (col("score") >= min_score)
        )
        .where(col("bits_per_byte") <= max_bits_per_byte)
        .select("row.*")
    )
