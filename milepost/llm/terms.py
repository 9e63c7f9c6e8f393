"""Lookup structures for models that sum keyed terms and may not fit in task memory.

The most frequent terms are broadcast. The rest stay in a table and are fetched with a join, after a
Bloom filter removes most keys that have no term. Neither optimization affects the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

# Sizing tiers as (keys per 64-bit word, max words). Small filters get more bits per key.
_BLOOM_FILTER_SIZES = ((4, 1 << 21), (16, 1 << 23))


def scrambled(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the SplitMix64 finalizer, which is bijective."""
    mixed = keys.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def _bloom_slots_and_masks(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and three-bit mask. `num_words` must be a power of two."""
    hashes = scrambled(keys)
    masks = (
        1 << (hashes >> 58 & 63) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
    )
    return hashes & (num_words - 1), masks


@dataclass(frozen=True)
class BloomFilter:
    """A size-capped Bloom filter. It has no false negatives; false positives rise as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter:
        """Build a Bloom filter from the `key` column. Scans `df` twice."""
        num_keys = df.count()
        num_words = max(
            min(1 << (num_keys // keys_per_word).bit_length(), max_words)
            for keys_per_word, max_words in _BLOOM_FILTER_SIZES
        )

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [*_bloom_slots_and_masks(batch["key"].to_numpy(), num_words)],
                    ["word", "bits"],
                )

        masks = df.select("key").mapInArrow(compute_masks, "word long, bits long")
        masks = masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(num_words, np.int64)
        words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that the filter might contain."""
        slots, masks = _bloom_slots_and_masks(keys, len(self.words))
        return self.words[slots] & masks == masks

    def leakage(self) -> float:
        """Estimate the false positive rate."""
        return float(self.passes(np.arange(1 << 16)).mean())


@dataclass(frozen=True)
class TermTable:
    """In-memory lookup table of terms. The last value is the default of 0 for missing keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> TermTable:
        """Build a lookup table from the `key` and `term` columns."""
        return cls(
            pd.Index(table["key"].to_numpy()), np.append(table["term"].to_numpy(), 0.0)
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found, and each key's term (0 if missing)."""
        indices = self.keys.get_indexer(keys)
        return indices >= 0, self.values[indices]


def split_by_frequency(
    terms: DataFrame, row_budget: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into at most `row_budget` highest-`count` rows and the remainder (None if empty)."""
    for count, num_rows in sorted(
        terms.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        row_budget -= num_rows
        if row_budget < 0:
            return terms.where(col("count") > count), terms.where(col("count") <= count)
    return terms, None
