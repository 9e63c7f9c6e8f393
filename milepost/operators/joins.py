"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    floor,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DatetimeType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from milepost.functions.names import named, unique_column_name
from milepost.functions.predicates import all_of, any_of, is_true
from milepost.session import get_shuffle_partitions
from milepost.sources.files import Location

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# A hot key's salts hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 32
# Maximum number of rows in a Bloom filter; each row holds one 64-bit word.
BLOOM_FILTER_WORDS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_all`, adding a leading column that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _is_small(df: DataFrame, limit_bytes: int) -> bool:
    files = df.inputFiles()
    sizes = (Location(df.sparkSession, unquote(file)).size() for file in files)
    return bool(files) and all(total <= limit_bytes for total in accumulate(sizes))


def _is_exact_type(data_type: DataType) -> bool:
    """Check if a type is exact. Floats are not: a sum's last bit can vary between evaluations."""
    if isinstance(data_type, StructType):
        return all(_is_exact_type(field.dataType) for field in data_type)
    return isinstance(data_type, (IntegralType, StringType, BinaryType, DatetimeType))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a table of any size; `how` must be an inner or left join type.

    Rows are salted with a hash of their values, and each lookup row is replicated only for the
    salts that occur with its key. `df` is read twice, so it should be cheap to read.
    """
    salt_col = unique_column_name("salt", df, lookup_df)
    hash_cols = [
        named(field.name) for field in df.schema if _is_exact_type(field.dataType)
    ]
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(salt_col, pmod(xxhash64(lit(0), *hash_cols), lit(num_salts)))
    replicated = salted.select(*on, salt_col).distinct().join(lookup_df, list(on))
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join to a much smaller table, such as a dimension; `how` must be an inner or left join type.

    Broadcasts the lookup table if it is read from files totalling at most `limit_bytes`.
    Otherwise falls back to `salted_join`.
    """
    if _is_small(lookup_df, limit_bytes):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(col(name).alias(f"_other_{name}") for name in keys))
    return df.join(
        other_keys, all_of(equal_null(name, f"_other_{name}") for name in keys), how
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other`, treating nulls as equal."""
    return _filter_by_keys(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `other`, treating nulls as equal."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    return shiftright(key_hash, 6).bitwiseAND(
        BLOOM_FILTER_WORDS - 1
    ), key_hash.bitwiseAND(63).cast("int")


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a single-hash Bloom filter of the keys, including nulls.

    Its size is bounded, so it can be broadcast regardless of the number of keys.
    """
    word_index, bit_index = _bloom_filter_position(keys)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, without a shuffle.

    A subsequent exact match then only needs to shuffle the possible matches. The key columns must
    have the same types as those passed to `build_bloom_filter`.
    """
    word_index, bit_index = _bloom_filter_position(keys)
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = is_true(getbit("_bits", bit_index) == 1)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def bloom_anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `null_safe_anti_join` with a Bloom filter so most unmatched rows skip the shuffle.

    Both sides are read twice.
    """
    candidates, unmatched = split_by_bloom_filter(
        df, build_bloom_filter(other, keys), keys
    )
    return unmatched.unionByName(null_safe_anti_join(candidates, other, keys))


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run a left `lookup_join` optimized for a low match rate.

    Few unmatched rows are shuffled, even when the lookup table is large.
    """
    if _is_small(lookup_df, limit_bytes):
        return df.join(broadcast(lookup_df), list(on), "left")
    candidates, unmatched = split_by_bloom_filter(
        df, build_bloom_filter(lookup_df, on), on
    )
    return union_all([salted_join(candidates, lookup_df, on, "left"), unmatched])


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 32) -> Column:
    """Build a predicate of at most `max_ranges` tight ranges covering every id or time in `df`.

    Parquet can use its statistics to skip row groups between the ranges, so an outlier only adds
    the row groups around it to the scan, rather than all those between it and the other values.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    numeric_value = unix_micros(column) if is_timestamp else col(column)
    values = df.select(numeric_value.alias("value")).dropna()
    low, high = (
        float(bound or 0)
        for bound in values.agg(F.min("value"), F.max("value")).first()
    )
    bucket = least(
        floor((col("value") - low) * max_ranges / (high - low + 1)), lit(max_ranges - 1)
    )
    bucket_bounds = values.groupBy(bucket).agg(F.min("value"), F.max("value")).collect()

    def to_literal(value: int) -> Column:
        return timestamp_micros(lit(value)) if is_timestamp else lit(value)

    predicates = (
        col(column).between(to_literal(lower), to_literal(upper))
        for _, lower, upper in bucket_bounds
    )
    return any_of([lit(False), *predicates])
