"""Helpers for processing text with NumPy in size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.types import StructType

from milepost.functions.names import named
from milepost.session import overridden

SLICE_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at `SLICE_BYTES` to limit buffering in the JVM and Python."""
    return overridden(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES)
    )


def text_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slices_by_size(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most `size` bytes, excluding each slice's last value."""
    starts = run_starts(lengths_to_offsets(value_lengths(values))[:-1] // size)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of `column`."""
    return (
        batch[rows] for batch in batches for rows in slices_by_size(batch[column], size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(run_starts(combined[key].to_numpy())[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def with_batch_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of `source` values."""
    udf_schema = StructType.fromDDL(schema)

    @arrow_udf(udf_schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        parts = (compute(values[part]) for part in slices_by_size(values, size))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, udf_schema.names) for part in parts]
        )

    # Spark cannot collapse later filters or expressions into a generator, so the UDF runs once.
    passthrough_cols = map(named, df.drop(*udf_schema.names).columns)
    return df.select(*passthrough_cols, inline(array(compute_udf(source))))
