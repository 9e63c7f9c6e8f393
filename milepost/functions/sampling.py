"""Deterministic hash-based sampling, independent of row order, partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by the seed and keys."""
    top_bits = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 12)
    return (top_bits + 0.5) / float(2**52)
