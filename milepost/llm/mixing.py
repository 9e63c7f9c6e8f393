"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is sampled from a Poisson distribution with that mean, seeded by the document's hash. Documents do
not need to be shuffled by source, and reruns produce the same mixture.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    equal_null,
    exp,
    explode,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.functions.names import unique_column_name
from milepost.operators.joins import lookup_join
from milepost.session import create_local_df, get_shuffle_partitions
from milepost.sources.scratch import materialize_parquet

# Maximum copies of a document per chunk. At higher rates, chunks are repartitioned across tasks.
_COPIES_PER_CHUNK = 64


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Terms are computed in log space, because `exp(-mean)` underflows for a mean above 745.
    """

    def build_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, next_count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_term"])
        count = when(cdf <= probability, next_count).otherwise(acc["count"])
        return build_state(acc["log_term"] + log(mean / next_count), cdf, count)

    # The tail probability beyond this count is negligible at double precision.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12))
    quantile = aggregate(
        counts, build_state(-mean, lit(0.0), lit(0).cast("long")), update_state
    )["count"]
    return when(mean > 0, quantile).otherwise(0)


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `size`, target `share` of the mixture and repetition `rate` of each `source`.

    `size` measures a document, by default in characters; the mixture is `epochs` times the corpus.
    Shares are proportional to `weights`, and unlisted sources get zero. Without `weights`, they are
    proportional to `size ** (1 / temperature)`, which upsamples small sources. Null is treated as a
    regular source. The shares of missing or zero-size sources are redistributed to the others.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    if not temperature > 0:
        raise ValueError("temperature must be positive")
    size = length("text") if size is None else size
    sizes = docs.groupBy("source").agg(zeroifnull(F.sum(size)).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        target_weights = [(name, float(weight)) for name, weight in weights.items()]
        target_weights = create_local_df(
            docs.sparkSession, target_weights, "name string, weight double"
        )
        sizes = sizes.join(target_weights, equal_null("source", "name"), "left")
    weight = when(col("size") > 0, col("weight"))
    sizes = materialize_parquet(sizes.select("source", "size", weight.alias("weight")))

    total_size, total_weight = sizes.agg(
        zeroifnull(F.sum("size")), F.sum("weight")
    ).first()
    share = zeroifnull(try_divide("weight", lit(total_weight)))
    rate = zeroifnull(try_divide(share * epochs * total_size, "size"))
    return sizes.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate rows by Poisson sampling at their source's `rate`, in globally shuffled order.

    Adds a zero-based `copy` index and `shuffle_key`, by which the result is sorted. Sampling is
    seeded by `doc_id` and `text`, either of which may be null, so duplicate rows get the same copy
    count. Sources missing from `rates` are dropped.
    """
    join_key, rate_col, count_col = (
        unique_column_name(prefix, docs) for prefix in ("source", "rate", "count")
    )
    # Wrap the key in a struct to make the join null-safe.
    source_rates = rates.select(
        struct("source").alias(join_key), col("rate").alias(rate_col)
    )
    with_rates = lookup_join(
        docs.withColumn(join_key, struct("source")), source_rates, [join_key]
    )

    uniform = shiftrightunsigned("shuffle_key", 11) / float(1 << 53)
    last_copy = col(count_col) - 1
    chunk_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_CHUNK))
    )
    chunks = (
        with_rates.withColumn("shuffle_key", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(count_col, poisson_quantile(uniform, col(rate_col)))
        .withColumn("copy", explode(chunk_starts))
    )
    if not rates.filter(col("rate") > _COPIES_PER_CHUNK).isEmpty():
        chunks = chunks.repartition(
            get_shuffle_partitions(docs.sparkSession), "shuffle_key", "copy"
        )

    copy_indices = sequence(
        "copy", least(col("copy") + _COPIES_PER_CHUNK - 1, last_copy)
    )
    return (
        chunks.withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", xxhash64("shuffle_key", "copy"))
        .drop(join_key, rate_col, count_col)
        .orderBy("shuffle_key")
    )
