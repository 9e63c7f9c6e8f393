"""Queries that apply each operator to a full table with production parameters.

Each function takes a session and a directory with `documents.parquet`, `embeddings.parquet` and
`conversations.parquet`. Large operator outputs are summarised as counts and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    equal_null,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from milepost.llm.language import fit_identifier, with_language
from milepost.llm.mixing import mix_sources, compute_repetition_rates
from milepost.llm.permutation_index import build_index, find_nearest_neighbours
from milepost.llm.personal_data import CARD, EMAIL, IP, PHONE, with_pii_spans
from milepost.llm.piece_model import read_sentencepiece_model
from milepost.llm.repeats import remove_duplicate_substrings
from milepost.llm.simhash import find_near_duplicate_groups
from milepost.llm.suffix_tree import fit_language_model, score_documents
from milepost.llm.transducer import compile_transducer, with_piece_ids
from milepost.queries.inputs import table

DOCUMENTS = "documents"


def _is_holdout(n_folds: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % n_folds, lit(2)).alias(
        "held_out"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    docs = table(spark, data_dir, DOCUMENTS)
    model = fit_language_model(docs.filter(~_is_holdout(7)))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    base_columns = ["doc_id", _is_holdout(7), "n_tokens", "n_known", train_tokens]
    return score_documents(docs, model).select(
        *base_columns, "base_score", "score", "mean_depth"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    transducer = compile_transducer(read_sentencepiece_model())
    encoded = with_piece_ids(table(spark, data_dir, DOCUMENTS), transducer, verify=True)
    n_pieces = zeroifnull(array_size("piece_ids")).cast("long").alias("n_pieces")
    return encoded.select("doc_id", "piece_ids", n_pieces, "round_trip")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the duplicate substrings of at least 100 bytes removed from each document."""
    return remove_duplicate_substrings(
        table(spark, data_dir, DOCUMENTS), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its group, linked by Hamming distance of at most 4."""
    groups = find_near_duplicate_groups(table(spark, data_dir, DOCUMENTS))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, formatted as `kind:start:end`.

    For the email, IP, card and phone kinds, also return counts and a hash of their spans.
    """
    kinds = [recognizer.kind for recognizer in (EMAIL, IP, CARD, PHONE)]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return with_pii_spans(table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on labels from 3/4 of the corpus."""
    docs = table(spark, data_dir, DOCUMENTS)
    predictions = with_language(docs, fit_identifier(docs.filter(~_is_holdout(4))))
    return predictions.select(
        "doc_id", _is_holdout(4), "lang_pred", "score", "bits_per_byte"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = table(spark, data_dir, DOCUMENTS)
    return mix_sources(docs, compute_repetition_rates(docs))
