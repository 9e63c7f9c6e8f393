"""Convert raw documents into shuffled training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns. `run` materializes each stage's output as
Parquet in the shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length, struct, zeroifnull

from milepost.llm.language import fit_identifier, filter_by_language
from milepost.llm.mixing import mix_sources, compute_repetition_rates
from milepost.llm.personal_data import redact_documents
from milepost.llm.piece_model import read_sentencepiece_model
from milepost.llm.simhash import drop_near_duplicates
from milepost.llm.transducer import compile_transducer, with_piece_ids
from milepost.queries.inputs import table
from milepost.session import get_session
from milepost.sources.scratch import materialize_parquet, temporary_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the `lang` labels and keep confidently classified documents.

    Null and empty texts are dropped. Unlabeled documents can pass, but the result is empty if no
    document has a label.
    """
    return filter_by_language(docs, fit_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder labels and recompute `n_chars`. No documents are dropped."""
    return redact_documents(docs).withColumn("n_chars", length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Repeated rows keep their `doc_id`."""
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return mix_sources(packed_df, compute_repetition_rates(docs)).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `piece_ids` and the token count, `n_pieces`."""
    encoded = with_piece_ids(docs, compile_transducer(read_sentencepiece_model())).drop(
        "text"
    )
    return encoded.withColumn(
        "n_pieces", zeroifnull(array_size("piece_ids")).cast("long")
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark) as staging_dir:
        for stage in cleaning_stages:
            docs = materialize_parquet(stage(spark, docs, sf_dir), staging_dir)
        return materialize_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)
