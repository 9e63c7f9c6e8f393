"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from milepost.session import create_local_df

DOCUMENT = "doc_id long, text string, lang string, source string"

# Names of the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "_count _rate _salt _source anchor band component component_id copy count depth digest "
    "identity key node number rank rare row score start tile a.b"
).split()


def documents(spark, texts, ids=None, lang="en", source="web"):
    ids = range(len(texts)) if ids is None else ids
    return create_local_df(
        spark, [(i, text, lang, source) for i, text in zip(ids, texts)], DOCUMENT
    )


def with_clashing_columns(df):
    existing = set(df.columns)
    return df.selectExpr(
        "*", *(f"map('own', 1) AS `{c}`" for c in CLASHING_COLUMNS if c not in existing)
    )


def random_text(seed, num_words, letters="etaoinshrdlué"):
    """Generate words from random letters so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}
