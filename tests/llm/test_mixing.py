import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col, lit

from milepost.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from milepost.llm.queries import source_mixture
from milepost.session import create_local_df
from tests.llm.support import (
    DOCUMENT,
    collect_by_id,
    documents,
    read_rows,
    with_clashing_columns,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    source = "if(id < 10, 'rare', if(id < 2000, 'books', if(id < 18000, 'web', NULL))) AS source"
    return spark.range(20_000).selectExpr("id AS doc_id", "'same text' AS text", source)


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = list(
        product(
            [1e-9, 0.1, 0.3678, 0.3679, 0.5, 0.999999], [1e-6, 0.3, 1.0, 7.5, 2000.0]
        )
    )
    df = create_local_df(spark, [*cases, (0.9, 0.0)], "share double, mean double")
    actual = df.select(poisson_quantile(col("share"), col("mean"))).collect()
    assert [row[0] for row in actual] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_mixture_matches_weights_and_shuffles_deterministically(skewed):
    weights = {"rare": 1, "books": 4, "web": 5, "absent": 3}
    rates = compute_repetition_rates(skewed, weights)
    mixed = collect_records(mix_sources(skewed, rates))

    shares = {
        source: n / 20_000 for source, n in Counter(r["source"] for r in mixed).items()
    }
    assert shares == pytest.approx({"rare": 0.1, "books": 0.4, "web": 0.5}, abs=0.015)
    assert sum(row["source"] == "books" for row in mixed[:1000]) == pytest.approx(
        400, abs=60
    )
    shuffle_keys = [row["shuffle_key"] for row in mixed]
    assert shuffle_keys == sorted(set(shuffle_keys))

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert all(row["copy"] < copy_counts[row["doc_id"]] for row in mixed)
    squared_deviations = sum(
        (copy_counts[i] - 8000 / 1990) ** 2 for i in range(10, 2000)
    )
    assert squared_deviations == pytest.approx(8000, rel=0.1)
    assert collect_records(mix_sources(skewed.repartition(5), rates)) == mixed
    assert collect_records(mix_sources(skewed, rates, seed=1)) != mixed


def test_temperature_rates_use_character_counts_and_include_null_source(spark):
    rows = [
        (1, "x" * 900, None, "big"),
        (2, "é" * 100, None, None),
        (3, None, None, "blank"),
    ]
    rates = collect_by_id(
        compute_repetition_rates(create_local_df(spark, rows, DOCUMENT), epochs=2),
        "source",
    )
    assert [rates[name]["share"] for name in ("big", None, "blank")] == [0.75, 0.25, 0]
    assert [rates[name]["rate"] for name in ("big", None, "blank")] == pytest.approx(
        [15 / 9, 5, 0]
    )


def test_upsampling_preserves_edge_case_rows(spark):
    texts = ["twice", "twice", None, "", "long " * 50_000]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[1, 1, None, 2, 3], source=None)
    )
    mixed = mix_sources(docs, compute_repetition_rates(docs, epochs=12, size=lit(1)))
    assert set(mixed.columns) == {*docs.columns, "shuffle_key"}
    rows = collect_records(mixed)
    assert {row["text"] for row in rows} == set(texts)
    assert set(Counter(row["copy"] for row in rows if row["doc_id"] == 1).values()) == {
        2
    }
    assert all(row["_rate"] == row["a.b"] == [("own", 1)] for row in rows)


def test_mixing_handles_empty_inputs_and_rejects_negative_weights(spark, skewed):
    empty = documents(spark, [])
    assert mix_sources(empty, compute_repetition_rates(empty)).collect() == []
    assert mix_sources(skewed, compute_repetition_rates(skewed, {})).collect() == []
    with pytest.raises(ValueError):
        compute_repetition_rates(skewed, {"web": -1})


def test_query_preserves_approximate_corpus_size(spark, medium_tables):
    originals = {row["doc_id"]: row for row in read_rows(medium_tables)}
    mixed = collect_records(source_mixture(spark, medium_tables))
    assert all(originals[row["doc_id"]].items() <= row.items() for row in mixed)
    total_chars = sum(len(row["text"]) for row in originals.values())
    assert sum(len(row["text"]) for row in mixed) == pytest.approx(
        total_chars, rel=0.15
    )
