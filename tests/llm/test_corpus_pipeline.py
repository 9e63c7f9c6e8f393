import pyarrow as pa
import pytest

import corpus_pipeline
from milepost.llm.piece_model import read_sentencepiece_model
from milepost.llm.transducer import compile_transducer
from milepost.sources.scratch import materialize_parquet
from tests.llm.support import documents, random_text, read_rows, with_clashing_columns
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import reference_components, plain_simhash
from tests.support import assert_same_rows, collect_records


def stage_results(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize_parquet(stage(spark, docs, data_dir)))
    return results


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    results = stage_results(spark, docs, small_tables)
    assert all(result.schema == docs.schema for result in results[:-1])
    identified, deduped, redacted, mixed, tokenized = (
        sorted(collect_records(result), key=lambda row: row["doc_id"])
        for result in results
    )

    assert len(identified) >= 0.98 * len(read_rows(small_tables))
    component_ids = reference_components(
        [plain_simhash(row["text"]) for row in identified]
    )
    assert deduped == [identified[i] for i in sorted(set(component_ids))] != identified

    changed = [before != after for before, after in zip(deduped, redacted, strict=True)]
    assert any(changed) and changed == [
        bool(reference_spans(row["text"])) for row in deduped
    ]
    assert all(
        not reference_spans(r["text"]) and r["n_chars"] == len(r["text"])
        for r in redacted
    )

    assert all(row in redacted for row in mixed) and mixed != redacted
    piece_ids = pa.array([row["piece_ids"] for row in tokenized])
    decoded = compile_transducer(read_sentencepiece_model()).decode(piece_ids)
    assert decoded.to_pylist() == [row["text"] for row in mixed]
    assert_same_rows(corpus_pipeline.run(spark, small_tables), tokenized)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    # The email address is synthetic.
    texts = [
        None,
        "",
        random_text(1, 50),
        random_text(1, 50),
        f"{random_text(2, 50)} a@b.example",
        random_text(3, 200_000),
    ]
    docs = documents(spark, texts, ids=[1, 2, 3, 3, None, 4], source=None)
    docs = with_clashing_columns(docs.selectExpr("*", "CAST(NULL AS long) AS n_chars"))
    result = materialize_parquet(stage(spark, docs, ""))

    expected_count = {
        "language_id": 4,
        "simhash_near_dedup": 4,
        "source_mixing": result.count(),
    }.get(name, 6)
    assert result.count() == expected_count > 0
    assert (
        result.drop("text", "piece_ids", "n_pieces").dtypes == docs.drop("text").dtypes
    )


def test_each_stage_handles_empty_corpus(spark):
    results = stage_results(spark, documents(spark, []), "")
    assert [result.count() for result in results] == [0] * 5
