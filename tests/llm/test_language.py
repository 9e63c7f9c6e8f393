import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from milepost.llm.language import fit_identifier, filter_by_language, with_language
from milepost.llm.queries import predicted_languages
from milepost.session import create_local_df
from tests.llm.support import (
    DOCUMENT,
    collect_by_id,
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import collect_records

# Two synthetic languages with overlapping alphabets.
LETTERS = {"north": "aeknrstø ", "south": "aeilmosñ "}
TRAINING = {
    lang: [random_text(seed, 60, LETTERS[lang]) for seed in range(9)]
    for lang in LETTERS
}


def char_ngrams(text, order):
    padded = b"\xff" * order + text.encode()
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_code_length(training, text, order):
    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training for ngram in char_ngrams(sample, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def probability(context, byte):
        excluded, escape_prob = set(), 1.0
        for start in range(order + 1):
            if counts := context_counts[context[start:]]:
                total = sum(n for b, n in counts.items() if b not in excluded) + len(
                    counts
                )
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    assert sum(
        probability(b"\xff" * order, byte) for byte in range(256)
    ) == pytest.approx(1)
    return -sum(math.log2(probability(*ngram)) for ngram in char_ngrams(text, order))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (None, text, lang, None) for lang, texts in TRAINING.items() for text in texts
    ]
    ignored = [
        (1, "unlabelled", None, None),
        (2, None, "north", None),
        (3, "", "mute", None),
    ]
    return with_clashing_columns(
        create_local_df(spark, rows + ignored, DOCUMENT).repartition(3)
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_identifier(labelled)


@pytest.mark.parametrize("order, max_nodes", [(0, 10**6), (4, 10**6), (3, 4000)])
def test_code_lengths_match_reference(spark, labelled, order, max_nodes):
    texts = [
        "",
        "a",
        TRAINING["north"][0],
        random_text(99, 40, "aeilmosñ"),
        "unseen 漢字\0",
    ]
    model = fit_identifier(labelled, order, max_nodes)
    expected = [
        [reference_code_length(samples, text, order) for samples in TRAINING.values()]
        for text in texts
    ]
    actual = collect_by_id(
        with_language(with_clashing_columns(documents(spark, texts)), model)
    )
    assert actual[0]["lang_pred"] == "und"
    for i, bits in list(enumerate(expected))[1:]:
        assert actual[i]["lang_pred"] == [*TRAINING][bits.index(min(bits))]
        assert actual[i]["bits_per_byte"] == pytest.approx(
            min(bits) / len(texts[i].encode())
        )
        assert actual[i]["score"] == pytest.approx(
            1 / sum(2 ** (min(bits) - b) for b in bits)
        )

    assert (model.unshipped is None) == (max_nodes == 10**6)
    if model.unshipped is None:
        lengths = model.shipped.code_lengths(
            pa.array([text.encode() for text in texts])
        )
        assert lengths.tolist() == list(map(pytest.approx, expected))


def test_scores_match_reference_when_max_nodes_is_zero(spark):
    training = {"a": "same", "b": "same", "c": "some"}
    docs = create_local_df(
        spark,
        [(None, sample, lang, None) for lang, sample in training.items()],
        DOCUMENT,
    )
    actual = collect_records(with_language(docs, fit_identifier(docs, max_nodes=0)))
    assert sorted(row["lang_pred"] for row in actual) == ["a", "a", "c"]
    for row in actual:
        likelihoods = [
            2 ** -reference_code_length([sample], row["text"], 4)
            for sample in training.values()
        ]
        assert row["score"] == pytest.approx(max(likelihoods) / sum(likelihoods))


def test_language_id_handles_edge_case_rows(spark, identifier):
    south_text = random_text(50, 20, LETTERS["south"])
    texts = [
        None,
        "",
        "12 + 34 😀",
        south_text,
        south_text,
        random_text(51, 900_000, LETTERS["north"]),
        "漢字" * 9,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, None, 4], lang="wrong")
    )
    actual = [
        (row["lang_pred"], row["score"])
        for row in collect_records(with_language(docs, identifier))
    ]
    assert actual[:6] == [("und", 0)] * 3 + [("south", 1)] * 2 + [("north", 1)]

    filtered = filter_by_language(docs, identifier)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [3, 3, None]
    assert filter_by_language(docs, identifier, ["north"]).count() == 1


def test_ties_are_broken_alphabetically(spark):
    docs = create_local_df(
        spark, [(1, "same", "b", None), (2, "same", "a", None)], DOCUMENT
    )
    actual = with_language(docs, fit_identifier(docs)).select("lang_pred", "score")
    assert list(map(tuple, actual.collect())) == [("a", 0.5)] * 2


def test_language_id_handles_empty_input_and_training_set(spark, identifier):
    assert with_language(documents(spark, []), identifier).collect() == []
    untrained = fit_identifier(documents(spark, []))
    assert (
        with_language(documents(spark, ["text"]), untrained).first().lang_pred == "und"
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    predictions = collect_by_id(predicted_languages(spark, medium_tables))
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_tables)}
    held_out = {i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {i for i in labels if predictions[i]["held_out"]} == held_out
    assert sum(
        predictions[i]["lang_pred"] == labels[i] for i in held_out
    ) >= 0.98 * len(held_out)
