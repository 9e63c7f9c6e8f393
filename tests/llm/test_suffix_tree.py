import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from milepost.llm import suffix_tree
from milepost.llm.queries import language_model_scores
from milepost.llm.suffix_tree import fit_language_model, score_documents
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_records, traffic

END_TOKEN = ""


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowercased), END_TOKEN]


def context_token_pairs(text, depth):
    tokens = [END_TOKEN, *tokenize(text)]
    return [
        (tuple(tokens[max(i - depth, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, depth=3, min_count=3, penalty=0.25):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in context_token_pairs(text, depth):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.depth, self.min_count = depth, min_count
        self.min_gain = penalty * math.log(self.after[()].total())

    def probability(self, token, context):
        counts = self.after[context]
        total = self.after[context].total()
        if not context:
            return (counts[token] + 1) / (total + len(counts) + 1)
        frequent = {
            word: count for word, count in counts.items() if count >= self.min_count
        }
        backoff_probs = {
            word: self.probability(word, context[1:]) for word in [*frequent, token]
        }
        rare_count = total - sum(frequent.values())
        rare_backoff_mass = 1 - sum(backoff_probs[word] for word in frequent)
        outcomes = [
            *((count, backoff_probs[word]) for word, count in frequent.items()),
            (rare_count, rare_backoff_mass),
        ]
        gain = sum(
            count * math.log(count / total / prob) for count, prob in outcomes if count
        )
        if not frequent or gain <= self.min_gain * len(frequent):
            return backoff_probs[token]
        adjusted_count = (
            frequent[token] - 0.75
            if token in frequent
            else rare_count * backoff_probs[token] / rare_backoff_mass
        )
        return (adjusted_count + 0.75 * len(frequent) * backoff_probs[token]) / total

    def score(self, text):
        pairs = context_token_pairs(text, self.depth)
        return sum(
            math.log10(self.probability(token, context)) for context, token in pairs
        )


@pytest.fixture(scope="module")
def phrases():
    rng = random.Random(1)
    fragments = [
        "red fox runs",
        "old fox sleeps",
        "the",
        "a",
        "of",
        "Red",
        "now\tand then",
        "É",
    ]
    return [
        " ".join(
            [*rng.choices(fragments, k=rng.randrange(12)), f"rare{rng.randrange(90)}"]
        )
        for _ in range(120)
    ]


def test_scores_match_reference_regardless_of_vocabulary_broadcast_limit(
    spark, phrases
):
    texts = [
        *phrases[:20],
        "fox runs",
        "unseen words only",
        "",
        None,
        "red fox sleeps " * 3000,
    ]
    reference = ReferenceSuffixTree(phrases)
    for broadcast_limit in (1, 10_000):
        model = fit_language_model(
            documents(spark, phrases).repartition(3), shipped_words=broadcast_limit
        )
        results_by_id = collect_by_id(
            score_documents(with_clashing_columns(documents(spark, texts)), model)
        )
        scores = [results_by_id[doc_id]["score"] for doc_id in range(len(texts))]
        assert scores == pytest.approx([reference.score(text) for text in texts])
    assert [level.states.count() > 0 for level in model.levels[:2]] == [True, True]
    assert model.levels[1].states.count() < model.levels[0].sequences.count()


def test_joined_and_broadcast_sequences_give_same_scores_and_depths(spark, phrases):
    docs_df = documents(spark, phrases)
    reference = ReferenceSuffixTree(phrases)
    broadcast_model = fit_language_model(docs_df)
    join_model = fit_language_model(docs_df, shipped_sequences=12)
    assert (
        broadcast_model.unshipped is None
        and 0 < len(join_model.tree.sequences.keys) <= 12
    )
    results = collect_records(score_documents(docs_df, join_model))
    assert_same_rows(
        results, collect_records(score_documents(docs_df, broadcast_model))
    )
    expected = [reference.score(phrases[row["doc_id"]]) for row in results]
    assert [row["score"] for row in results] == pytest.approx(expected)


def test_scoring_avoids_per_token_shuffle_and_is_unaffected_by_batching(spark):
    texts = [random_text(seed, 2000, letters="ab") for seed in range(20)] * 3
    docs_df = documents(spark, [*texts, None], ids=[None, None, 7, 7, *range(57)])
    model = fit_language_model(docs_df, shipped_sequences=12)
    with traffic(spark) as metrics:
        unbatched_results = collect_records(score_documents(docs_df, model))
    assert (
        metrics.shuffled_rows < sum(row["n_tokens"] for row in unbatched_results) / 20
    )
    assert_same_rows(
        unbatched_results, score_documents(docs_df, fit_language_model(docs_df))
    )
    assert_same_rows(unbatched_results, score_documents(docs_df, model, waves=3))


def test_scoring_shuffles_under_forty_bytes_per_token_without_broadcast_sequences(
    spark,
):
    docs_df = documents(
        spark, [random_text(seed, 500) for seed in range(20)] * 6
    ).repartition(12)
    model = fit_language_model(docs_df, shipped_sequences=0)
    with traffic(spark) as metrics:
        results = collect_records(score_documents(docs_df, model))
    assert metrics.shuffled_bytes < 40 * sum(row["n_tokens"] for row in results)


def test_batched_counting_matches_reference_scores_and_depths(
    spark, phrases, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_WAVE_COUNTS", 1)
    docs_df = documents(spark, phrases)
    reference = ReferenceSuffixTree(phrases)

    def get_context_depth(context):
        oov_probs = [
            reference.probability("never seen", context[i:])
            for i in range(len(context) + 1)
        ]
        state_depths = (
            len(context) - i
            for i in range(len(context))
            if oov_probs[i] != oov_probs[i + 1]
        )
        return max(state_depths, default=0)

    results_by_id = collect_by_id(
        score_documents(docs_df, fit_language_model(docs_df, shipped_sequences=12))
    )
    for doc_id, text in enumerate(phrases):
        depths = [
            get_context_depth(context)
            for context, _ in context_token_pairs(text, reference.depth)
        ]
        assert results_by_id[doc_id]["score"] == pytest.approx(reference.score(text))
        assert results_by_id[doc_id]["mean_depth"] == pytest.approx(
            sum(depths) / len(depths)
        )


def test_words_differing_in_any_byte_are_distinct_tokens_regardless_of_length(spark):
    words = {
        "a" * prefix_length + char + "a" * suffix_length
        for prefix_length in range(20)
        for char in "ab\x00\x1fé"
        for suffix_length in range(20)
    }
    texts = [
        " ".join(sorted(words)),
        "\x0b".join(sorted(words, reverse=True)).replace("a", "A"),
    ]
    model = fit_language_model(documents(spark, texts), max_depth=0)
    assert (model.distinct_tokens, model.train_tokens) == (
        len(words) + 1,
        2 * len(words) + 2,
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    texts = ["quiet green heron"] * 3 + ["a b " * 2000] * 100
    model = fit_language_model(documents(spark, texts))
    (row,) = collect_records(score_documents(documents(spark, texts[:1]), model))
    assert row["score"] == pytest.approx(ReferenceSuffixTree(texts).score(texts[0]))
    assert row["mean_depth"] >= 1


def test_probabilities_sum_to_one_and_informative_contexts_are_retained(phrases):
    reference = ReferenceSuffixTree(phrases)
    outcomes = [*reference.after[()], "never seen"]
    for context in [
        (),
        ("fox",),
        ("red", "fox"),
        ("a", "old", "fox"),
        (END_TOKEN,),
        ("of", "zebra"),
    ]:
        assert sum(
            reference.probability(word, context) for word in outcomes
        ) == pytest.approx(1)
    assert (
        reference.probability("runs", ("red", "fox"))
        > 0.9
        > reference.probability("runs", ("fox",))
    )


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark):
    docs_df = documents(spark, ["a b", "a b", "c", None], ids=[1, 1, None, None])
    results = collect_records(
        score_documents(docs_df, fit_language_model(docs_df, shipped_words=1))
    )
    assert Counter((row["doc_id"], row["n_known"]) for row in results) == {
        (1, 3): 2,
        (None, 2): 1,
        (None, 1): 1,
    }


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    (row,) = collect_records(score_documents(documents(spark, ["two words"]), model))
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_tables
):
    tokens_by_id = {
        row["doc_id"]: tokenize(row["text"]) for row in read_rows(medium_tables)
    }
    held_out_ids = {i for i in tokens_by_id if zlib.crc32(str(i).encode()) % 7 == 2}
    train_counts = Counter(
        token for i in tokens_by_id.keys() - held_out_ids for token in tokens_by_id[i]
    )
    total = train_counts.total()
    expected = [
        {
            "doc_id": i,
            "held_out": i in held_out_ids,
            "n_tokens": len(tokens),
            "n_known": sum(token in train_counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((train_counts[t] + 1) / (total + len(train_counts) + 1))
                for t in tokens
            ),
        }
        for i, tokens in tokens_by_id.items()
    ]
    results_by_id = collect_by_id(language_model_scores(spark, medium_tables))
    actual = [
        {name: row[name] for name in expected[0]} for row in results_by_id.values()
    ]
    assert_same_rows(actual, expected)
    assert (
        sum(
            results_by_id[i]["score"] - results_by_id[i]["base_score"]
            for i in held_out_ids
        )
        > 0
    )
