import random
from collections import defaultdict

import pytest

from milepost.llm.chat_template import ChatTemplate
from milepost.llm.reply_trees import select_best_paths, turns_to_messages, format_paths
from milepost.session import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import NAN, collect_records

# All messages in this file are synthetic test data.
MESSAGE = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN = "conv_id long, turn long, role string, text string"


def collect_paths(turns_df):
    paths = defaultdict(list)
    for row in sorted(collect_records(turns_df), key=lambda row: row["position"]):
        paths[row["conv_id"], row["branch"]].append(row["message_id"])
    return dict(paths)


def test_finds_and_ranks_all_paths_in_random_reply_trees(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for conv_id in range(6):
        parents = {
            n: rng.choice([None, *range(n), *[n - 1] * 30]) for n in range(1, 25)
        }
        parents[0] = None
        scores = {n: float(rng.randrange(3)) for n in parents}
        rows += [(conv_id, n, parents[n], "user", "hi", scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (-sum(scores[n] for n in p) / len(p), -len(p), p[-1], p) for p in paths
        )
        expected |= {
            (conv_id, rank): entry[-1] for rank, entry in enumerate(ranked_paths, 1)
        }
    assert (
        collect_paths(select_best_paths(create_local_df(spark, rows, MESSAGE), None))
        == expected
    )


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    rows = [
        (1, 1, None, "user", "question", None),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "good", 0.9),
        (1, 3, 1, "assistant", "good", 0.9),
        (1, 3, 2, "assistant", "superseded", 0.2),
        (1, 4, 1, "assistant", "unrated", NAN),
        (1, None, 3, "user", "no id", 5.0),
        (2, 7, 99, "user", "orphan", 0.0),
        (3, 1, 2, "user", "cycle", 0.0),
        (3, 2, 1, "user", "cycle", 0.0),
        (3, 3, 2, "user", "below the cycle", 0.0),
        (None, 1, None, None, None, 0.0),
    ]
    best_paths_df = select_best_paths(
        with_clashing_columns(create_local_df(spark, rows, MESSAGE))
    )
    assert {
        row["conv_id"]: row["text"]
        for row in collect_records(format_paths(best_paths_df))
    } == {
        1: "<turn>user<says>question</turn>\n<turn>assistant<says>good</turn>\n",
        2: "<turn>user<says>orphan</turn>\n",
        None: "<turn><says></turn>\n",
    }


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[", "|", "]", "%")])
def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_text(
    spark, template
):
    rng = random.Random(5)
    fragments = ["<turn>", "</turn>", "<says>", "</tu", "rn>", *"\\%0123[|]\n😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(300)
    ]
    turns.append(("assistant", "long " * 200_000))
    schema = "conv_id long, branch long, score double, position long, role string, text string"
    path_df = create_local_df(
        spark,
        [(1, 1, 0.0, position, *turn) for position, turn in enumerate(turns)],
        schema,
    )
    parts = collect_records(
        format_paths(path_df.repartition(4), template, turns_per_row=128).orderBy(
            "part"
        )
    )

    assert [part["part"] for part in parts] == [0, 1, 2]
    assert template.parse("".join(part["text"] for part in parts)) == turns
    loss_texts = [
        p["text"][span["start"] : span["end"]]
        for p in parts
        for span in p["loss_spans"]
    ]
    assert list(map(template.unescape, loss_texts)) == [
        t for role, t in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    "marks", [("<<", "|", ">"), ("<a>", "a", ">"), ("", "|", ">"), "1|>"]
)
def test_rejects_ambiguous_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_linear_conversation_preserves_every_row_as_a_turn(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 0, "system", None),
        (2, 0, "user", "alone"),
        *((3, turn, "user", str(turn)) for turn in range(100)),
    ]
    turns_df = with_clashing_columns(create_local_df(spark, rows, TURN))
    chats_df = format_paths(select_best_paths(turns_to_messages(turns_df)))
    assert {
        row["conv_id"]: ChatTemplate().parse(row["text"])
        for row in collect_records(chats_df)
    } == {
        1: [
            ("system", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
        2: [("user", "alone")],
        3: [("user", str(turn)) for turn in range(100)],
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_paths(
            select_best_paths(turns_to_messages(create_local_df(spark, [], TURN)))
        ).collect()
        == []
    )
