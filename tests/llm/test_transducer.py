import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from milepost.errors import MilepostError
from milepost.llm.piece_model import DEFAULT_MODEL, read_sentencepiece_model
from milepost.llm.queries import piece_encodings
from milepost.llm.transducer import (
    compile_transducer,
    with_decoded_text,
    with_piece_ids,
)
from milepost.session import create_local_df
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def transducer():
    return compile_transducer(read_sentencepiece_model())


def encode(transducer, texts):
    return transducer.encode(pa.array(texts).cast(pa.binary()))


def field(number, value):
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def build_random_model(path, model_type, seed, extra_fields=b""):
    """Write a random SentencePiece model and return its path.

    The tiny alphabet and random scores make merges compete and apply in arbitrary order.
    """
    rng = random.Random(seed)
    piece_texts = {"".join(rng.choices("ab▁é", k=rng.randint(2, 4))) for _ in range(90)}
    entries = [field(1, b"<unk>") + field(3, 2)] + [
        field(1, text.encode()) + field(2, -rng.randrange(16, 400) / 16)
        for text in sorted(piece_texts | set("ab▁é"))
    ]
    pieces = b"".join(field(1, entry) for entry in entries)
    path.write_bytes(
        pieces
        + field(2, field(3, model_type))
        + field(3, field(1, b"own"))
        + extra_fields
    )
    return str(path)


def test_encoding_matches_sentencepiece_on_edge_case_texts(transducer, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    char_runs = [char * length for char in " a-=*.\n" for length in range(1, 40)]
    edge_cases = [
        "😀",
        "\U00020000",
        "\0",
        "\r\n",
        "\t",
        "e\u0301",
        "\ufeff",
        "\ufffd",
        "</s>",
        "<0x41>",
    ]
    pools = [pieces, pieces[259:600], char_runs, edge_cases]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(12)))
        for _ in range(4000)
    ]
    ids = encode(transducer, texts)
    assert ids.to_pylist() == library.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(3))
def test_random_models_with_collapsed_whitespace_and_no_byte_fallback(
    tmp_path, model_type, seed
):
    path = build_random_model(tmp_path / "tiny.model", model_type, seed)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabb  é?▁", k=rng.randrange(30))) for _ in range(1500)
    ]
    ids = encode(compile_transducer(read_sentencepiece_model(path)), texts)
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_user_defined_pieces_are_not_split_or_normalised(tmp_path, model_type, rule):
    symbols = ["<mask>", "<mask>b", "<ﬁ>", "▁<sep>", "<a b>", "\n"]
    extra_fields = b"".join(
        field(1, field(1, symbol.encode()) + field(3, 4)) for symbol in symbols
    )
    extra_fields += SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    extra_fields += field(3, field(3, 1) + field(4, 1) + field(5, 1))
    path = build_random_model(tmp_path / "tiny.model", model_type, 0, extra_fields)
    rng = random.Random(0)
    fragments = [*symbols, *"aaabb  éﬁ", "<mask", "<sep>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1500)]
    ids = encode(compile_transducer(read_sentencepiece_model(path)), texts)
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_character_map_normalisation_matches_sentencepiece(tmp_path):
    normaliser_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    whitespace_options = field(3, field(3, 1) + field(4, 1) + field(5, 1))
    path = tmp_path / "normalising.model"
    path.write_bytes(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + normaliser_proto
        + whitespace_options
    )
    rng = random.Random(0)
    characters = "ae  \t\n\0\1\u0301\u0323\u00a8\u00a0\u1100\u1161\u11a8ﬁ①Ａ㍿▁😀"
    texts = ["".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(2000)]
    ids = encode(compile_transducer(read_sentencepiece_model(str(path))), texts)
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(texts)


def test_rejects_model_with_unused_pieces(tmp_path):
    unused_piece = field(1, field(1, b"ababab") + field(3, 5))
    with pytest.raises(MilepostError, match="unused"):
        read_sentencepiece_model(
            build_random_model(tmp_path / "tiny.model", 2, 0, unused_piece)
        )


def test_edge_case_rows_round_trip(spark, transducer, library):
    texts = [None, "", " ", "same", "same", random_text(0, 900_000), "ab" * 10_000]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[0, 1, None, 3, 3, 4, 5])
    )
    rows = collect_records(
        with_decoded_text(with_piece_ids(docs_df, transducer), transducer)
    )
    assert [row["decoded"] for row in rows] == texts
    assert [row["piece_ids"] for row in rows] == [None, *library.encode(texts[1:])]
    assert list(rows[0]) == [*docs_df.columns, "piece_ids", "decoded"]
    assert with_piece_ids(documents(spark, []), transducer).collect() == []


def test_handles_invalid_utf8_and_invalid_piece_ids(spark, transducer, library):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert with_piece_ids(
        invalid_utf8_df, transducer
    ).first().piece_ids == library.encode("a\ufffdb")
    rows = [([1, 264, 2],), ([264, None, 10**6],), ([200],)]
    ids_df = create_local_df(spark, rows, "piece_ids array<int>")
    decoded = [row.decoded for row in with_decoded_text(ids_df, transducer).collect()]
    assert decoded == ["a", "a ⁇  ⁇ ", "\ufffd"]


def test_query_matches_sentencepiece(spark, medium_tables, library):
    results_by_id = collect_by_id(piece_encodings(spark, medium_tables))
    expected = {
        row["doc_id"]: library.encode(row["text"]) for row in read_rows(medium_tables)
    }
    assert {
        doc_id: row["piece_ids"] for doc_id, row in results_by_id.items()
    } == expected
    assert all(row["round_trip"] for row in results_by_id.values())
