"""Read a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from milepost.errors import MilepostError

DEFAULT_MODEL = "piece_bpe_32k.model"

# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class SentencePieceModel:
    """Each piece's text, score and type, indexed by id, plus normaliser and tokenizer settings."""

    pieces: list[tuple[str, float, int]]
    merges_pairs: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: bytes


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read(fixed_size or read_varint())
        )


def read_sentencepiece_model(path: str | None = None) -> SentencePieceModel:
    """Read a BPE or unigram model, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    The file need not exist on executors. Raises `MilepostError` for models that would be encoded
    incorrectly: those with unused pieces, or that do not mark whitespace as a word prefix.
    """
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    sections: dict[int, list[bytes]] = {_PIECE: [], _TRAINER: [], _NORMALISER: []}
    for field_number, content in _iter_protobuf_fields(model_path.read_bytes()):
        sections.setdefault(field_number, []).append(content)
    trainer, normaliser = (
        dict(_iter_protobuf_fields(b"".join(sections[n])))
        for n in (_TRAINER, _NORMALISER)
    )
    entries = [
        {_SCORE: bytes(4), _KIND: NORMAL} | dict(_iter_protobuf_fields(raw))
        for raw in sections[_PIECE]
    ]
    pieces = [
        (e[_TEXT].decode(), *struct.unpack("<f", e[_SCORE]), e[_KIND]) for e in entries
    ]

    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "a word or character vocabulary": model_type not in (_UNIGRAM, _BPE),
        "unused pieces": any(kind == UNUSED for *_, kind in pieces),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "unmarked spaces": not normaliser.get(_ESCAPE_SPACES, True),
    }
    if detected := [feature for feature, used in unsupported.items() if used]:
        raise MilepostError(
            f"{model_path} cannot be compiled, because it uses {' and '.join(detected)}"
        )
    return SentencePieceModel(
        pieces,
        merges_pairs=model_type == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )
