"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model is compiled into a cascade:

- the *normaliser*, which applies the character map and whitespace rules;
- the *lexicon*, a byte trie that emits a piece and returns to its root, with fallback arcs that
  emit the bytes of any out-of-vocabulary character;
- for BPE models, the *merge acceptor*, whose arcs have weight 0 or infinity.

Composing a text with these gives a lattice with one state per byte. The encoding is its shortest
path in the tropical semiring (sum of weights along a path, minimum across paths). The acceptor's
state, the previous piece, adds no lattice states because every prefix of a text has exactly one
accepted path. Decoding applies the lexicon and the normaliser in reverse.

All paths converge at byte boundaries that no piece can span. Texts are split at these boundaries
and the segments deduplicated, so each is encoded once per batch of rows. No shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from milepost.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    run_starts,
    spans,
    with_batch_columns,
)
from milepost.llm.merge_acceptor import MergeAcceptor
from milepost.llm.normaliser import SPACE_MARK, Normaliser, longest_match_pattern
from milepost.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)

# Added to the maximum piece weight to get the weight of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Low enough that a unigram model almost always selects a matching user-defined piece.
_USER_DEFINED_WEIGHT = 0.1
# UTF-8 never uses this byte, so no arc crosses it.
_SEPARATOR = b"\xff"
_NONE = -1
_STATES_PER_BATCH = 1 << 16
_SLICE_BYTES = 2 << 20
# UTF-8 character length, indexed by leading byte; 0 for continuation and invalid bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4, 0], [128, 64, 32, 16, 8, 8])


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of pieces. Entry n of `transitions`, a packed (state, byte), leads to state n + 1."""

    transitions: pd.Index
    outputs: np.ndarray
    # For each pair of bytes, whether an arc may span them.
    joined: np.ndarray
    unknown: int

    @classmethod
    def compile(cls, bytes_by_id: dict[int, bytes], unknown_id: int) -> PieceTrie:
        """Build the trie from a mapping of piece id to bytes."""
        transitions: dict[int, int] = {}
        outputs = np.full(1 + sum(map(len, bytes_by_id.values())), _NONE, np.int32)
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        for piece_id, piece_bytes in bytes_by_id.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            outputs[state] = piece_id
            for pair in pairwise(piece_bytes):
                joined[pair] = True
        return cls(
            pd.Index(list(transitions)),
            outputs[: len(transitions) + 1],
            joined,
            unknown_id,
        )

    def arcs(self, data: np.ndarray, sources: np.ndarray) -> list[np.ndarray]:
        """Return the source indices, byte lengths and piece ids of outgoing arcs, in source order."""
        char_lengths = _CHARACTER_BYTES[data[sources]]
        needs_fallback = char_lengths > 0
        active = np.flatnonzero(needs_fallback)
        states = np.zeros(len(active), np.int64)
        length = 0
        arc_chunks = []
        while len(active):
            states = (
                self.transitions.get_indexer(
                    states << 8 | data[sources[active] + length]
                )
                + 1
            )
            matched = np.flatnonzero(states)
            active = active[matched]
            states = states[matched]
            length = length + 1
            pieces = self.outputs[states]
            terminal = np.flatnonzero(pieces != _NONE)
            source_indices = active[terminal]
            arc_chunks.append(
                (source_indices, np.full(len(terminal), length), pieces[terminal])
            )
            needs_fallback[source_indices] &= char_lengths[source_indices] != length

        source_indices = np.flatnonzero(needs_fallback)
        arc_chunks.append(
            (
                source_indices,
                char_lengths[source_indices],
                np.full(len(source_indices), self.unknown),
            )
        )
        columns = [np.concatenate(parts) for parts in zip(*arc_chunks)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


@dataclass(frozen=True)
class Transducer:
    """A compiled model. Size scales with the vocabulary: a few megabytes for 32,000 pieces."""

    normaliser: Normaliser
    lexicon: PieceTrie
    acceptor: MergeAcceptor | None
    weights: np.ndarray
    byte_pieces: np.ndarray | None
    surfaces: pa.Array
    # User-defined pieces of a BPE model, which are split out first and never merged.
    frozen: dict[bytes, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode valid UTF-8 texts as lists of piece ids."""
        normalised = [
            self.normaliser.forward(text or b"") for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(text) for text in normalised])
        data = np.frombuffer(b"".join(normalised), np.uint8)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.lexicon.joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        if self.frozen:
            self._cut_out_frozen(normalised, offsets, is_boundary)
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        paths = self._shortest_paths(segments.dictionary).take(segments.indices)
        ids = paths.values.to_numpy()
        id_offsets = paths.offsets.to_numpy()[boundaries.searchsorted(offsets)]
        if self.byte_pieces is None:
            ids, id_offsets = self._fuse_unknowns(ids, id_offsets)
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids into texts."""
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.lexicon.unknown,
        )
        piece_bytes = pa.ListArray.from_arrays(
            lengths_to_offsets(value_lengths(ids)), self.surfaces.take(flat_ids)
        )
        texts = list(
            map(self.normaliser.backward, pc.binary_join(piece_bytes, b"").to_pylist())
        )
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _cut_out_frozen(
        self, texts: list[bytes], offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Mark each leftmost-longest match of a frozen piece as a separate segment, in place."""
        pattern = re.compile(longest_match_pattern(self.frozen))
        for text, offset in zip(texts, offsets):
            for match in pattern.finditer(text):
                start = offset + match.start()
                end = offset + match.end()
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True

    def _best_arcs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id and byte length of the last arc on each state's shortest path.

        This is the Viterbi forward pass, vectorised across segments one byte position at a time.
        """
        depth = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        distance = np.where(depth == 0, 0.0, np.inf)
        last_piece = np.full(len(data), self.lexicon.unknown, np.int32)
        last_length = np.zeros(len(data), np.int32)
        accepts = self.acceptor.memoised() if self.acceptor else None

        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for start in range(0, len(data), _STATES_PER_BATCH):
            states = by_depth[start : start + _STATES_PER_BATCH]
            source_indices, lengths, pieces = self.lexicon.arcs(data, states)
            sources = states[source_indices]
            for first, end in pairwise(
                [*run_starts(depth[sources]).tolist(), len(sources)]
            ):
                source = sources[first:end]
                length = lengths[first:end]
                piece = pieces[first:end]
                weight = distance[source] + self.weights[piece]
                shorter = weight < distance[source + length]
                if accepts:
                    shorter[shorter] = accepts(
                        last_piece[source[shorter]], piece[shorter]
                    )
                shorter = shorter.nonzero()
                target = source[shorter] + length[shorter]
                distance[target] = weight[shorter]
                last_piece[target], last_length[target] = (
                    piece[shorter],
                    length[shorter],
                )
        return last_piece, last_length

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        data = np.frombuffer(_SEPARATOR.join([*segments.to_pylist(), b""]), np.uint8)
        offsets = lengths_to_offsets(value_lengths(segments) + 1)
        last_piece, last_length = self._best_arcs(data, offsets)
        ends = offsets[1:] - 1
        for i in np.flatnonzero(
            pc.is_in(segments, pa.array(list(self.frozen), pa.binary()))
        ):
            piece_bytes = segments[i].as_py()
            last_piece[ends[i]], last_length[ends[i]] = self.frozen[piece_bytes], len(
                piece_bytes
            )

        emitted = np.full(len(data), _NONE, np.int32)
        while len(ends):
            starts = ends - last_length[ends]
            emitted[starts] = last_piece[ends]
            ends = starts[last_length[starts] > 0]
        if self.byte_pieces is not None:
            unknown_positions = np.flatnonzero(emitted == self.lexicon.unknown)
            fallback_positions = spans(
                unknown_positions, _CHARACTER_BYTES[data[unknown_positions]]
            )
            emitted[fallback_positions] = self.byte_pieces[data[fallback_positions]]
        positions = np.flatnonzero(emitted != _NONE)
        return pa.ListArray.from_arrays(
            positions.searchsorted(offsets), emitted[positions]
        )

    def _fuse_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text, for models without byte fallback."""
        is_unknown = ids == self.lexicon.unknown
        repeats = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, repeats), offsets - repeats.searchsorted(offsets)


def compile_transducer(model: SentencePieceModel) -> Transducer:
    """Compile a model's normaliser, pieces and byte fallback into a transducer."""

    def to_surface_bytes(text: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes.fromhex(text[3:5])
        piece_bytes = text.encode().replace(SPACE_MARK, b" ")
        return {UNKNOWN: model.unknown_surface, CONTROL: b""}.get(
            piece_type, piece_bytes
        )

    texts, scores, piece_types = zip(*model.pieces)
    surfaces = list(map(to_surface_bytes, texts, piece_types))
    normal_pieces = {
        i: (texts[i], scores[i])
        for i, piece_type in enumerate(piece_types)
        if piece_type == NORMAL
    }
    unknown_id = piece_types.index(UNKNOWN)
    weights = -np.array(scores)
    weights[unknown_id] = weights[list(normal_pieces)].max() + _UNKNOWN_PENALTY

    acceptor = (
        MergeAcceptor.compile(normal_pieces, len(texts)) if model.merges_pairs else None
    )
    trie_pieces = {
        i: surfaces[i] for i in normal_pieces if not acceptor or acceptor.produces(i)
    }
    user_defined_ids = [
        i for i, piece_type in enumerate(piece_types) if piece_type == USER_DEFINED
    ]
    # Normalisation escapes every space, so a piece containing a literal space can never match.
    frozen = {surfaces[i]: i for i in user_defined_ids if " " not in texts[i]}
    if not acceptor:
        weights[user_defined_ids] = _USER_DEFINED_WEIGHT
        trie_pieces, frozen = (
            trie_pieces | {i: surfaces[i] for i in frozen.values()},
            {},
        )

    byte_pieces = None
    if model.byte_fallback:
        byte_pieces = np.array([texts.index(f"<0x{byte:02X}>") for byte in range(256)])
    verbatim_pattern = longest_match_pattern(
        texts[i].encode() for i in user_defined_ids
    )
    normaliser = Normaliser(
        model.character_map, model.dummy_prefix, model.squeeze_spaces, verbatim_pattern
    )
    lexicon = PieceTrie.compile(trie_pieces, unknown_id)
    surface_array = pa.array(surfaces)
    return Transducer(
        normaliser, lexicon, acceptor, weights, byte_pieces, surface_array, frozen
    )


def with_piece_ids(
    docs: DataFrame, transducer: Transducer, verify: bool = False
) -> DataFrame:
    """Add `piece_ids`, the full encoding of `text`. Null gives null; empty text gives an empty array.

    Strings such as `</s>` are treated as plain text, and invalid UTF-8 is replaced with U+FFFD. With
    `verify`, the same task decodes the ids and adds `round_trip`, true if the result matches the text.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = transducer.encode(texts)
        if not verify:
            return [ids]
        return [
            ids,
            pc.equal(transducer.decode(ids).cast(texts.type), texts).fill_null(True),
        ]

    schema = "piece_ids array<int>" + ", round_trip boolean" * verify
    input_col = make_valid_utf8("text").cast("binary")
    return with_batch_columns(docs, input_col, encode, schema, _SLICE_BYTES)


def with_decoded_text(df: DataFrame, transducer: Transducer) -> DataFrame:
    """Add `decoded`, the text decoded from `piece_ids`. Null input gives null.

    Control pieces are dropped, and null or out-of-vocabulary ids decode as unknown. Normalisation
    is lossy and cannot be undone; for example, U+2581 decodes to a space.
    """
    input_col = col("piece_ids")
    return with_batch_columns(
        df,
        input_col,
        lambda batch: [transducer.decode(batch)],
        "decoded string",
        size=1 << 20,
    )
