"""Text fingerprints that embed edit distance into Hamming distance.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). At each step, a random walk emits
the current character, and a random bit determined only by the step and that character decides
whether it advances. All texts share these bits, so two walks misaligned by an edit diverge until
they resynchronize, and match from then on.

A fingerprint is 1,024 bits sampled from four independent walks. Each bit hashes one step, chosen
uniformly from the whole walk by reservoir sampling. All texts share the reservoirs, so texts of
similar length are sampled at the same steps. The 32 LSH bands of 32 bits generate candidate pairs,
which are verified by edit distance (Zhang and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from milepost.llm.batches import lengths_to_offsets, text_bytes, with_batch_columns

WALKS, BITS_PER_WALK = 4, 256
FINGERPRINT_BITS = WALKS * BITS_PER_WALK

# The random bits repeat after this many steps, and walks start at evenly spaced offsets in the
# cycle. It is a multiple of 256 so the distance between two steps follows from their low bytes.
_PERIOD = 31 * 256
_WALK_START_STEPS = np.arange(WALKS) * (_PERIOD // WALKS)
_ALPHABET_SIZE = 256
# A reservoir replaces its sample about ln(n) times in n steps, so this is ample for any string.
_CHOICES = 48
# With fewer active texts than this, NumPy's per-call overhead makes plain loops faster.
_SMALL_BATCH_THRESHOLD = 4
# The vectorized path reads texts and writes their steps in strides of this many characters.
_STRIDE = 64


def _encode_symbols(text: bytes) -> np.ndarray:
    """Hash each character to one byte; Latin-1 characters map to their own code points."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    return (code_points + 157 * (code_points >> 8)).astype(np.uint8)


@dataclass(frozen=True)
class SharedRandomWalks:
    """Precomputed random tables that must be shared across all texts."""

    # Indexed by [symbol, arrival step]: the step at which a walk reaches the next character.
    departures: np.ndarray
    # Indexed by [update, walk, bit]: the increasing steps at which a reservoir replaces its sample.
    choices: np.ndarray
    # Indexed by [walk, bit]: an odd multiplier that hashes a step and its symbol to one bit.
    mixers: np.ndarray

    @classmethod
    def from_seed(cls, seed: int) -> SharedRandomWalks:
        """Build the tables from raw generator output, which is stable across NumPy versions."""
        random_raw = np.random.PCG64(seed).random_raw
        advance_bits = np.unpackbits(
            random_raw(_ALPHABET_SIZE * _PERIOD // 64).view(np.uint8)
        ).reshape(_ALPHABET_SIZE, -1)
        next_steps = np.where(
            advance_bits, np.arange(1, _PERIOD + 1, dtype=np.uint16), _PERIOD
        )
        departures = (
            np.minimum.accumulate(next_steps[:, ::-1], axis=1)[:, ::-1] % _PERIOD
        )

        choices = np.zeros((_CHOICES, WALKS, BITS_PER_WALK))
        for update_idx in range(1, _CHOICES):
            uniform = (random_raw((WALKS, BITS_PER_WALK)) + 1.0) / 2**64
            choices[update_idx] = np.minimum(
                (choices[update_idx - 1] + 1) // uniform, 2**40
            )
        mixers = random_raw((WALKS, BITS_PER_WALK)) | np.uint64(1)
        return cls(np.ascontiguousarray(departures), choices.astype(np.int64), mixers)

    def walk(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return each text's trace: the low byte of the exit step for each character and walk."""
        stride_counts = np.array([-(-len(text) // _STRIDE) for text in texts])
        offsets = lengths_to_offsets(stride_counts) * _STRIDE
        slices = [
            slice(start, start + len(text))
            for start, text in zip(offsets.tolist(), texts)
        ]
        symbols = np.zeros(offsets[-1], np.uint8)
        for text_slice, text in zip(slices, texts):
            symbols[text_slice] = text
        longest_first = np.argsort(-stride_counts, kind="stable")
        vectorized_strides = (
            stride_counts[longest_first[_SMALL_BATCH_THRESHOLD]]
            if len(texts) > _SMALL_BATCH_THRESHOLD
            else 0
        )
        active_counts = np.searchsorted(
            -stride_counts[longest_first], -np.arange(vectorized_strides)
        )

        trace = np.empty((len(symbols), WALKS), np.uint8)
        packed_trace = trace.view(f"u{WALKS}").reshape(-1, _STRIDE)
        steps = np.tile(_WALK_START_STEPS, (len(texts), 1))
        starts = offsets[longest_first] // _STRIDE
        for stride_idx, count in enumerate(active_counts.tolist()):
            rows = starts[:count] + stride_idx
            exit_steps = self._stride(
                symbols.reshape(-1, _STRIDE)[rows].T, steps[:count]
            )
            packed_trace[rows], steps = (
                exit_steps.astype(np.uint8).view(packed_trace.dtype)[..., 0].T,
                exit_steps[-1],
            )

        departures = [memoryview(row) for row in self.departures]
        for text_idx, text_steps in zip(
            longest_first[:_SMALL_BATCH_THRESHOLD], steps.tolist()
        ):
            tail = slice(
                slices[text_idx].start + vectorized_strides * _STRIDE,
                slices[text_idx].stop,
            )
            for walk_idx, step in enumerate(text_steps):
                exit_steps = (
                    (step := departures[symbol][step]) & 255
                    for symbol in bytes(symbols[tail])
                )
                trace[tail, walk_idx] = np.frombuffer(bytes(exit_steps), np.uint8)
        return [trace[text_slice] for text_slice in slices]

    def _stride(self, symbols: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Advance one stride from `steps` and return exit steps by [character, text, walk]."""
        row_offsets = np.repeat(np.arange(_ALPHABET_SIZE) * _PERIOD, WALKS).reshape(
            -1, WALKS
        )
        exit_steps = np.empty((len(symbols), *steps.shape), self.departures.dtype)
        for indices, out_row in zip(row_offsets.take(symbols, axis=0), exit_steps):
            indices += steps
            steps = self.departures.take(indices, out=out_row, mode="clip")
        return exit_steps

    @cached_property
    def _earliest(self) -> np.ndarray:
        """The earliest step selected by any reservoir, for each update."""
        return self.choices.min(axis=(1, 2))

    def sample(self, symbols: np.ndarray, trace: np.ndarray) -> np.ndarray:
        """Return one text's fingerprint as bytes, or all zeros for empty text."""
        if not len(symbols):
            return np.zeros(FINGERPRINT_BITS // 8, np.uint8)
        step_deltas = trace.copy()
        step_deltas[1:] -= trace[:-1]
        exit_steps = step_deltas.T.astype(np.int64, order="C")
        last_step = exit_steps.cumsum(axis=1, out=exit_steps)[:, -1:] - 1
        num_updates = self._earliest.searchsorted(last_step.max(), "right")
        # As unsigned values, distances to choices past the last step wrap around, so min skips them.
        steps = last_step - (last_step - self.choices[:num_updates]).view(
            np.uint64
        ).min(axis=0).view(np.int64)
        sampled_symbols = np.array(
            [
                symbols[walk_exits.searchsorted(walk_steps + 1)]
                for walk_exits, walk_steps in zip(exit_steps, steps)
            ]
        )
        hashes = ((steps + 1) << 8 | sampled_symbols).view(np.uint64) * self.mixers
        return np.packbits((hashes ^ hashes >> 32) * self.mixers >= 2**63)

    def fingerprints(self, texts: pa.Array) -> pa.ListArray:
        """Return the fingerprint of each UTF-8 text as a list of 64-bit words."""
        symbols = [_encode_symbols(text.as_py()) for text in texts]
        words = np.concatenate(
            list(map(self.sample, symbols, self.walk(symbols)))
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * (FINGERPRINT_BITS // 64), words
        )


def with_edit_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    seed: int = 0,
) -> DataFrame:
    """Add a fingerprint of each full text as an array of bigints, treating null as empty.

    The fingerprint depends only on the text and seed. Fingerprints are comparable only if they
    were computed with the same seed.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [SharedRandomWalks.from_seed(seed).fingerprints(texts)]

    return with_batch_columns(
        docs, text_bytes(text_col), compute, f"{output_col} array<long>"
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 256 lowercase hexadecimal digits."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of steps at which two walks match: 1 if equal, near 0 if unrelated.

    Corrects for the half of the sampled bits that match by chance where the walks differ.
    """
    word_distances = zip_with(left, right, lambda a, b: bit_count(a.bitwiseXOR(b)))
    distance = aggregate(word_distances, lit(0), lambda acc, x: acc + x)
    return greatest(1 - 2 * distance / FINGERPRINT_BITS, lit(0.0))


def bands(fingerprint: Column) -> Column:
    """Return one LSH key per 32-bit band, with the band index in the upper 32 bits."""

    def build_band_keys(word: Column, word_idx: Column) -> Column:
        halves = (shiftrightunsigned(word, 32), word.bitwiseAND(0xFFFFFFFF))
        return array(
            *((2 * word_idx + i) * 2**32 + bits for i, bits in enumerate(halves))
        )

    return flatten(transform(fingerprint, build_band_keys))
