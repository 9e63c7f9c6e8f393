"""Fuzzy keys for 64-bit fingerprints: any two within Hamming distance 4 share at least one key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one codeword,
its *nearest* codeword. A word at exactly distance 3 also has five *neighbours*, the codewords at
distance 4. Words two bits apart share a nearest or neighbouring codeword, namely the nearest
codeword of a word between them.

A fingerprint is split into three segments in cyclic order. For any four bit errors, some segment
has at most one, and at most two together with the next segment. That leaves two cases, each with
its own key type:

- The segment's nearest codeword is unchanged. The key combines it with a codeword near the next
  segment.
- The single error changes the nearest codeword, so each word's nearest codeword is a neighbour of
  the other word, and one half of the next segment is intact. The key combines both codewords with
  that half.

This yields about 42 keys per fingerprint. Unrelated ones collide about once in 100,000 pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial of the (23, 12) Golay code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALF_BITS = 11


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _generate_bit_patterns(*weights: int) -> np.ndarray:
    positions = (
        bits for weight in weights for bits in combinations(range(_WORD_BITS), weight)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in positions])


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to the error patterns for its nearest codeword and five neighbours.

    If there are no neighbours, the nearest codeword's pattern is repeated.
    """
    table = np.empty((1 << _CHECK_BITS, 6), np.int64)
    correctable = _generate_bit_patterns(0, 1, 2, 3)
    weight_four = _generate_bit_patterns(4)
    table[_compute_syndromes(correctable)] = correctable[:, None]
    weight_four = weight_four[
        np.argsort(_compute_syndromes(weight_four), kind="stable")
    ].reshape(-1, 5)
    table[_compute_syndromes(weight_four[:, 0]), 1:] = weight_four
    return table


_ERROR_PATTERNS = _build_error_patterns()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word: the nearest, then the five neighbours.

    If there are no neighbours, the nearest codeword is repeated.
    """
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys and, for each key, the index of its fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    valid_masks = [
        (nearby != nearby[:, :1]) | (np.arange(6) == 0) for nearby in codewords
    ]

    tables = []
    for idx, next_idx in ((0, 1), (1, 2), (2, 0)):
        nearest = codewords[idx][:, :1]
        neighbours = codewords[idx][:, 1:]
        tables.append(
            (nearest << _INDEX_BITS | codewords[next_idx], valid_masks[next_idx])
        )
        codeword_pairs = np.minimum(nearest, neighbours) << _INDEX_BITS | np.maximum(
            nearest, neighbours
        )
        for half in np.divmod(segments[next_idx], 1 << _HALF_BITS):
            tables.append(
                (codeword_pairs << _HALF_BITS | half[:, None], valid_masks[idx][:, 1:])
            )

    keys = [
        keys[valid] * len(tables) + table_id
        for table_id, (keys, valid) in enumerate(tables)
    ]
    return np.concatenate(keys), np.concatenate(
        [np.nonzero(valid)[0] for _, valid in tables]
    )
