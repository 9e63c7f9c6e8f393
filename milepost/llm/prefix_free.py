"""Suffix sorting by prefix-free parsing, for a single task's shard of text.

See Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free parsing for building big BWTs"
(2019). The text is split into phrases wherever a rolling hash hits a trigger value, with adjacent
phrases overlapping on the trigger. No phrase suffix longer than a trigger is then a prefix of
another, so text suffixes are ordered by their phrase suffixes, with ties broken by the phrases that
follow. Only the distinct phrases and the short sequence of phrase ids need to be suffix-sorted.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from milepost.llm.batches import lengths_to_offsets, run_starts

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 48

# Standard Fibonacci hashing multiplier: the odd 64-bit value nearest the golden ratio's fraction.
_HASH_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each `width`-byte window. The high bits are the best mixed."""
    byte_hashes = data * np.uint64(_HASH_BASE)
    hashes, window_size = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(_HASH_BASE, window_size, 2**64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + byte_hashes[window_size:]
            window_size += 1
    return hashes


def _suffix_ranks(keys: np.ndarray, depth: int, ends: np.ndarray) -> np.ndarray:
    """Compute 1-based suffix ranks by prefix doubling. Equal suffixes share a rank.

    `keys` orders the suffixes by their first `depth` symbols, and `ends` holds their end offsets.
    """
    ranks = np.ones(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_starts = run_starts(ranks[tied])
        new_starts = run_starts(keys[order])
        sizes = np.diff(new_starts, append=len(tied))
        ranks[tied] += np.repeat(new_starts, sizes) - np.repeat(
            old_starts, np.diff(old_starts, append=len(tied))
        )

        has_more = tied + depth < ends[tied]
        unresolved = np.repeat(
            (sizes > 1) & np.logical_or.reduceat(has_more, new_starts), sizes
        )
        tied = tied[unresolved]
        has_more = has_more[unresolved]
        keys = ranks[tied] << 32 | ranks.take(tied + depth, mode="clip") * has_more
        depth *= 2
    return ranks


def _dictionary_ranks(dictionary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks of all phrase suffixes, and each phrase's offset into those ranks."""
    offsets = lengths_to_offsets([len(phrase) for phrase in dictionary])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    packed_prefixes = np.ndarray(
        len(ends), ">u8", b"".join([*dictionary, bytes(8)]), strides=1
    )
    excess_bits = (8 * np.maximum(np.arange(8, len(ends) + 8) - ends, 0)).astype(
        np.uint64
    )
    keys = packed_prefixes.astype(np.uint64) >> excess_bits << excess_bits
    return _suffix_ranks(keys, 8, ends), offsets


def parse(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the sorted distinct phrases, the text as phrase ids, and their start offsets."""
    # Zeros hash to zero, so the padding acts as a trigger and terminates the last phrase.
    padded = text + bytes(TRIGGER_BYTES)
    hashes = rolling_hashes(np.frombuffer(padded, np.uint8), TRIGGER_BYTES)
    bounds = np.union1d(
        [0], np.flatnonzero(hashes < np.uint64(2**64 // MEAN_PHRASE_BYTES))
    )
    phrases = [
        padded[start : end + TRIGGER_BYTES] for start, end in pairwise(bounds.tolist())
    ]
    phrase_to_id = {
        phrase: phrase_id for phrase_id, phrase in enumerate(sorted(set(phrases)))
    }
    return (
        list(phrase_to_id),
        np.fromiter(map(phrase_to_id.get, phrases), np.int64),
        bounds[:-1],
    )


def suffix_order(text: bytes, positions: np.ndarray) -> np.ndarray:
    """Return `positions` sorted by the suffix of `text` that starts at each one."""
    dictionary, phrase_ids, starts = parse(text)
    dictionary_ranks, offsets = _dictionary_ranks(dictionary)
    parse_ranks = np.append(
        _suffix_ranks(phrase_ids, 1, np.full(len(phrase_ids), len(phrase_ids))), 0
    )

    parse_indices = np.searchsorted(starts, positions, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        offsets[phrase_ids[parse_indices]] + positions - starts[parse_indices]
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | parse_ranks[parse_indices + 1])
    ]
