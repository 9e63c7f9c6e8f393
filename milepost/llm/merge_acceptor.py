"""A finite-state acceptor for exactly the piece sequences that byte-pair encoding can produce.

A sequence is the encoding of its own text if and only if each adjacent pair in it is (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). An automaton whose state is the last
piece can therefore replace the merge procedure. It has one transition per pair of pieces, far too
many to store, so transitions are computed on demand from each piece's merge history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from milepost.llm.batches import lengths_to_offsets

_NO_MERGE_SCORE = -np.inf
# A prime, so that pairs are distributed evenly over the cache slots.
_MEMO_SLOTS = 2_097_143


def _merge_history(
    text: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) before each merge and after the last."""
    symbols, history = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, _NO_MERGE_SCORE)
            for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=_NO_MERGE_SCORE)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == _NO_MERGE_SCORE:
            return history
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


@dataclass(frozen=True)
class MergeAcceptor:
    """The concatenated merge histories of all pieces, and the score of each mergeable pair."""

    history_starts: np.ndarray
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    next_scores: np.ndarray
    pairs: pd.Index
    pair_scores: np.ndarray

    @classmethod
    def compile(
        cls, pieces: Mapping[int, tuple[str, float]], vocab_size: int
    ) -> MergeAcceptor:
        """Build an acceptor from a mapping of mergeable piece ids to their text and score."""
        ids = {text: piece_id for piece_id, (text, _) in pieces.items()}
        scores = dict(pieces.values())
        histories = [
            (
                _merge_history(pieces[piece_id][0], scores)
                if piece_id in pieces
                else [("", "", _NO_MERGE_SCORE)]
            )
            for piece_id in range(vocab_size)
        ]
        first_symbols, last_symbols, next_scores = zip(
            *(step for history in histories for step in history)
        )
        merges = {
            ids[text[:split]] << 32 | ids[text[split:]]: score
            for text, score in pieces.values()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        return cls(
            lengths_to_offsets([len(history) for history in histories]),
            np.array([ids.get(symbol, vocab_size) for symbol in first_symbols]),
            np.array([ids.get(symbol, vocab_size) for symbol in last_symbols]),
            np.array(next_scores),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), _NO_MERGE_SCORE]),
        )

    def produces(self, piece_id: int) -> bool:
        """Return whether merging the piece's characters produces that piece."""
        return self.first_symbols[self.history_starts[piece_id + 1] - 1] == piece_id

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each pair form without a merge across their boundary."""
        accepted = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.history_starts[left]
        right = self.history_starts[right]
        while len(pending):
            boundary_pairs = self.last_symbols[left] << 32 | self.first_symbols[right]
            boundary_scores = self.pair_scores[self.pairs.get_indexer(boundary_pairs)]
            left_scores = self.next_scores[left]
            right_scores = self.next_scores[right]
            # On equal scores, the leftmost merge is applied first.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            accepted[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > _NO_MERGE_SCORE
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return accepted

    def memoised(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Wrap `accepts` in a fixed-size cache, since texts reuse a small set of pairs."""
        cache_keys = np.full(_MEMO_SLOTS, -1)
        cache_values = np.zeros(_MEMO_SLOTS, bool)

        def cached_accepts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = left.astype(np.int64) << 32 | right
            slots = pairs * 40_503 % _MEMO_SLOTS
            accepted = cache_values[slots]
            misses = np.flatnonzero(cache_keys[slots] != pairs)
            if len(misses):
                inverse, unique_pairs = pd.factorize(pairs[misses])
                accepted[misses] = self.accepts(
                    unique_pairs >> 32, unique_pairs & 0xFFFFFFFF
                )[inverse]
                cache_keys[slots[misses]], cache_values[slots[misses]] = (
                    pairs[misses],
                    accepted[misses],
                )
            return accepted

        return cached_accepts
