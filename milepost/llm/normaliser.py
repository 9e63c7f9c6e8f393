"""The first stage of SentencePiece: a deterministic transducer from raw to normalised bytes."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()

# Bit masks for a double-array trie unit: its byte label, end-of-rule flag and output offset.
_LABEL = 0x800000FF
_HAS_OUTPUT = 0x100
_OUTPUT = 0x7FFFFFFF


def longest_match_pattern(strings: Iterable[bytes]) -> bytes:
    """Build a regex matching the longest of `strings` at a position; empty if there are none."""
    return b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def _children_offset(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 0x200) >> 6)


def _apply_char_map(rules: bytes, text: bytes, verbatim: bytes) -> bytes:
    """Apply a compiled character map from left to right, using the longest matching rule.

    The map is a double-array trie over bytes, followed by its null-terminated outputs. Traversal is
    vectorised over all start positions, and only positions with a match are processed individually.
    Matches of the `verbatim` pattern take precedence over rules and are copied unchanged.
    """
    trie_bytes = int.from_bytes(rules[:4], "little")
    units = np.frombuffer(rules, "<u4", trie_bytes // 4, offset=4)
    data = np.frombuffer(text + b"\0", np.uint8)
    match_lengths = np.zeros(len(text), np.int32)
    output_offsets = np.zeros(len(text), np.int32)

    active, length = np.arange(len(text)), 0
    states = np.full(len(text), _children_offset(units[0]))
    while len(active):
        labels, length = data[active + length], length + 1
        next_units = units[states ^ labels]
        has_transition = (next_units & _LABEL == labels) & (labels != 0)
        active = active[has_transition]
        states = (states ^ labels ^ _children_offset(next_units))[has_transition]
        is_final = next_units[has_transition] & _HAS_OUTPUT > 0
        match_lengths[active[is_final]], output_offsets[active[is_final]] = (
            length,
            units[states[is_final]] & _OUTPUT,
        )

    verbatim_matches = re.finditer(b"(?=(%b))" % verbatim, text) if verbatim else []
    verbatim_by_pos = {match.start(): match[1] for match in verbatim_matches}
    match_lengths[list(verbatim_by_pos)] = list(map(len, verbatim_by_pos.values()))

    parts, cursor = [], 0
    for pos in np.flatnonzero(match_lengths):
        if pos >= cursor:
            output_start = 4 + trie_bytes + output_offsets[pos]
            parts += [
                text[cursor:pos],
                verbatim_by_pos.get(pos)
                or rules[output_start : rules.index(0, output_start)],
            ]
            cursor = pos + match_lengths[pos]
    return b"".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class Normaliser:
    """Applies a character map, such as NFKC, and whitespace rules. Space marks become spaces."""

    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    # A regex for the strings that the character map must leave unchanged.
    verbatim: bytes

    def forward(self, text: bytes) -> bytes:
        """Normalise raw text into input for the lexicon."""
        prefix = b" " * (self.dummy_prefix and bool(text))
        if self.character_map:
            text = _apply_char_map(self.character_map, text, self.verbatim)
        if not self.squeeze_spaces:
            return prefix + text.replace(SPACE_MARK, b" ")
        collapsed = prefix + re.sub(b" +", b" ", text).lstrip(b" ")
        return collapsed.replace(SPACE_MARK, b" ").rstrip(b" ")

    def backward(self, text: bytes) -> str:
        """Decode lexicon output into text, replacing invalid UTF-8 with U+FFFD."""
        if self.squeeze_spaces:
            text = text.lstrip(b" ")
        return text.removeprefix(b" " * self.dummy_prefix).decode(errors="replace")
