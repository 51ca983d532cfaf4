"""Greedy string tiling for a pair of token sequences.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offsets in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_length``.

    Ties are broken by the leftmost position in the pattern, then in the text.
    """
    pattern_seq = _MarkedTokens(pattern)
    text_seq = _MarkedTokens(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match(pattern_seq, text_seq, min_length, max_length):
        for tile in _iter_matches(pattern_seq, text_seq, length):
            pattern_seq.mark(tile.in_pattern, length)
            text_seq.mark(tile.in_text, length)
            tiles.append(tile)
        max_length = length - 1
    return tiles


class _MarkedTokens:
    """A token sequence that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = list(tokens)
        self._marks = bytearray(len(tokens))

    def mark(self, start: int, length: int) -> None:
        self._marks[start : start + length] = b"\1" * length

    def is_free(self, start: int, length: int) -> bool:
        return self._marks.find(1, start, start + length) < 0

    def hashes(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start and Karp-Rabin rolling hash of each unmarked ``length``-token window."""
        outgoing_weight = pow(_BASE, length, _MODULUS)
        hash_value = n_unmarked = 0
        for pos, (token, is_marked) in enumerate(zip(self.tokens, self._marks)):
            hash_value, n_unmarked = (
                (0, 0) if is_marked else (hash_value * _BASE + token, n_unmarked + 1)
            )
            if n_unmarked > length:
                hash_value -= self.tokens[pos - length] * outgoing_weight
            hash_value %= _MODULUS
            if n_unmarked >= length:
                yield pos - length + 1, hash_value


def _longest_match(
    pattern: _MarkedTokens, text: _MarkedTokens, low: int, high: int
) -> int:
    """Binary search ``[low, high]`` for the longest unmarked match length; return 0 if none."""
    best_length, length = 0, high
    while low <= high:
        if next(_iter_matches(pattern, text, length), None):
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high + 1) // 2 if best_length else low
    return best_length


def _iter_matches(
    pattern: _MarkedTokens, text: _MarkedTokens, length: int
) -> Iterator[Tile]:
    """Yield the first still-unmarked match in ``text`` for each unmarked window of ``pattern``."""
    windows = list(pattern.hashes(length))
    starts_by_hash = defaultdict(list)
    for start, hash_value in reversed(list(text.hashes(length)) if windows else []):
        starts_by_hash[hash_value].append(start)
    for start, hash_value in windows:
        candidates = starts_by_hash.get(hash_value, [])
        while candidates and not text.is_free(candidates[-1], length):
            candidates.pop()
        if candidates and pattern.is_free(start, length):
            window = pattern.tokens[start : start + length]
            for pos in reversed(candidates):
                if (
                    text.is_free(pos, length)
                    and text.tokens[pos : pos + length] == window
                ):
                    yield Tile(start, pos, length)
                    break
