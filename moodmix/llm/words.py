"""Tokenize a batch of texts into hashed words, ignoring case and punctuation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodmix.llm.characters import fold
from moodmix.llm.hashing import GOLDEN_RATIO_64, mix64, window_hashes

# Kana and Han code point ranges. These scripts do not use spaces, so each character is a token.
_CJK_RANGE_BOUNDS = [0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x32400]
_MODULAR_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Words(NamedTuple):
    """Each word's row index, 64-bit hash, and code point span within its source text."""

    rows: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``length``-word n-gram within a single text."""
        hashes = window_hashes(self.tokens.view(np.uint64), length).view(np.int64)
        ngram_starts = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[length - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into runs of letters, marks and digits, preserving order."""
    codes, offsets = fold(texts, "LMN")
    in_word = is_joining = codes != 0
    if codes.max() >= _CJK_RANGE_BOUNDS[0]:
        is_joining = in_word & (
            np.searchsorted(_CJK_RANGE_BOUNDS, codes, "right") % 2 == 0
        )
    is_boundary = ~(is_joining[1:] & is_joining[:-1])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    stops = np.flatnonzero(is_boundary & in_word[:-1]) + 1

    # Polynomial hash: weight each character by position, then divide out the word's start offset.
    prefix_sums = np.cumsum(codes * np.cumprod(np.full(len(codes), GOLDEN_RATIO_64)))
    inverse_powers = np.cumprod(np.full(len(codes), _MODULAR_INVERSE))[starts]
    tokens = mix64(
        (prefix_sums[stops - 1] - prefix_sums[starts - 1]) * inverse_powers
    ).view(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    text_starts = offsets[rows] + 1
    return Words(rows, tokens, starts - text_starts, stops - text_starts)
