"""Suffix, longest common prefix (LCP) and longest previous factor arrays for one bounded bucket.

Based on Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications"
(2008): among the suffixes that start before a given suffix, the longest match is the nearest one to
its left or right in the suffix array.
"""

import numpy as np


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array, as indices into ``starts``, and the LCP array: the number of leading
    bytes, up to ``depth``, that each entry shares with the previous one. The data is zero-padded.
    """
    width = -(-depth // 8) * 8
    padded = data.tobytes() + bytes(width)
    prefixes = np.ndarray(len(data), f"V{width}", padded, strides=1)[starts]
    order = np.argsort(prefixes, kind="stable")
    words = prefixes.take(order).view(np.uint64).reshape(len(order), -1)
    word_index = (words[1:] != words[:-1]).argmax(axis=1)
    flat_index = np.arange(len(word_index)) * words.shape[1] + word_index
    diff_bits = words.take(flat_index) ^ words.take(flat_index + words.shape[1])
    byte_index = (diff_bits.view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
    lcp = np.where(
        diff_bits == 0, depth, np.minimum(8 * word_index + byte_index, depth)
    )
    return order, np.concatenate([[0], lcp])


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix array entry's longest match with a suffix that starts earlier.

    Returns the match lengths and the indices of the matched entries. Matches shorter than
    ``min_length`` bytes are pruned and reported with length 0.
    """
    left_length, left = _previous_smaller(positions, lcp, min_length)
    reversed_lcp = np.concatenate([[0], lcp[:0:-1]])
    right_length, right = _previous_smaller(positions[::-1], reversed_lcp, min_length)
    right_length = right_length[::-1]
    right = len(positions) - 1 - right[::-1]
    use_left = left_length >= right_length
    return np.where(use_left, left_length, right_length), np.where(
        use_left, left, right
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all previous smaller positions and their LCP lengths by vectorized pointer jumping."""
    lengths = lcp.copy()
    nearest = np.arange(len(positions)) - 1
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        nearest[active] = nearest[skipped]
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0), nearest
