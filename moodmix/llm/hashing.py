"""Vectorised 64-bit hashes for partitioning and candidate generation.

Collisions are possible, so callers that need exact equality must compare the contents.
"""

import numpy as np

# Odd multipliers: the 64-bit golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def window_hashes(
    values: np.ndarray, width: int, span: int = 1, seed: int = 0
) -> np.ndarray:
    """Hash each sliding window of ``width`` positions, where each value covers ``span`` positions.

    Each iteration doubles the span, so the cost is logarithmic in the width.
    """
    hashes = values + np.uint64(seed)
    hashes *= GOLDEN_RATIO_64
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= GOLDEN_RATIO_64
        hashes, span = combined, span + step
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
