"""A log-frequency Bloom filter for approximate counts.

Each count is quantized to a *level*, its bit length, and its key is inserted once for each level up
to that. A lookup probes successive levels until the first miss, so it never underestimates a level,
and the probability of overestimating by ``d`` falls as the ``d``-th power of the false positive
rate. See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).
"""

from math import ceil, log
from typing import NamedTuple

import numpy as np

from moodmix.llm.hashing import GOLDEN_RATIO_64, mix64

_HALF_BITS = np.uint64(32)
# Small enough for a probe's arrays to fit in the CPU cache.
_KEY_BATCH_SIZE = 1 << 16


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1].astype(np.uint8)


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.maximum(np.ldexp(0.75, levels) - 0.5, 0) * (levels > 0)


def optimal_filter_bytes(n_entries: int, n_hashes: int) -> int:
    """Return the size giving a 50% fill ratio and a false positive rate of ``2 ** -n_hashes``."""
    return max(1, ceil(n_entries * n_hashes / log(2) / 8))


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Partition unsigned keys into equal ranges, so that sorted keys are grouped by shard."""
    return ((keys >> _HALF_BITS) * np.uint64(n_shards) >> _HALF_BITS).astype(np.intp)


class LogBloomFilter(NamedTuple):
    """One or more equal-sized filter shards, concatenated in ``bits``.

    ``floors`` gives each shard's minimum level. Keys and levels below it are not stored.
    """

    bits: np.ndarray
    floors: np.ndarray
    n_hashes: int

    @classmethod
    def of(
        cls, shards: list[bytes], floors: list[int], n_hashes: int
    ) -> "LogBloomFilter":
        """Assemble a filter from shards returned by ``build_filter_shard``."""
        return cls(
            np.frombuffer(b"".join(shards), np.uint8),
            np.array(floors, np.uint8),
            n_hashes,
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if it is below its shard's minimum level."""
        key_levels = np.zeros(len(keys), np.uint8)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            active = np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))
            probe_levels = self.floors
            while len(active):
                shards = assign_shards(keys[active], len(probe_levels))
                hits = self._holding(
                    _entries(keys[active], probe_levels[shards]), shards
                )
                active = active[hits]
                key_levels[active] = probe_levels[shards[hits]]
                probe_levels = probe_levels + 1
        return key_levels

    def _holding(self, hashes: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return the indices of entries with all bits set, pruning most misses after two probes."""
        n_bytes = len(self.bits) // len(self.floors)
        candidates = np.arange(len(hashes))
        offsets = shards * n_bytes
        is_hit = np.uint8(1)
        for probe in range(1, self.n_hashes + 1):
            bit = _next_bit(hashes, n_bytes)
            is_hit = is_hit & self.bits.take(offsets + (bit >> 3)) >> (
                bit.astype(np.uint8) & 7
            )
            if probe in (2, self.n_hashes):
                hits = np.flatnonzero(is_hit.view(bool))
                candidates = candidates[hits]
                offsets = offsets[hits]
                hashes = hashes[hits]
                is_hit = np.uint8(1)
        return candidates


def build_filter_shard(
    keys: np.ndarray, levels: np.ndarray, min_level: int, n_bytes: int, n_hashes: int
) -> bytes:
    """Build one shard's bit array, inserting each key at every level from ``min_level`` to its own.

    The shard must be under 512 MB.
    """
    is_set = np.zeros(8 * n_bytes, bool)
    for level in range(min_level, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _entries(keys, np.full(1, level))
        for _ in range(n_hashes):
            is_set[_next_bit(hashes, n_bytes)] = True
    return np.packbits(is_set, bitorder="little").tobytes()


def _entries(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix64(keys + levels.astype(np.uint64) * GOLDEN_RATIO_64)


def _next_bit(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Advance ``hashes`` in place and return their new bit positions within a shard."""
    hashes *= GOLDEN_RATIO_64
    return ((hashes >> _HALF_BITS) * np.uint64(8 * n_bytes) >> _HALF_BITS).view(
        np.int64
    )
