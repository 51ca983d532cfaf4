"""Capped proportional allocation, integer apportionment, and seeded permutations for sampling."""

import heapq

import numpy as np

from moodmix.llm.hashing import mix64

_BISECTIONS = 64
_FEISTEL_ROUNDS = 4


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap while capacity remains."""
    allocations = np.zeros(len(weights))
    eligible = np.flatnonzero(weights > 0)
    eligible = eligible[np.argsort(caps[eligible] / weights[eligible], kind="stable")]
    for rank, remaining_weight in enumerate(np.cumsum(weights[eligible][::-1])[::-1]):
        index = eligible[rank]
        if total * weights[index] / remaining_weight <= caps[index]:
            allocations[eligible[rank:]] = (
                total * weights[eligible[rank:]] / remaining_weight
            )
            break
        allocations[index] = caps[index]
        total -= caps[index]
    return allocations


def sainte_lague(votes: np.ndarray, n_seats: int, limits: np.ndarray) -> np.ndarray:
    """Apportion seats by highest quotient ``votes / (2 * seats + 1)``, up to each party's limit.

    Ties go to the lower index. No party loses a seat when ``n_seats`` grows. Nearly all seats are
    assigned at once using a common divisor, so the cost is independent of ``n_seats``.
    """

    def apportion(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(votes / divisor + 0.5), limits).astype(np.int64)

    low, high = 0.0, 2 * votes.max(initial=0) + 1
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (
            (low, middle) if apportion(middle).sum() <= n_seats else (middle, high)
        )
    seats = np.maximum(apportion(high) - 1, 0)

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, np.flatnonzero(seats < limits)))
    for _ in range(min(n_seats, limits.sum()) - seats.sum()):
        _, party = heapq.heappop(heap)
        seats[party] += 1
        if seats[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return seats


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` seeded by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range,
    so the full permutation is never held in memory.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits[pending]
        right = values[pending] & mask[pending]
        round_key = keys[pending].astype(np.uint64)
        for _ in range(_FEISTEL_ROUNDS):
            round_key = mix64(round_key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ round_key) & mask[pending])
        values[pending] = left << half_bits[pending] | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)
