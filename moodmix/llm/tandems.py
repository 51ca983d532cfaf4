"""Find all maximal repetitions in a sequence using an enhanced suffix array.

A square (tandem repeat) ``ww`` is *branching* if the symbol after it differs from the first symbol
of ``w``. The suffixes starting at its two halves then have a longest common prefix (LCP) of exactly
``len(w)``, so they lie in different children of an LCP interval of that depth. Every other square
is a left rotation of a branching one. See Stoye and Gusfield, "Simple and flexible detection of
contiguous repeats using a suffix tree" (2002), and Abouelhoda, Kurtz and Ohlebusch, "Replacing
suffix trees with enhanced suffix arrays" (2004). Intervals are stored only as pairs of ranks, and
memory usage is linear in the sequence length.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from moodmix.llm.batches import expand_counts

_CHECKS_AT_ONCE = 1 << 20


class Runs(NamedTuple):
    """Maximal repetitions: non-extendable spans that repeat their minimal period at least twice."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class EnhancedSuffixArray(NamedTuple):
    """A suffix array, its inverse (``ranks``), and each suffix's ``lcp`` with its predecessor."""

    suffixes: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "EnhancedSuffixArray":
        """Build the index for an integer sequence that starts and ends with unique sentinels."""
        suffixes, ranks = _build_suffix_array(symbols)
        previous = suffixes[ranks - 1]
        # If both suffixes follow the same symbol, their match ends where the previous match did.
        irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[previous - 1])
        ends = np.arange(len(symbols))
        ends[irreducible] += _longest_common_extension(
            symbols, irreducible, previous[irreducible], 1
        )
        return cls(suffixes, ranks, np.maximum.accumulate(ends)[suffixes] - suffixes)

    def branching_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and period of every branching square.

        Each positive LCP value splits one child of its interval from the later children. Only the
        smaller side is scanned for matching halves, so each suffix is checked O(log n) times.
        """
        splits = np.flatnonzero(self.lcp)
        depths, size = self.lcp[splits], len(self.lcp)
        lows = _previous_below_threshold(self.lcp, splits, depths + 1)
        highs = size - _previous_below_threshold(
            np.append(self.lcp, 0)[::-1], size - splits, depths
        )
        is_left = splits - lows <= highs - splits
        scan_starts = np.where(is_left, lows, splits)
        scan_sizes = np.minimum(splits - lows, highs - splits)
        other_low = np.where(is_left, splits, lows)
        other_high = np.where(is_left, highs, splits)

        squares = []
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(scan_sizes) // _CHECKS_AT_ONCE)) + 1
        )
        for batch_start, batch_end in pairwise([0, *batch_bounds, len(splits)]):
            split_idx, offset = expand_counts(scan_sizes[batch_start:batch_end])
            split_idx += batch_start
            positions = self.suffixes[scan_starts[split_idx] + offset]
            depth = depths[split_idx]
            low = other_low[split_idx]
            high = other_high[split_idx]
            for step, periods_to_end in ((1, 2), (-1, 1)):
                # Out-of-range positions clip to a sentinel, whose suffix is in no interval.
                rank = self.ranks.take(positions + step * depth, mode="clip")
                hits = np.flatnonzero((low <= rank) & (rank < high))
                squares.append(
                    [positions[hits] + periods_to_end * depth[hits], depth[hits]]
                )
        ends, periods = np.concatenate(squares, axis=1)
        return ends, periods


def maximal_runs(symbols: np.ndarray) -> Runs:
    """Return all runs in an integer sequence, sorted by start and then period.

    The sequence must start and end with unique sentinels. The shortest square at each end position
    is rotated left as far as possible. Longer squares contained in that run only repeat its period
    and are merged into it; the rest are handled in the next iteration.
    """
    ends, periods = EnhancedSuffixArray.of(symbols).branching_squares()
    order = np.lexsort([periods, ends])
    ends = ends[order]
    periods = periods[order]
    run_batches = [np.empty((3, 0), np.int64)]
    while len(ends):
        is_shortest = np.diff(ends, prepend=-1) != 0
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + _longest_common_extension(
            symbols, end - 2 * period - 1, end - period - 1, -1
        )
        run_batches.append(np.stack([end - length, length, period]))
        exceeds_run = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    runs = np.concatenate(run_batches, axis=1)
    return Runs(*runs[:, np.lexsort([runs[2], runs[0]])])


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = positions = suffixes[tied[order]]
        is_first = np.diff(keys[order], prepend=keys.min() - 1) != 0
        ranks[positions] = np.maximum.accumulate(tied * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * size + ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes, ranks


def _longest_common_extension(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length from each pair of distinct positions, in direction ``step``."""
    lengths, width = np.zeros(len(left), np.int64), 2
    active = np.flatnonzero(symbols[left] == symbols[right])
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(width))
        windows = [
            symbols.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        ]
        n_matched = np.logical_and.accumulate(windows[0] == windows[1], axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, 1 + _CHECKS_AT_ONCE // max(len(active), 1))
    return lengths


def _previous_below_threshold(
    values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the last index before each position whose value is below that position's threshold.

    ``values[0]`` must be below every threshold. Queries not resolved by the adjacent value recurse
    on pairwise minima.
    """
    indices = positions - 1
    pending = np.flatnonzero(values[indices] >= thresholds)
    if len(pending):
        minima = np.minimum(values[:-1:2], values[1::2])
        pair_idx = _previous_below_threshold(
            minima, positions[pending] // 2, thresholds[pending]
        )
        indices[pending] = 2 * pair_idx + (
            values[2 * pair_idx + 1] < thresholds[pending]
        )
    return indices
