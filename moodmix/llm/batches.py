"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that empty rows also count toward the chunk size.
ROW_BYTES = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 17
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``column``, exceeding it by at most one row."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        split_points = np.flatnonzero(np.diff(ends // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign non-empty batches sorted by an integer ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and its index within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_true_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true ``mask`` values within a group."""
    continues_run = mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1])
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~continues_run
    is_last[:-1] &= ~continues_run
    return np.flatnonzero(is_first), np.flatnonzero(is_last)
