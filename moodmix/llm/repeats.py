"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

One row per suffix would be many times the corpus size, so the suffix array is built in buckets:

1. Key each suffix by the minimizer (smallest substring hash) of its first ``min_bytes`` bytes.
   Suffixes that share this prefix have the same key, as do long runs of adjacent suffixes, which
   are shuffled as one row. A key that occurs only once cannot have a duplicate.
2. Shuffle the remaining runs, with their bytes, into buckets by key. Sort each bucket's suffixes
   and use the LPF array to find those with an earlier match. This compares bytes, so it is exact.
3. Salt hot keys across several buckets. Matches found there are final, and unmatched suffixes are
   rebucketed using keys from longer substrings. Each pass reduces the remaining copies by a factor
   of the bucket size, and texts that share only a phrase get different keys.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moodmix.llm.batches import (
    flatten_strings,
    split_batches,
    find_true_runs,
    expand_counts,
    rebatch_by_key,
)
from moodmix.llm.hashing import window_hashes, window_minima
from moodmix.llm.staging import stage
from moodmix.llm.suffix_array import longest_previous_factors, sort_suffixes
from moodmix.operators.joins import join_lookup

_MAX_RUN_LENGTH = 128
_NARROWING = 12
_TILE_BYTES = 1 << 15

# ``variant`` distinguishes different texts with the same id; ``origin`` is a segment's start offset.
_DOCUMENT_KEY = ["doc_id", "variant"]
_SEGMENT_KEY = [*_DOCUMENT_KEY, "origin"]
_RUNS_SCHEMA = """doc_id bigint, variant int, origin int,
    key bigint, start int, n_suffixes int, recurs boolean"""
_BUCKET_RESULTS_SCHEMA = "doc_id bigint, variant int, start int, stop int, data binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_runs: int = 1000,
) -> DataFrame:
    """Remove from each ``text`` all substrings of ``min_bytes`` UTF-8 bytes that occurred earlier.

    An earlier occurrence has a smaller ``doc_id`` or a smaller offset in the same text. Occurrences
    may overlap but never span documents. If ``keep_first`` is false, the first is removed too.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    ``start`` and ``stop`` byte offsets, the ``kept`` bytes, and those bytes decoded as ``text``, with
    partial characters replaced by U+FFFD. Null texts are treated as empty, and rows with a null id
    are dropped. Long texts are searched in full. Rows with the same id and text count as one
    document, not as duplicates. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1 or bucket_runs < 2:
        raise ValueError("min_bytes must be at least 1 and bucket_runs at least 2")
    texts = (
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS data"
        )
        .filter("doc_id IS NOT NULL")
        .withColumn("variant", F.hash("data"))
    )
    find_spans = partial(
        _find_duplicate_spans, min_bytes=min_bytes, keep_first=keep_first
    )
    segments = texts.withColumn("origin", lit(0))
    duplicate_spans = []
    for iteration in count():
        bucketed_runs = _bucket_suffix_runs(segments, min_bytes, bucket_runs, iteration)
        bucket_results = stage(
            bucketed_runs.mapInArrow(find_spans, _BUCKET_RESULTS_SCHEMA)
        )
        duplicate_spans.append(bucket_results.filter("data IS NULL").drop("data"))
        segments = bucket_results.filter("data IS NOT NULL").withColumnRenamed(
            "start", "origin"
        )
        if segments.isEmpty():
            break
    spans = _merge_spans(reduce(DataFrame.unionByName, duplicate_spans))
    return _remove_spans(texts.join(spans, _DOCUMENT_KEY, "left"))


def _bucket_suffix_runs(
    segments: DataFrame, min_bytes: int, bucket_runs: int, iteration: int
) -> DataFrame:
    """Return candidate suffix runs with their bytes, partitioned and sorted by ``bucket``."""
    width = max(1, min(_MAX_RUN_LENGTH, min_bytes * 2 // 3) // _NARROWING**iteration)
    split_runs = partial(
        _split_into_runs, min_bytes=min_bytes, width=width, seed=iteration
    )
    segments = segments.select(*_SEGMENT_KEY, "data")
    runs = stage(segments.mapInArrow(split_runs, _RUNS_SCHEMA))
    n_buckets = expr(f"int(ceil(count(*) / {int(bucket_runs)})) AS n_buckets")
    may_repeat = expr("count(*) > 1 OR bool_or(recurs) AS may_repeat")
    candidate_keys = (
        runs.groupBy("key")
        .agg(n_buckets, may_repeat)
        .filter("may_repeat")
        .drop("may_repeat")
    )
    salt = pmod(xxhash64(*_SEGMENT_KEY, "start", lit(iteration)), "n_buckets")
    run_struct = struct(
        xxhash64("key", salt).alias("bucket"),
        expr("n_buckets = 1 AS is_whole"),
        "start",
        "n_suffixes",
    )
    runs_by_segment = join_lookup(runs, candidate_keys, ["key"], "inner").groupBy(
        *_SEGMENT_KEY
    )
    return (
        segments.join(
            stage(runs_by_segment.agg(collect_set(run_struct).alias("runs"))).hint(
                "merge"
            ),
            _SEGMENT_KEY,
        )
        .dropDuplicates(_SEGMENT_KEY)
        .select(*_SEGMENT_KEY, "data", inline("runs"))
        .selectExpr(
            "bucket",
            "is_whole",
            *_DOCUMENT_KEY,
            "origin + start AS position",
            f"substring(data, start + 1, n_suffixes + {int(min_bytes) - 1}) AS data",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""
    span_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("start", F.max("opening").over(span_window))
        .groupBy(*_DOCUMENT_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    retained_slices_expr = """zip_with(concat(array(0), spans.stop), concat(spans.start, array(n_bytes)),
        (low, high) -> string(substring(data, low + 1, high - low)))"""
    return (
        texts.withColumn("spans", expr("coalesce(spans, array())"))
        .withColumn("n_bytes", length("data"))
        .withColumn("kept", expr(f"array_join({retained_slices_expr}, '')"))
        .select(
            "doc_id",
            col("n_bytes").cast("bigint"),
            "spans",
            col("kept").cast("binary"),
            make_valid_utf8("kept").alias("text"),
        )
    )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of adjacent suffixes with the same key."""
    for batch in split_batches(batches, "data", 1 << 22):
        data, offsets = flatten_strings(batch["data"])
        boundaries = np.union1d(offsets, offsets - min_bytes + 1)
        tile_runs = [
            _runs_in_tile(data, tile_start, boundaries, min_bytes, width, seed)
            for tile_start in range(0, len(data) - min_bytes + 1, _TILE_BYTES)
        ]
        if tile_runs:
            keys, starts, sizes, is_repeated = map(np.concatenate, zip(*tile_runs))
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield (
                batch.select(_SEGMENT_KEY)
                .take(row_indices)
                .append_column("key", pa.array(keys.view(np.int64)))
                .append_column(
                    "start", pa.array(starts - offsets[row_indices], pa.int32())
                )
                .append_column("n_suffixes", pa.array(sizes, pa.int32()))
                .append_column("recurs", pa.array(is_repeated))
                .filter(starts + min_bytes <= offsets[row_indices + 1])
            )


def _runs_in_tile(
    data: np.ndarray,
    tile_start: int,
    boundaries: np.ndarray,
    min_bytes: int,
    width: int,
    seed: int,
) -> tuple[np.ndarray, ...]:
    """Return the keys, starts and sizes of the runs in a tile sized to fit the CPU cache.

    Runs never cross ``boundaries``. A fourth array flags runs whose minimizer repeats, since only
    then can two suffixes within the same run match.
    """
    tile = data[tile_start : tile_start + _TILE_BYTES + min_bytes - 1]
    substring_bytes = min_bytes - width + 1
    if substring_bytes >= 8:
        hashes = window_hashes(
            np.ndarray(len(tile) - 7, "<u8", tile, strides=1), substring_bytes, 8, seed
        )
    else:
        hashes = window_hashes(tile.astype(np.uint64), substring_bytes, 1, seed)
    keys = window_minima(hashes, width)
    is_start = np.concatenate([[True], keys[1:] != keys[:-1]])
    is_start[
        boundaries[
            slice(*np.searchsorted(boundaries, [tile_start, tile_start + len(keys)]))
        ]
        - tile_start
    ] = True
    starts = np.flatnonzero(is_start)
    run_indices, split_indices = expand_counts(
        -(-np.diff(starts, append=len(keys)) // _MAX_RUN_LENGTH)
    )
    starts = starts[run_indices] + split_indices * _MAX_RUN_LENGTH
    sizes = np.diff(starts, append=len(keys))
    return keys[starts], starts + tile_start, sizes, _is_repeated(hashes, keys[starts])


def _is_repeated(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flag the ``keys`` that repeat in ``hashes``. Keys are minima, so few hashes need sorting."""
    candidates = np.sort(hashes[hashes <= keys.max()])
    return (
        np.searchsorted(candidates, keys, "right") - np.searchsorted(candidates, keys)
        > 1
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Emit spans to remove (null ``data``) and unresolved segments to rebucket (with ``data``)."""
    for runs in rebatch_by_key(split_batches(batches, "data", 1 << 14), "bucket"):
        data, offsets = flatten_strings(runs["data"])
        run_indices, offsets_in_run = expand_counts(np.diff(offsets) - min_bytes + 1)
        starts = offsets[run_indices] + offsets_in_run
        sort_keys = [
            runs[name].to_numpy() for name in ("position", "variant", "doc_id")
        ]
        corpus_ranks = (
            np.argsort(np.lexsort(sort_keys))[run_indices] * _MAX_RUN_LENGTH
            + offsets_in_run
        )

        suffix_order, lcp = sort_suffixes(data, starts, min_bytes)
        lpf, sources = longest_previous_factors(
            corpus_ranks[suffix_order], lcp, min_bytes
        )
        is_duplicate, is_source = np.zeros((2, len(suffix_order)), bool)
        is_duplicate[suffix_order[lpf > 0]] = True
        is_source[suffix_order[sources[lpf > 0]]] = True

        to_remove = find_true_runs(
            is_duplicate if keep_first else is_duplicate | is_source, run_indices
        )
        is_salted = ~runs["is_whole"].to_numpy(zero_copy_only=False)
        unresolved = find_true_runs(~is_duplicate & is_salted[run_indices], run_indices)
        first_indices, last_indices = np.concatenate([to_remove, unresolved], axis=1)
        unresolved_data = [
            data[starts[first] : starts[last] + min_bytes].tobytes()
            for first, last in zip(*unresolved)
        ]
        doc_offsets = sort_keys[0][run_indices] + offsets_in_run
        yield (
            runs.select(_DOCUMENT_KEY)
            .take(run_indices[first_indices])
            .append_column("start", pa.array(doc_offsets[first_indices], pa.int32()))
            .append_column(
                "stop", pa.array(doc_offsets[last_indices] + min_bytes, pa.int32())
            )
            .append_column(
                "data",
                pa.array([None] * len(to_remove[0]) + unresolved_data, pa.binary()),
            )
        )
