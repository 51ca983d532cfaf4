"""Exact top-k track co-occurrence across playlists.

This is the product of the playlist-by-track matrix with itself, keeping only the top k entries per
row. A self-join on playlists would shuffle one row per track pair. Instead, tracks are partitioned
into blocks with a bounded workload. Each block receives its tracks' playlists as packed lists of
track indices, counts co-occurrences in memory, and returns only the top k per track.

* Long playlists are not rescanned for every track. Tracks that appear in the same long playlists
  form a *cohort*, for which those playlists are counted once. A partner that shares no short
  playlist with a track can only reach its top k by ranking high in the cohort counts, so the rest
  are pruned.
* Hot tracks are split across several blocks, and their partial counts are summed afterwards.
"""

import math
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, listagg

from moodmix.functions.lists import distinct_valid_uris
from moodmix.operators.joins import join_lookup
from moodmix.operators.ranking import top_per_key, with_row_index

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of playlist entries processed per block; each uses about 50 bytes of memory.
TARGET_WORK_PER_BLOCK = 2_000_000
LONG_PLAYLIST_THRESHOLD = 200
MIN_COOCCURRENCES = 2


def find_cooccurring_tracks(
    playlists: DataFrame,
    top_k: int,
    work_per_block: int = TARGET_WORK_PER_BLOCK,
    long_playlist_threshold: int = LONG_PLAYLIST_THRESHOLD,
) -> DataFrame:
    """Return each URI's ``top_k`` co-occurring tracks, requiring at least two shared playlists."""
    items = playlists.select(
        "playlist_id", distinct_valid_uris().alias("uris")
    ).selectExpr(
        "playlist_id",
        "size(uris) AS length",
        f"size(uris) >= {int(long_playlist_threshold)} AS is_long",
        "explode(uris) AS uri",
    )
    # Index tracks in URI order so that breaking ties by index matches breaking them by URI.
    tracks = with_row_index(
        _estimate_workloads(items, top_k, work_per_block), ["uri"], "track"
    )
    team_workloads = tracks.groupBy("team").agg(
        expr("sum(own_work) + max(cohort_work) AS work"), F.max("track").alias("track")
    )
    total_work, max_track_index = team_workloads.select(
        F.sum("work"), F.max("track")
    ).first()
    n_blocks = math.ceil((total_work or 1) / work_per_block)
    n_bytes = math.ceil((max_track_index or 1).bit_length() / 8)

    counts = (
        _partition_into_blocks(items, tracks, n_blocks, n_bytes)
        .groupBy("block")
        .applyInArrow(
            lambda block: _count_cooccurrences(_decode_block(block, n_bytes), top_k),
            "track bigint, partner bigint, together bigint",
        )
        .groupBy("track", "partner")
        .agg(F.sum("together").alias("n_together"))
        .filter(f"n_together >= {MIN_COOCCURRENCES}")
    )
    top_pairs = top_per_key(
        counts, ["track"], [desc("n_together"), "partner"], top_k, "pair_rank"
    )
    partners = tracks.selectExpr(
        "track AS partner", "uri AS other_uri", "n_playlists AS n_other"
    )
    return join_lookup(
        top_pairs.join(tracks, "track"), partners, ["partner"], "inner"
    ).selectExpr(
        "uri",
        "pair_rank",
        "other_uri",
        "n_together",
        "n_together / (n_playlists + n_other - n_together) AS jaccard",
    )


def _estimate_workloads(items: DataFrame, top_k: int, work_per_block: int) -> DataFrame:
    """Return the workload, ``team`` and ``n_parts`` of each URI that meets the minimum support.

    A team is a subset of a cohort assigned to one block. A cohort is no larger than its shortest
    long playlist, and is split into enough teams to keep each under half a block's workload.
    """
    half_block = f"{work_per_block / 2}D"
    cohort_salt = f"pmod(xxhash64(uri), ceil(own_work / {half_block} * cohort_bound))"
    # A playlist is a single row, so a task can hold a few of them regardless of their length.
    cohort_budget = f"greatest({half_block}, 8L * longest)"
    return (
        items.groupBy("uri")
        .agg(
            expr("count(*) AS n_playlists"),
            expr(f"sum(if(is_long, 0, length)) + {int(top_k)} AS own_work"),
            expr("sum(if(is_long, length, 0)) AS cohort_work"),
            expr("bit_xor(if(is_long, xxhash64(playlist_id), 0)) AS cohort"),
            expr("min(if(is_long, length, NULL)) AS cohort_bound"),
            expr("max(length) AS longest"),
        )
        .filter(f"n_playlists >= {MIN_COOCCURRENCES}")
        .selectExpr(
            "* EXCEPT (cohort, cohort_bound, longest)",
            f"if(cohort_work = 0, xxhash64(uri), xxhash64(cohort, {cohort_salt})) AS team",
            f"ceil(greatest(own_work / {half_block}, cohort_work / {cohort_budget})) AS n_parts",
        )
    )


def _partition_into_blocks(
    items: DataFrame, tracks: DataFrame, n_blocks: int, n_bytes: int
) -> DataFrame:
    """Return one row per playlist and block that is assigned any of its tracks.

    ``entries`` is the full playlist, ``counted`` is the subset assigned to the block, and ``split``
    is the subset of those also assigned to other blocks. All three are packed as binary, using
    ``n_bytes`` per track.
    """
    block = expr(
        f"pmod(xxhash64(team, pmod(xxhash64(playlist_id), n_parts)), {n_blocks})"
    )
    playlist_entries = listagg("counted").over(Window.partitionBy("playlist_id"))
    packed = f"unhex(lpad(hex(track), {2 * n_bytes}, '0')) AS track"
    return (
        join_lookup(
            items, tracks.selectExpr("uri", packed, "team", "n_parts"), ["uri"], "inner"
        )
        .select("playlist_id", "is_long", "track", "n_parts", block.alias("block"))
        .repartition("playlist_id")
        .groupBy("playlist_id", "is_long", "block")
        .agg(
            listagg("track").alias("counted"),
            expr("listagg(if(n_parts > 1, track, X'')) AS split"),
        )
        .select(
            "block", "is_long", "counted", "split", playlist_entries.alias("entries")
        )
    )


def _decode_block(block: pa.Table, n_bytes: int) -> pa.Table:
    """Decode the block's packed binary columns into lists of track indices."""
    columns = {"is_long": block["is_long"]}
    for name in ("entries", "counted", "split"):
        packed = block[name].to_pylist()
        digits = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, n_bytes)
        offsets = np.cumsum([0, *map(len, packed)]) // n_bytes
        columns[name] = pa.ListArray.from_arrays(
            offsets, digits @ 256 ** np.arange(n_bytes)[::-1]
        )
    return pa.table(columns)


def _count_cooccurrences(block: pa.Table, top_k: int) -> pa.Table:
    """Return the top-k pair counts for unsplit tracks, and all partial counts for split tracks.

    Tracks are reindexed from 0 within the block, and each pair is encoded as
    ``track * n_tracks + partner``.
    """
    entry_rows, entries = _flatten(block["entries"])
    global_ids, entries = np.unique(entries, return_inverse=True)
    n_tracks = len(global_ids)
    offsets = np.searchsorted(entry_rows, np.arange(len(block) + 1))
    is_split = np.isin(global_ids, _flatten(block["split"])[1])
    rows, tracks = _flatten(block["counted"])
    tracks = np.searchsorted(global_ids, tracks)
    is_direct = ~block["is_long"].to_numpy()[rows] | is_split[tracks]

    def get_entries(playlists: np.ndarray) -> np.ndarray:
        return entries[_concat_ranges(offsets[playlists], offsets[playlists + 1])]

    sources = np.repeat(tracks[is_direct], np.diff(offsets)[rows[is_direct]])
    pairs, counts = np.unique(
        sources * n_tracks + get_entries(rows[is_direct]), return_counts=True
    )
    chunks = [(pairs, counts)]
    for playlists, cohort in _group_tracks_by_row_set(
        rows[~is_direct], tracks[~is_direct]
    ):
        partners, cohort_counts = np.unique(get_entries(playlists), return_counts=True)
        pair_idx = _concat_ranges(
            *np.searchsorted(pairs, [cohort * n_tracks, (cohort + 1) * n_tracks])
        )
        match_idx = np.searchsorted(partners, pairs[pair_idx] % n_tracks).clip(
            max=len(partners) - 1
        )
        counts[pair_idx] += cohort_counts[match_idx] * (
            partners[match_idx] == pairs[pair_idx] % n_tracks
        )

        top_idx = np.argsort(-cohort_counts, kind="stable")[: top_k + 1]
        candidates = (cohort[:, None] * n_tracks + partners[top_idx]).ravel()
        is_new = ~np.isin(candidates, pairs[pair_idx], assume_unique=True)
        chunks.append(
            (candidates[is_new], np.tile(cohort_counts[top_idx], len(cohort))[is_new])
        )

    pairs, counts = map(np.concatenate, zip(*chunks))
    track, partner = np.divmod(pairs, n_tracks)
    idx = np.flatnonzero(
        (track != partner) & ((counts >= MIN_COOCCURRENCES) | is_split[track])
    )
    idx = idx[np.lexsort((partner[idx], -counts[idx], track[idx]))]
    rank = np.arange(len(idx)) - np.searchsorted(track[idx], track[idx])
    idx = idx[(rank < top_k) | is_split[track[idx]]]
    return pa.table(
        {
            "track": global_ids[track[idx]],
            "partner": global_ids[partner[idx]],
            "together": counts[idx],
        }
    )


def _group_tracks_by_row_set(
    rows: np.ndarray, tracks: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group tracks that appear in exactly the same rows, returning ``(rows, tracks)`` pairs."""
    rows_by_track = defaultdict(list)
    tracks_by_rows = defaultdict(list)
    for row, track in zip(rows.tolist(), tracks.tolist()):
        rows_by_track[track].append(row)
    for track, track_rows in rows_by_track.items():
        tracks_by_rows[tuple(track_rows)].append(track)
    return [
        (np.array(row_set), np.array(cohort))
        for row_set, cohort in tracks_by_rows.items()
    ]


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and element values."""
    column = lists.combine_chunks()
    return column.value_parent_indices().to_numpy(), column.flatten().to_numpy()
