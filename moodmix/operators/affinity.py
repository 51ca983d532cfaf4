"""Score each track's affinity to each weather condition using a random walk with restart.

The six walks are computed together. Joining scores to the playlist-track edges would shuffle two
rows per edge per step. Instead, playlists are hash-partitioned into *blocks* of bounded size, whose
edges are packed once, and tracks are partitioned into the same number of *shards*. In each step, a
block sends each shard one row of partial sums for that shard's tracks and receives one row of
totals. A track is therefore shuffled once per block, however many playlists contain it.
"""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    substring_index,
    xxhash64,
)

from moodmix.functions.expressions import map_lookup
from moodmix.functions.labels import extract_mood
from moodmix.functions.lists import distinct_valid_uris
from moodmix.operators.joins import join_lookup
from moodmix.rules import CONDITIONS
from moodmix.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A track's URI and numeric id take about 100 bytes, so this caps the broadcast at about 100 MB.
MAX_BROADCAST_TRACKS = 1_000_000

# Each edge in a block uses about 80 bytes of memory. Larger blocks reduce shuffle volume.
EDGES_PER_BLOCK = 8_000_000
MIN_BLOCKS = 8

_STEPS_PER_CHECKPOINT = 10
_WALK_INDEX_BY_CONDITION = {name: idx for idx, name in enumerate(CONDITIONS)}
_PACKED_COLUMNS = ("lengths", "walks", "slots", "tracks", "n_playlists")
_BLOCK_SCHEMA = "block int, " + ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
_PARTIAL_SUMS_SCHEMA = "block int, shard int, tracks binary, scores binary"
_TOTALS_SCHEMA = "block int, shard int, scores binary"
_SCORES_SCHEMA = "track bigint, " + ", ".join(
    f"{name} double" for name in _WALK_INDEX_BY_CONDITION
)


def condition_affinity(
    playlists: DataFrame,
    steps: int = 10,
    damping: float = 0.85,
    max_broadcast_tracks: int = MAX_BROADCAST_TRACKS,
    block_links: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute the ``score`` of each URI for each condition; a condition's scores sum to 1.

    Playlists created for a condition start with uniform weights. In each step, playlists distribute
    their weight across their URIs, URIs distribute their score across all their playlists, and the
    walk restarts with probability ``1 - damping``.
    """
    condition = substring_index(extract_mood("description"), " ", 1)
    walk = (
        map_lookup("condition", _WALK_INDEX_BY_CONDITION, -1)
        .cast("tinyint")
        .alias("walk")
    )
    labeled = playlists.withColumn("condition", condition)
    playlist_uris = materialize(
        labeled.select("playlist_id", walk, distinct_valid_uris().alias("uris"))
    )
    playlist_uris = playlist_uris.filter("size(uris) > 0")
    seed_counts = dict(playlist_uris.groupBy("walk").count().collect())
    restart_weights = [
        1 / seed_counts.get(idx, 1) for idx in _WALK_INDEX_BY_CONDITION.values()
    ]

    items = playlist_uris.selectExpr("playlist_id", "walk", "explode(uris) AS uri")
    uri_counts = items.groupBy("uri").agg(count("*").alias("n_playlists"))
    tracks = materialize(uri_counts.withColumn("track", monotonically_increasing_id()))
    n_tracks, n_links = tracks.select(count("*"), F.sum("n_playlists")).first()
    tracks = broadcast(tracks) if n_tracks <= max_broadcast_tracks else tracks
    n_blocks = max(math.ceil((n_links or 0) / block_links), MIN_BLOCKS)
    block = pmod(xxhash64("playlist_id"), lit(n_blocks)).cast("int").alias("block")
    links = join_lookup(items, tracks, ["uri"], "inner").drop("uri").select("*", block)
    blocks = materialize(
        links.groupBy("block").applyInArrow(_pack_block, _BLOCK_SCHEMA)
    )

    propagate = partial(
        _propagate_scores, starts=restart_weights, damping=damping, n_shards=n_blocks
    )
    sums = blocks.groupBy("block").applyInArrow(
        lambda packed: propagate(packed, None), _PARTIAL_SUMS_SCHEMA
    )
    for step in range(1, steps):
        if step % _STEPS_PER_CHECKPOINT == 0:
            sums = materialize(sums)
        totals = sums.groupBy("shard").applyInArrow(
            _aggregate_totals_for_blocks, _TOTALS_SCHEMA
        )
        cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
        sums = cogrouped.applyInArrow(
            lambda packed, block_totals: propagate(packed, block_totals),
            _PARTIAL_SUMS_SCHEMA,
        )
    return (
        materialize(
            sums.groupBy("shard").applyInArrow(_aggregate_track_scores, _SCORES_SCHEMA)
        )
        .join(tracks.select("track", "uri"), "track")
        .unpivot("uri", list(CONDITIONS), "condition", "score")
        .filter("score > 0")
        .select("condition", "uri", "score")
    )


def _pack_block(links: pa.Table) -> pa.Table:
    """Pack a block's edges into one row; ``slots`` indexes into ``tracks``, grouped by playlist."""
    links = links.sort_by("playlist_id")
    playlist_ids = links["playlist_id"].to_numpy()
    _, offsets, lengths = np.unique(playlist_ids, return_index=True, return_counts=True)
    track_ids = links["track"].to_numpy()
    tracks, first_idx, slots = np.unique(
        track_ids, return_index=True, return_inverse=True
    )
    walks = links["walk"].to_numpy()[offsets]
    n_playlists = links["n_playlists"].to_numpy()[first_idx]
    arrays = zip(_PACKED_COLUMNS, (lengths, walks, slots, tracks, n_playlists))
    packed = {
        name: [_encode_byte_split(values.astype(np.int64))] for name, values in arrays
    }
    return pa.table({"block": links["block"][:1], **packed})


def _propagate_scores(
    block: pa.Table,
    totals: pa.Table | None,
    starts: list[float],
    damping: float,
    n_shards: int,
) -> pa.Table:
    """Compute a block's partial track scores per shard from the previous step's ``totals``."""
    lengths, walks, slots, tracks, n_playlists = (
        _decode_byte_split(block[name][0]) for name in _PACKED_COLUMNS
    )
    shards, sizes = np.unique(tracks % n_shards, return_counts=True)
    shard_order = np.argsort(tracks % n_shards, kind="stable")
    scores = np.empty((len(starts), len(tracks)))
    if totals is not None:
        scores[:, shard_order] = _decode_scores(totals.sort_by("shard"))
    for walk, restart_weight in enumerate(starts):
        weights = restart_weight * (walks == walk)
        if totals is not None:
            contributions = (scores[walk] / n_playlists)[slots]
            playlist_scores = np.add.reduceat(contributions, lengths.cumsum() - lengths)
            weights = damping * playlist_scores + (1 - damping) * weights
        scores[walk] = np.bincount(slots, np.repeat(weights / lengths, lengths))
    shard_indices = np.split(shard_order, sizes.cumsum()[:-1])
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_indices)),
            "shard": shards.astype(np.int32),
            "tracks": [
                _encode_byte_split(tracks[indices]) for indices in shard_indices
            ],
            "scores": [
                _encode_byte_split(scores[:, indices]) for indices in shard_indices
            ],
        }
    )


def _aggregate_totals_for_blocks(sums: pa.Table) -> pa.Table:
    """Aggregate a shard's partial sums and return, per block, the totals for its tracks."""
    tracks, totals = _sum_shard_scores(sums)
    block_totals = [
        _encode_byte_split(totals[:, tracks.searchsorted(_decode_byte_split(packed))])
        for packed in sums["tracks"]
    ]
    return pa.table(
        {"block": sums["block"], "shard": sums["shard"], "scores": block_totals}
    )


def _aggregate_track_scores(sums: pa.Table) -> pa.Table:
    tracks, totals = _sum_shard_scores(sums)
    return pa.table({"track": tracks, **dict(zip(_WALK_INDEX_BY_CONDITION, totals))})


def _sum_shard_scores(sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted tracks and their scores per walk, summed across all blocks."""
    track_ids = np.concatenate(
        [_decode_byte_split(packed) for packed in sums["tracks"]]
    )
    tracks, slots = np.unique(track_ids, return_inverse=True)
    return tracks, np.stack(
        [np.bincount(slots, scores) for scores in _decode_scores(sums)]
    )


def _decode_scores(table: pa.Table) -> np.ndarray:
    chunks = (_decode_byte_split(packed, np.float64) for packed in table["scores"])
    return np.hstack(
        [chunk.reshape(len(_WALK_INDEX_BY_CONDITION), -1) for chunk in chunks]
    )


def _encode_byte_split(values: np.ndarray) -> bytes:
    """Group bytes by position (byte stream split) so that the high-order bytes compress well."""
    return values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_byte_split(packed: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    return (
        np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T.ravel().view(dtype)
    )
