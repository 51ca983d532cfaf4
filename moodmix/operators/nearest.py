"""Exact k-nearest-neighbour search for the tracks closest to each request's audio targets.

Many requests share the same targets, so each distinct target is ranked once and the results are
joined back to the requests. ``profiles`` has one row per request, with its market and targets.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    nth_value,
    struct,
)

from moodmix import rules
from moodmix.functions.audio import (
    FEATURE_SCALES,
    FEATURES,
    TARGETS,
    distance_sort_key,
    distance_to_targets,
    has_features,
)
from moodmix.functions.lists import is_valid_uri, market_or_default, distinct_non_null
from moodmix.operators.catalog import deduplicate_tracks_by_uri
from moodmix.operators.joins import join_lookup
from moodmix.operators.ranking import top_per_key
from moodmix.operators.search import POOL
from moodmix.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRACKS_PER_SHARD = 200_000
BAND_WIDTH_BPM = 2.0

# Distances are compared to twelve decimal places, so bounds need a slightly larger tolerance.
_DISTANCE_TOLERANCE = 1e-11
_BAND_KEY = [
    "market",
    "target_valence",
    "target_energy",
    "target_acousticness",
    "tempo_band",
]


def rank_by_audio_features(
    profiles: DataFrame,
    candidates: DataFrame,
    tracks: DataFrame,
    top_k: int = rules.PLAYLIST_SIZE,
) -> DataFrame:
    """Return the ``top_k`` URIs in each request's genre pool that are nearest to its targets."""
    requests = materialize(
        _select_targets(profiles, col("seed_genres").alias("genres"))
    )
    track_features = deduplicate_tracks_by_uri(tracks, FEATURES).where(has_features())
    pools = join_lookup(
        candidates.select(*POOL, "uri"), track_features, ["uri"], "inner"
    )
    return _rank_candidates(requests, pools, POOL, "uri", top_k)


def find_nearest_in_market(
    profiles: DataFrame,
    tracks: DataFrame,
    top_k: int = rules.PLAYLIST_SIZE,
    tracks_per_shard: int = TRACKS_PER_SHARD,
) -> DataFrame:
    """Return the ``top_k`` playable tracks in each request's market nearest to its targets.

    Only the target tempo varies continuously, so targets fall into a few narrow *bands* regardless
    of the number of requests. If ``top_k`` tracks are within some distance of every target in a
    band, any track beyond that distance from all of them can be pruned. Each catalog shard prunes
    its own tracks, the combined output is pruned again, and exact distances are computed only for
    the remaining candidates.
    """
    band = floor(col("target_tempo") / BAND_WIDTH_BPM).alias("tempo_band")
    requests = materialize(_select_targets(profiles, band))
    n_shards = max(1, math.ceil(tracks.count() / tracks_per_shard))
    bands = (
        requests.groupBy(*_BAND_KEY)
        .agg(
            F.min("target_tempo").alias("slowest"),
            F.max("target_tempo").alias("fastest"),
        )
        .withColumn("shard", expr(f"explode(sequence(0, {n_shards - 1}))"))
    )
    playable = tracks.where(is_valid_uri() & has_features()).select(
        explode(distinct_non_null("markets")).alias("market"),
        expr(f"pmod(hash(track_id), {n_shards}) AS shard"),
        "track_id",
        *FEATURES,
    )
    double_fields = ", ".join(
        f"{name} double" for name in (*FEATURES, "at_least", "at_most")
    )
    candidates = (
        bands.groupBy("market", "shard")
        .cogroup(playable.groupBy("market", "shard"))
        .applyInPandas(
            lambda bands, shard: _shortlist(bands, shard, top_k),
            f"{bands.select(*_BAND_KEY).schema.toDDL()}, track_id bigint, {double_fields}",
        )
    )
    by_upper_bound = Window.partitionBy(*_BAND_KEY).orderBy("at_most")
    band_window = by_upper_bound.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_threshold = candidates.withColumn(
        "reach", nth_value("at_most", top_k).over(band_window)
    )
    shortlists = with_threshold.where(
        f"reach IS NULL OR at_least <= reach + {_DISTANCE_TOLERANCE} * (1 + reach)"
    )
    return _rank_candidates(requests, shortlists, _BAND_KEY, "track_id", top_k)


def _select_targets(profiles: DataFrame, group_col: Column) -> DataFrame:
    return profiles.select(
        "request_id", market_or_default().alias("market"), *TARGETS, group_col
    )


def _rank_candidates(
    requests: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    id_col: str,
    top_k: int,
) -> DataFrame:
    """Rank the few ``candidates`` per distinct target and join the top k back to the requests."""
    target_cols = requests.drop("request_id").columns
    distances = join_lookup(
        requests.select(*target_cols).distinct(), candidates, on, "inner"
    ).select(*target_cols, id_col, distance_to_targets().alias("distance"))
    rankings = (
        top_per_key(
            distances, target_cols, [distance_sort_key(), id_col], top_k, "position"
        )
        .groupBy(*target_cols)
        .agg(collect_list(struct("position", id_col, "distance")).alias("nearest"))
    )
    return join_lookup(requests, rankings, target_cols, "inner").select(
        "request_id", inline("nearest")
    )


def _shortlist(bands: pd.DataFrame, shard: pd.DataFrame, top_k: int) -> pd.DataFrame:
    """Return the shard's possible top-k tracks per band, with lower and upper distance bounds.

    The bands are repeatedly bisected, and each half checks only the candidates its parent retained.
    """
    # Among tracks with identical features, only the lowest IDs can reach the top k.
    shard = (
        shard.sort_values("track_id").groupby(list(FEATURES), sort=False).head(top_k)
    )
    scales = np.array(list(FEATURE_SCALES.values()))
    points = shard[list(FEATURES)].to_numpy(float) / scales
    lows, highs = (
        bands.rename(columns={tempo_col: "target_tempo"})[list(TARGETS)].to_numpy(float)
        / scales
        for tempo_col in ("slowest", "fastest")
    )

    results = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))]
    stack = (
        [(np.arange(len(bands)), np.arange(len(shard)))]
        if len(bands) and len(shard)
        else []
    )
    while stack:
        band_idx, track_idx = stack.pop()
        low = lows[band_idx].min(axis=0)
        high = highs[band_idx].max(axis=0)
        below = low - points[track_idx]
        above = points[track_idx] - high
        min_dist = (np.maximum(below, above).clip(min=0) ** 2).sum(axis=1)
        max_dist = (np.minimum(below, above) ** 2).sum(axis=1)
        threshold = (
            np.partition(max_dist, top_k - 1)[top_k - 1]
            if len(track_idx) >= top_k
            else np.inf
        )
        mask = min_dist <= threshold + _DISTANCE_TOLERANCE * (1 + threshold)
        if len(band_idx) == 1:
            results.append(
                (
                    band_idx.repeat(mask.sum()),
                    track_idx[mask],
                    min_dist[mask],
                    max_dist[mask],
                )
            )
        else:
            sorted_idx = band_idx[np.argsort(lows[band_idx, np.argmax(high - low)])]
            stack += [(half, track_idx[mask]) for half in np.array_split(sorted_idx, 2)]

    band_rows, track_rows, min_dist, max_dist = map(np.concatenate, zip(*results))
    sides = [
        bands[_BAND_KEY].take(band_rows),
        shard[["track_id", *FEATURES]].take(track_rows),
    ]
    pairs = pd.concat([side.reset_index(drop=True) for side in sides], axis=1)
    return pairs.assign(at_least=min_dist, at_most=max_dist)
