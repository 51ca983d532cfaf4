"""Tests for blockwise random walk scores and per-step shuffle size. All playlists are synthetic."""

import random

import numpy as np
import pytest

from moodmix.operators.affinity import condition_affinity
from moodmix.sources.inputs import SAVED_PLAYLISTS
from tests.support import measure_shuffle_bytes, frame


def playlist(condition, tracks):
    description = (
        f"Weather: {condition} | 1.0°C | Wind 8.0 km/h | Mood: {condition} Night"
    )
    return {"description": condition and description, "uris": list(map(str, tracks))}


def test_blockwise_scores_match_dense_matrix_scores(spark):
    rng, steps = random.Random(1), 12
    conditions = np.array(rng.choices(["Rain", "Snow", None], k=40))
    track_lists = [rng.sample(range(60), rng.randint(1, 6)) for _ in conditions]
    adjacency = np.array(
        [[track in tracks for track in range(60)] for tracks in track_lists], float
    )
    expected = {}
    for condition in ("Rain", "Snow"):
        weights = restart_weights = (conditions == condition) / (
            conditions == condition
        ).sum()
        for _ in range(steps):
            scores = weights / adjacency.sum(1) @ adjacency
            weights = (
                0.85 * adjacency @ (scores / adjacency.sum(0).clip(1))
                + 0.15 * restart_weights
            )
        expected |= {
            (condition, str(track)): score
            for track, score in enumerate(scores)
            if score
        }

    playlists_df = frame(
        spark, SAVED_PLAYLISTS, list(map(playlist, conditions, track_lists))
    )
    rows = condition_affinity(playlists_df, steps, block_links=5).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row.score for row in rows} == pytest.approx(expected, rel=1e-9)


def test_walk_step_does_not_shuffle_one_row_per_edge(spark):
    rng = random.Random(2)
    n_playlists = 5000
    playlist_length = 20
    rows = [
        playlist("Rain", rng.sample(range(200), playlist_length))
        for _ in range(n_playlists)
    ]
    playlists_df = frame(spark, SAVED_PLAYLISTS, rows)

    def measure_walk_shuffle(steps):
        options = {"steps": steps, "max_broadcast_tracks": 0}
        return measure_shuffle_bytes(
            spark, lambda: condition_affinity(playlists_df, **options).collect()
        )

    assert (
        measure_walk_shuffle(4) - measure_walk_shuffle(1)
    ) / 3 < 4 * n_playlists * playlist_length
