"""Tests comparing nearest-neighbour and co-occurrence searches with brute-force results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmix.functions.audio import FEATURES
from moodmix.operators import cooccurrence, similar
from moodmix.operators.nearest import find_nearest_in_market
from moodmix.plans.catalog import approx_similar_tracks
from moodmix.plans.saved_sql import TRACKS_SAVED_TOGETHER
from moodmix.plans.search_sql import NEAREST_TRACKS_IN_MARKET
from moodmix.plans.weather import load_request_conditions
from moodmix.sources.inputs import SAVED_PLAYLISTS, TRACKS
from tests.support import assert_same_rows, frame, run_sql, collect_sorted_tuples


def validate_and_compute_recall(result_df, tracks_df, k=10):
    """Validate the result's shape and distances, and return recall@k against exact neighbours."""
    feature_rows = np.array(
        collect_sorted_tuples(
            tracks_df.dropna(subset=list(FEATURES)), "track_id", *FEATURES
        )
    )
    ids = feature_rows[:, 0]
    points = feature_rows[:, 1:] / [1, 1, 1, 200]
    exact_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.fill_diagonal(exact_distances, np.inf)
    k = min(k, len(ids) - 1)

    track_ids, ranks, neighbour_ids, distances = np.array(
        collect_sorted_tuples(result_df)
    ).T.reshape(4, len(ids), k)
    assert (track_ids == ids[:, None]).all() and (ranks == np.arange(1, k + 1)).all()
    assert all(len(set(neighbours)) == k for neighbours in neighbour_ids)
    assert np.allclose(
        distances,
        np.take_along_axis(
            exact_distances, np.searchsorted(ids, neighbour_ids), axis=1
        ),
    )
    assert (np.diff(distances) >= 0).all()
    return (distances <= np.sort(exact_distances)[:, [k - 1]] + 1e-12).mean()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_similar_tracks_has_high_recall(request, spark, data):
    input_dir = request.getfixturevalue(data)
    result_df = approx_similar_tracks(spark, input_dir)
    assert validate_and_compute_recall(result_df, TRACKS.read(spark, input_dir)) >= 0.95


def test_similar_tracks_are_found_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(similar, "_STRETCH_LENGTH", 128)
    points = np.random.default_rng(1).random((3000, 4)) * [1, 1, 1, 200]
    tracks_df = frame(spark, TRACKS, [dict(zip(FEATURES, point)) for point in points])
    assert (
        validate_and_compute_recall(
            similar.find_similar_tracks(tracks_df, 10), tracks_df
        )
        >= 0.95
    )


def test_catalog_smaller_than_k_returns_all_other_tracks(spark):
    tracks_df = frame(
        spark, TRACKS, [dict.fromkeys(FEATURES, value) for value in (0.1, 0.1, 1e6)]
    )
    assert (
        validate_and_compute_recall(
            similar.find_similar_tracks(tracks_df, 10), tracks_df
        )
        == 1
    )
    assert (
        collect_sorted_tuples(similar.find_similar_tracks(tracks_df.limit(1), 10)) == []
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_nearest_tracks_are_independent_of_sharding(request, spark, data):
    input_dir = request.getfixturevalue(data)
    profiles_df = load_request_conditions(spark, input_dir)
    tracks_df = TRACKS.read(spark, input_dir)
    nearest_df = find_nearest_in_market(profiles_df, tracks_df, tracks_per_shard=150)
    assert_same_rows(nearest_df, run_sql(NEAREST_TRACKS_IN_MARKET, input_dir))


@pytest.mark.parametrize("long_playlist", [15, 1000])
def test_cooccurrences_are_exact_when_popular_tracks_are_split(
    spark, awkward_dir, long_playlist
):
    playlists_df = SAVED_PLAYLISTS.read_distinct(spark, awkward_dir)
    pairs_df = cooccurrence.find_cooccurring_tracks(
        playlists_df, 10, 1500, long_playlist
    )
    assert_same_rows(pairs_df, run_sql(TRACKS_SAVED_TOGETHER, awkward_dir))


def test_large_overlapping_playlists_are_counted_without_pair_explosion(spark):
    catalog = [f"{number:06}" for number in range(60_000)]
    playlists_df = frame(
        spark, SAVED_PLAYLISTS, [{"uris": catalog}] * 3 + [{"uris": catalog[-2:]}]
    )
    top_matches = [
        catalog[1],
        *[catalog[0]] * (len(catalog) - 3),
        catalog[-1],
        catalog[-2],
    ]
    expected = list(zip(catalog, top_matches, [3] * (len(catalog) - 2) + [4, 4]))
    pairs_df = cooccurrence.find_cooccurring_tracks(playlists_df, 1)
    assert collect_sorted_tuples(pairs_df, "uri", "other_uri", "n_together") == expected


def test_full_catalog_playlist_is_counted_without_pair_explosion(spark):
    catalog = [f"{number:06}" for number in range(60_000)]
    random.Random(4).shuffle(catalog)
    pairs = [catalog[start : start + 2] for start in range(0, len(catalog), 2)]
    playlists_df = frame(
        spark, SAVED_PLAYLISTS, [{"uris": uris} for uris in [catalog, *pairs]]
    )
    expected = [
        (uri, 1, other_uri, 2, 1.0)
        for pair in pairs
        for uri, other_uri in (pair, pair[::-1])
    ]
    assert collect_sorted_tuples(
        cooccurrence.find_cooccurring_tracks(playlists_df, 10)
    ) == sorted(expected)


@pytest.mark.parametrize("n_tracks", [256, 257, 65_537])
def test_track_indexes_are_preserved_at_byte_width_boundaries(spark, n_tracks):
    catalog = [f"{number:06}" for number in range(n_tracks)]
    playlists_df = frame(
        spark, SAVED_PLAYLISTS, [{"uris": catalog}] * 2 + [{"uris": catalog[-2:]}]
    )
    top_matches = [catalog[1], *[catalog[0]] * (n_tracks - 3), catalog[-1], catalog[-2]]
    pairs_df = cooccurrence.find_cooccurring_tracks(playlists_df, 1)
    assert collect_sorted_tuples(pairs_df, "uri", "other_uri") == list(
        zip(catalog, top_matches)
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1), st.integers(1, 12)
)
def test_block_cooccurrence_counts_match_brute_force(playlists, long_playlist):
    is_long = [len(tracks) >= long_playlist for tracks in playlists]
    track_lists = pa.array([list(tracks) for tracks in playlists])
    empty_lists = pa.array([[]] * len(playlists), track_lists.type)
    block = pa.table(
        {
            "entries": track_lists,
            "counted": track_lists,
            "split": empty_lists,
            "is_long": is_long,
        }
    )
    expected = []
    for track in set().union(*playlists):
        counts = Counter(
            other
            for playlist in playlists
            if track in playlist
            for other in playlist - {track}
        )
        top_matches = sorted(
            (-count, other) for other, count in counts.items() if count >= 2
        )[:3]
        expected += [(track, other, -count) for count, other in top_matches]
    assert collect_sorted_tuples(cooccurrence._count_cooccurrences(block, 3)) == sorted(
        expected
    )
