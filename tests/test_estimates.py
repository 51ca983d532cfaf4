"""Tests for sketch accuracy against exact values and model quality on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import numpy as np
import pytest

from moodmix import rules
from moodmix.functions.audio import FEATURES
from moodmix.learning.clusters import learn_clusters
from moodmix.learning.correction import correct_forecast_bias
from moodmix.learning.genres import predict_genres
from moodmix.learning.taste import recommend_by_taste
from moodmix.plans import models, usage, weather
from moodmix.plans.loading_sql import CONDITION, FORECAST_HOURS
from moodmix.plans.usage_sql import EXACT_LISTENERS_PER_MOOD
from moodmix.plans.weather_sql import LATEST_READINGS
from moodmix.sources.inputs import READINGS, SAVED_PLAYLISTS, TRACKS
from moodmix.sources.store import Store
from tests.support import assert_same_rows, frame, run_sql, collect_sorted_tuples

TRACKS_WITH_FEATURES_SQL = (
    "FROM tracks WHERE valence + energy + acousticness + tempo IS NOT NULL"
)


def test_listener_estimates_are_within_five_percent(spark, sample_dir):
    estimated = collect_sorted_tuples(
        usage.approx_listeners_per_mood(spark, sample_dir)
    )
    exact = collect_sorted_tuples(run_sql(EXACT_LISTENERS_PER_MOOD, sample_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, estimate), (*_, n_users) in zip(estimated, exact):
        assert abs(estimate - n_users) <= max(2, 0.05 * n_users)


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    sorted_values_sql = """
        SELECT location_id, measure, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT DISTINCT * FROM weather_readings)
              ON temperature, wind_speed INTO NAME measure VALUE value)
        GROUP BY ALL"""
    exact = collect_sorted_tuples(run_sql(sorted_values_sql, sample_dir))
    estimated = collect_sorted_tuples(
        weather.approx_weather_quantiles(spark, sample_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, measure, n_values, n_beyond_threshold, *quantiles), (*_, values) in zip(
        estimated, exact
    ):
        beyond_threshold = [
            value < 5 if measure == "temperature" else value > 20 for value in values
        ]
        assert (n_values, n_beyond_threshold) == (len(values), sum(beyond_threshold))
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * n_values + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_values
                <= max_rank + tolerance
            )


def test_tracks_are_assigned_to_nearest_of_six_compact_clusters(
    spark, sample_dir, output_dir
):
    assignments = collect_sorted_tuples(
        models.cluster_tracks(spark, sample_dir, output_dir)
    )
    tracks = np.array(
        collect_sorted_tuples(
            run_sql(TRACKS_WITH_FEATURES_SQL, sample_dir), "track_id", *FEATURES
        )
    )
    centroids = np.array(
        collect_sorted_tuples(Store(spark, output_dir).read(models.CLUSTER_CENTRES))
    )
    points, centroids = (rows[:, 1:] / [1, 1, 1, 200] for rows in (tracks, centroids))
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    track_ids, clusters, distances = np.array(assignments).T
    assert (track_ids == tracks[:, 0]).all() and set(clusters) == set(range(6))
    assert (clusters == squared_distances.argmin(axis=1)).all() and np.allclose(
        distances, squared_distances.min(axis=1)
    )
    assert distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()

    repartitioned_df = TRACKS.read(spark, sample_dir).repartition(5)
    assert (
        collect_sorted_tuples(
            learn_clusters(repartitioned_df, 6, rules.DEFAULT_SEED).predictions
        )
        == assignments
    )


def test_genre_classifier_beats_majority_class_baseline(spark, sample_dir, output_dir):
    predictions = collect_sorted_tuples(
        models.learn_track_genres(spark, sample_dir, output_dir)
    )
    tracks = collect_sorted_tuples(
        run_sql(TRACKS_WITH_FEATURES_SQL, sample_dir), "track_id", "genres"
    )
    labels_by_track = {
        track: set(genres or ()) & set(rules.SEARCHED_GENRES)
        for track, genres in tracks
    }
    assert [row[:2] for row in predictions] == [
        (track, bool(labels)) for track, labels in labels_by_track.items()
    ]
    assert {row[2] for row in predictions} <= set(rules.SEARCHED_GENRES)

    label_sets = [labels for labels in labels_by_track.values() if labels]
    baseline = max(
        np.mean([genre in labels for labels in label_sets])
        for genre in rules.SEARCHED_GENRES
    )
    is_correct = [
        genre in labels_by_track[track]
        for track, is_labelled, genre in predictions
        if is_labelled
    ]
    report = Store(spark, output_dir).read(models.GENRE_REPORT).first()
    assert min(np.mean(is_correct), report.accuracy) >= baseline + 0.2
    assert report.n_held_out == pytest.approx(0.2 * len(label_sets), rel=0.2)


def test_models_handle_tracks_with_identical_features(spark):
    tracks_df = frame(
        spark, TRACKS, [{**dict.fromkeys(FEATURES, 0.5), "genres": ["rock"]}] * 3
    )
    assert set(
        collect_sorted_tuples(
            predict_genres(tracks_df, 1).predictions, "predicted_genre"
        )
    ) == {("rock",)}
    clustered_df = learn_clusters(tracks_df, 6, 1).predictions
    assert set(collect_sorted_tuples(clustered_df, "cluster_no", "distance")) == {
        (0, 0)
    }


def test_feature_predictions_beat_mean_baseline_and_depend_only_on_tags(
    spark, sample_dir, output_dir
):
    predictions = (
        models.learn_audio_features(spark, sample_dir, output_dir).toArrow().to_pandas()
    )
    tracks = collect_sorted_tuples(
        run_sql("FROM tracks", sample_dir), "track_id", "genres"
    )
    tags_by_track = {
        track: frozenset(genres or ()) - {None} for track, genres in tracks
    }
    assert (
        len(predictions) == 2 * len(tracks)
        and predictions.predicted.between(0, 1).all()
    )
    for _, rows in predictions.groupby("feature"):
        assert (
            rows.groupby(rows.track_id.map(tags_by_track), sort=False)
            .predicted.nunique()
            .max()
            == 1
        )
        assert (
            (rows.predicted - rows.measured) ** 2
        ).mean() ** 0.5 <= 0.85 * rows.measured.std()
    report = Store(spark, output_dir).read(models.FEATURE_REPORT).collect()
    assert len(report) == 2 and all(
        row.rmse <= 0.85 * row.measured_stddev for row in report
    )


def test_condition_classifier_beats_majority_class_baseline(
    spark, sample_dir, output_dir
):
    predictions = models.learn_missing_conditions(
        spark, sample_dir, output_dir
    ).toArrow()
    expected_sql = f"""
        SELECT location_id, local_ts,
               CASE WHEN weather_code IS NULL THEN 'unlabelled'
                    WHEN local_ts < '2024-10-31' THEN 'train' ELSE 'test' END AS role,
               CASE WHEN weather_code IS NOT NULL THEN {CONDITION} END AS condition
        FROM ({LATEST_READINGS})"""
    assert_same_rows(
        predictions.drop_columns("predicted_condition"),
        run_sql(expected_sql, sample_dir),
    )
    assert set(predictions["predicted_condition"].to_pylist()) <= set(rules.CONDITIONS)
    test_set = predictions.to_pandas().query("role == 'test'")
    accuracy = (test_set.predicted_condition == test_set.condition).mean()
    assert accuracy >= test_set.condition.value_counts(normalize=True).max() + 0.25
    report = Store(spark, output_dir).read(models.CONDITION_REPORT).first()
    assert tuple(report) == (len(test_set), pytest.approx(accuracy))


def test_forecast_correction_reduces_mean_absolute_error(spark, sample_dir, output_dir):
    corrected = models.learn_forecast_correction(
        spark, sample_dir, output_dir
    ).toArrow()
    expected_sql = f"""
        SELECT payload_id, position, f.location_id, forecast_ts, f.temperature AS forecast_temp,
               r.temperature AS observed_temp
        FROM ({FORECAST_HOURS}) f LEFT JOIN ({LATEST_READINGS}) r
          ON r.location_id = f.location_id AND r.local_ts = forecast_ts
        WHERE kind = 'hourly' AND f.fetched_ts >= '2024-10-29'
          AND forecast_ts IS NOT NULL AND f.temperature IS NOT NULL"""
    assert_same_rows(
        corrected.drop_columns("corrected_temp"), run_sql(expected_sql, sample_dir)
    )
    assert corrected["corrected_temp"].null_count == 0
    rows = corrected.to_pandas()
    errors = rows[["forecast_temp", "corrected_temp"]].sub(rows.observed_temp, axis=0)
    mae_before, mae_after = errors.abs().mean()
    report = Store(spark, output_dir).read(models.CORRECTION_REPORT).first()
    assert mae_after <= 0.8 * mae_before
    assert (report.mae_before, report.mae_after) == pytest.approx(
        (mae_before, mae_after)
    )


def test_training_excludes_readings_fetched_at_or_after_cutoff(spark):
    before_cutoff, cutoff, after_cutoff = (datetime(2024, 1, day) for day in (1, 2, 3))
    forecasts_df = spark.createDataFrame(
        [
            (1, 1, 7, before_cutoff, before_cutoff, 20.0),
            (2, 1, 7, after_cutoff, after_cutoff, 21.0),
        ],
        "payload_id bigint, position int, location_id bigint, forecast_ts timestamp_ntz, "
        "fetched_ts timestamp_ntz, temperature double",
    )
    reading = {
        "location_id": 7,
        "local_ts": before_cutoff,
        "fetched_ts": cutoff,
        "temperature": 0.0,
    }
    result = correct_forecast_bias(
        forecasts_df, frame(spark, READINGS, [reading]), cutoff
    )
    assert collect_sorted_tuples(
        result.predictions, "payload_id", "corrected_temp"
    ) == [(2, 21.0)]


def test_recommendations_exclude_seen_tracks_and_beat_popularity_baseline(
    spark, sample_dir, output_dir
):
    recommendations = (
        models.recommend_tracks(spark, sample_dir, output_dir).toArrow().to_pandas()
    )
    interactions = """
        SELECT DISTINCT user_id, uri, created_ts < '2024-10-14' AS early
        FROM (SELECT *, unnest(uris) AS uri FROM saved_playlists) WHERE uri <> ''"""
    interactions = run_sql(interactions, sample_dir).to_pandas()
    train_uris = interactions[interactions.early].groupby("user_id").uri.agg(set)
    test_uris = interactions[~interactions.early].groupby("user_id").uri.agg(set)
    popular_uris = list(interactions[interactions.early].uri.value_counts().index)
    assert set(recommendations.user_id) == set(train_uris.index) and set(
        recommendations.uri
    ) <= set(popular_uris)

    hits = popular_hits = random_hits = 0
    for user, rows in recommendations.sort_values("position").groupby("user_id"):
        candidates = [uri for uri in popular_uris if uri not in train_uris[user]]
        relevant_uris = test_uris.get(user, set())
        assert (
            list(rows.position) == list(range(1, 21))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.uri.is_unique and train_uris[user].isdisjoint(rows.uri)
        hits += len(relevant_uris.intersection(rows.uri))
        popular_hits += len(relevant_uris.intersection(candidates[:20]))
        random_hits += (
            20 * len(relevant_uris.intersection(candidates)) / len(candidates)
        )
    assert hits >= 3 * random_hits and hits > popular_hits
    assert Store(spark, output_dir).read(models.TASTE_REPORT).first().n_hits == hits


def test_recommendations_are_limited_to_available_candidates(spark):
    uris_by_user = {1: ["a", "b", "c"], 2: ["a", "", None], 3: []}
    created_ts = datetime(2024, 1, 1)
    cutoff = datetime(2025, 1, 1)
    rows = [
        {"user_id": user, "uris": uris, "created_ts": created_ts}
        for user, uris in uris_by_user.items()
    ]
    result = recommend_by_taste(
        frame(spark, SAVED_PLAYLISTS, rows), cutoff, 20, seed=1, n_passes=1
    )
    assert collect_sorted_tuples(result.predictions, "user_id", "uri") == [
        (2, "b"),
        (2, "c"),
    ]
