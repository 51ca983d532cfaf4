"""Jobs that train a model and return its predictions. Each stores and logs a summary report."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodmix.learning.clusters import learn_clusters
from moodmix.learning.conditions import predict_conditions
from moodmix.learning.correction import correct_forecast_bias
from moodmix.learning.features import predict_audio_features
from moodmix.learning.genres import predict_genres
from moodmix.learning.results import ModelResult
from moodmix.learning.taste import recommend_by_taste
from moodmix.plans.weather import latest_readings
from moodmix.rules import DEFAULT_SEED, NAMED_MOODS, PLAYLIST_SIZE
from moodmix.sources.inputs import READINGS, SAVED_PLAYLISTS, TRACKS, WEATHER_PAYLOADS
from moodmix.sources.responses import HOURLY_FILTER, read_hourly_weather
from moodmix.sources.store import Store, Table

CLUSTER_CENTRES = Table("cluster_centres")
GENRE_REPORT = Table("genre_model_report")
FEATURE_REPORT = Table("feature_model_report")
CONDITION_REPORT = Table("condition_model_report")
CORRECTION_REPORT = Table("correction_model_report")
TASTE_REPORT = Table("taste_model_report")

_log = logging.getLogger(__name__)


def cluster_tracks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_clusters: int = len(NAMED_MOODS),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster catalog tracks by their audio features to identify candidate moods.

    Returns one row per track that has audio features, with its cluster and squared distance to the
    centroid. Stores the centroids.
    """
    model_result = learn_clusters(TRACKS.read(spark, input_dir), n_clusters, seed)
    return _publish_model_results(
        Store(spark, output_dir), CLUSTER_CENTRES, model_result
    )


def learn_track_genres(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict a searchable genre from audio features alone, for each track that has them.

    Stores the accuracy on held-out tracks.
    """
    model_result = predict_genres(TRACKS.read(spark, input_dir), seed)
    return _publish_model_results(Store(spark, output_dir), GENRE_REPORT, model_result)


def learn_audio_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the valence and energy of each track from its genre tags alone.

    Returns two rows per track, each with the prediction and the measured value, if any. Stores the
    error on held-out tracks.
    """
    model_result = predict_audio_features(TRACKS.read(spark, input_dir), seed)
    return _publish_model_results(
        Store(spark, output_dir), FEATURE_REPORT, model_result
    )


def learn_missing_conditions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 10, 31),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each hour's condition from its measurements, to impute it where the code is missing.

    Hours with a weather code are split at ``cutoff``: earlier ones form the training set and later
    ones the test set. Stores the test accuracy.
    """
    model_result = predict_conditions(latest_readings(spark, input_dir), cutoff, seed)
    return _publish_model_results(
        Store(spark, output_dir), CONDITION_REPORT, model_result
    )


def learn_forecast_correction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 10, 29),
) -> DataFrame:
    """Correct temperature forecasts for bias by location and hour.

    Returns one row per forecast hour fetched at or after ``cutoff``. The model is trained only on
    data fetched before it. Stores the mean errors with and without the correction.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, HOURLY_FILTER)
    # Include fetched_ts in the deduplication key so the model's filters on it are pushed down.
    hourly_df = read_hourly_weather(
        payloads.dropDuplicates(["payload_id", "fetched_ts"])
    )
    model_result = correct_forecast_bias(
        hourly_df, READINGS.read(spark, input_dir), cutoff
    )
    return _publish_model_results(
        Store(spark, output_dir), CORRECTION_REPORT, model_result
    )


def recommend_tracks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 10, 14),
    count: int = PLAYLIST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend new tracks to each user based on their playlists before ``cutoff``.

    Returns one row per user and position, ranked best first. Stores how many recommendations
    appear in the user's later playlists.
    """
    model_result = recommend_by_taste(
        SAVED_PLAYLISTS.read(spark, input_dir), cutoff, count, seed
    )
    return _publish_model_results(Store(spark, output_dir), TASTE_REPORT, model_result)


def _publish_model_results(
    store: Store, table: Table, model_result: ModelResult
) -> DataFrame:
    report = store.publish(table, model_result.report)
    if _log.isEnabledFor(logging.INFO):
        for row in report.collect():
            _log.info("%s: %s", table.name, row.asDict())
    return model_result.predictions


JOBS = (
    cluster_tracks,
    learn_track_genres,
    learn_audio_features,
    learn_missing_conditions,
    learn_forecast_correction,
    recommend_tracks,
)
