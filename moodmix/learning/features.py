"""Predict valence and energy from genre tags.

Each genre's mean is shrunk towards the catalog mean when it has few measured tracks. A track's
prediction is the average over its genres. Tags are free text, so the model stays in a DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode_outer, expr, inline, stddev_pop

from moodmix.functions.lists import distinct_non_null
from moodmix.learning.results import ModelResult, is_held_out
from moodmix.operators.joins import join_lookup

PREDICTED_FEATURES = ("valence", "energy")

# Smoothing prior: pseudo-count of tracks at the catalog mean added to every genre.
_PRIOR_TRACKS = 5
_FEATURE_MIDPOINT = 0.5


def predict_audio_features(tracks: DataFrame, seed: int) -> ModelResult:
    """Return measured and predicted values per track and feature, and report holdout RMSE.

    The evaluation model excludes the holdout set. The final model is trained on all tracks.
    """
    track_genres = tracks.select(
        "track_id",
        *PREDICTED_FEATURES,
        explode_outer(distinct_non_null("genres")).alias("genre"),
    )
    held_out = is_held_out("track_id", seed)
    report = (
        _predict(track_genres.filter(held_out), track_genres.filter(~held_out))
        .groupBy("feature")
        .agg(
            count("measured").alias("n_held_out"),
            expr("sqrt(avg(pow(predicted - measured, 2))) AS rmse"),
            stddev_pop("measured").alias("measured_stddev"),
        )
    )
    return ModelResult(_predict(track_genres, track_genres), report)


def _predict(track_genres: DataFrame, train_df: DataFrame) -> DataFrame:
    global_means = train_df.selectExpr(
        *(
            f"coalesce(avg({name}), {_FEATURE_MIDPOINT}) AS {name}"
            for name in PREDICTED_FEATURES
        )
    ).first()
    genre_means, prediction_structs = [], []
    for name, mean in global_means.asDict().items():
        smoothed = f"(sum({name}) + {_PRIOR_TRACKS * mean}D) / (count({name}) + {_PRIOR_TRACKS})"
        clamped = f"least(greatest(coalesce({smoothed}, {mean}D), 0), 1)"
        # Decimal sums are order-independent, so identical tags yield identical predictions.
        genre_means.append(expr(f"cast({clamped} AS decimal(7, 6)) AS typical_{name}"))
        estimate = (
            f"coalesce(double(avg(typical_{name})), {min(max(mean, 0.0), 1.0):.6f}D)"
        )
        fields = (
            f"'{name}' AS feature, max({name}) AS measured, {estimate} AS predicted"
        )
        prediction_structs.append(f"struct({fields})")
    return (
        join_lookup(
            track_genres, train_df.groupBy("genre").agg(*genre_means), ["genre"]
        )
        .groupBy("track_id")
        .agg(expr(f"array({', '.join(prediction_structs)}) AS features"))
        .select("track_id", inline("features"))
    )
