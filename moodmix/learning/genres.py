"""Predict genres from audio features with Gaussian naive Bayes.

A track contributes one training example for each of its genres. The model is just a count, four
means and four variances per genre, so it is fitted in a single aggregation.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
)

from moodmix.functions.audio import FEATURES, has_features
from moodmix.functions.expressions import literal_column
from moodmix.functions.lists import distinct_non_null
from moodmix.learning.results import ModelResult, is_held_out
from moodmix.rules import SEARCHED_GENRES


def predict_genres(tracks: DataFrame, seed: int) -> ModelResult:
    """Predict a searchable genre per track with complete features, and report holdout accuracy.

    The evaluation model excludes the holdout set. The final model uses all labelled tracks.
    """
    classes = array_intersect(
        distinct_non_null("genres"), literal_column(SEARCHED_GENRES)
    )
    features_df = (
        tracks.filter(has_features())
        .select("track_id", array(*FEATURES).alias("sound"), classes.alias("classes"))
        .withColumn("is_labelled", expr("size(classes) > 0"))
    )
    held_out = is_held_out("track_id", seed)
    scored = _predict(
        features_df.filter(held_out).filter("is_labelled"),
        features_df.filter(~held_out),
    )
    report = scored.selectExpr(
        "count(*) AS n_held_out",
        "avg(int(array_contains(classes, predicted_genre))) AS accuracy",
    )
    predictions = _predict(features_df, features_df).select(
        "track_id", "is_labelled", "predicted_genre"
    )
    return ModelResult(predictions, report)


def _predict(tracks: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit a model on ``train_df`` and add ``predicted_genre`` to ``tracks``."""
    examples = train_df.select("sound", explode("classes").alias("genre"))
    genres, has_variance = examples.selectExpr(
        "sort_array(collect_set(genre))", "min(sound) != max(sound)"
    ).first()
    if not has_variance:
        return tracks.withColumn("predicted_genre", lit([*genres, *SEARCHED_GENRES][0]))
    class_names = literal_column(genres)
    features = array_to_vector("sound").alias("features")
    label = (array_position(class_names, col("genre")) - 1).alias("label")
    classifier = NaiveBayes(
        modelType="gaussian", rawPredictionCol="", probabilityCol=""
    )
    predictions = classifier.fit(examples.select(features, label)).transform(
        tracks.select("*", features)
    )
    return predictions.withColumn(
        "predicted_genre", get(class_names, expr("int(prediction)"))
    )
