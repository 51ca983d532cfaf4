"""Decision tree classifier that predicts weather conditions from measurements."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, get, lit, when

from moodmix.functions.clock import timestamp_ntz_literal
from moodmix.functions.expressions import literal_column
from moodmix.functions.mood import classify_condition
from moodmix.learning.results import ModelResult
from moodmix.rules import CONDITIONS, DEFAULT_CONDITION
from moodmix.scratch import materialize

MEASUREMENTS = ("temperature", "wind_speed", "rain", "snowfall", "visibility")

# Replaces missing measurements. It is below any valid value, so a tree split can isolate it.
_MISSING_SENTINEL = -1000.0
_TREE_DEPTH = 6


def predict_conditions(hourly: DataFrame, cutoff: datetime, seed: int) -> ModelResult:
    """Predict each hour's condition, splitting labelled rows into train and test at ``cutoff``."""
    is_labelled = col("weather_code").isNotNull()
    before_cutoff = col("local_ts") < timestamp_ntz_literal(cutoff)
    observations = materialize(
        hourly.select(
            "location_id",
            "local_ts",
            when(~is_labelled, "unlabelled")
            .when(before_cutoff, "train")
            .otherwise("test")
            .alias("role"),
            when(is_labelled, classify_condition()).alias("condition"),
            *MEASUREMENTS,
        ).fillna(_MISSING_SENTINEL, list(MEASUREMENTS))
    )
    predictions = _with_prediction(observations, seed).select(
        "location_id", "local_ts", "role", "condition", "predicted_condition"
    )
    report = predictions.filter("role = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(predicted_condition = condition)) AS accuracy"
    )
    return ModelResult(predictions, report)


def _with_prediction(observations: DataFrame, seed: int) -> DataFrame:
    class_names = literal_column(CONDITIONS)
    features_df = observations.withColumn(
        "features", array_to_vector(array(*MEASUREMENTS))
    )
    train_df = features_df.filter("role = 'train'").select(
        "features", (array_position(class_names, col("condition")) - 1).alias("label")
    )
    if train_df.isEmpty():
        return observations.withColumn("predicted_condition", lit(DEFAULT_CONDITION))
    tree = DecisionTreeClassifier(
        maxDepth=_TREE_DEPTH,
        maxBins=64,
        seed=seed,
        rawPredictionCol="",
        probabilityCol="",
    )
    class_name = get(class_names, col("prediction").cast("int"))
    return (
        tree.fit(train_df)
        .transform(features_df)
        .withColumn("predicted_condition", class_name)
    )
