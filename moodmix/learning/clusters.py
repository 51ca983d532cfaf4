"""K-means clustering of catalog tracks by audio features."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from moodmix.concurrency import run_concurrently
from moodmix.functions.audio import FEATURE_SCALES, has_features
from moodmix.functions.expressions import literal_column
from moodmix.learning.results import ModelResult
from moodmix.scratch import materialize

# A single initialization can converge to a poor local optimum, so keep the best of several.
_N_INITIALIZATIONS = 3
_TOLERANCE = 0.003
_POINTS_PER_PARTITION = 50_000
_MAX_PARTITIONS = 20_000
_CENTRE_DECIMALS = 6


def learn_clusters(tracks: DataFrame, n_clusters: int, seed: int) -> ModelResult:
    """Assign each track with complete features to its nearest centroid.

    Predictions include the squared distance to that centroid. The report lists the centroids.
    """
    scaled = ", ".join(
        f"{feature} / {scale}" for feature, scale in FEATURE_SCALES.items()
    )
    points = tracks.filter(has_features()).selectExpr(
        "track_id", f"array({scaled}) AS point"
    )
    centroids = _fit_centres(points, n_clusters, seed)
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    assignments = points.withColumn(
        "distances", expr(f"array({distances})")
    ).selectExpr(
        "track_id",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_no",
        "array_min(distances) AS distance",
    )
    unscaled = (
        f"centre[{axis}] * {scale} AS {feature}"
        for axis, (feature, scale) in enumerate(FEATURE_SCALES.items())
    )
    centroid_rows = posexplode(literal_column(centroids)).alias("cluster_no", "centre")
    report = (
        tracks.sparkSession.range(1)
        .select(centroid_rows)
        .selectExpr("cluster_no", *unscaled)
    )
    return ModelResult(assignments, report)


def _fit_centres(points: DataFrame, n_clusters: int, seed: int) -> list[list[float]]:
    """Fit centroids deterministically for the given points and seed.

    Initial centroids are sampled per partition, so the points are first repartitioned and sorted,
    with a partition count based only on the row count. Rounding masks floating-point differences
    caused by summation order.
    """
    n_points, min_point, max_point = points.selectExpr(
        "count(*)", "min(point)", "max(point)"
    ).first()
    if min_point == max_point:
        return [min_point or [0.0] * len(FEATURE_SCALES)]
    n_partitions = min(math.ceil(n_points / _POINTS_PER_PARTITION), _MAX_PARTITIONS)
    partitioned = points.repartition(n_partitions, "track_id").sortWithinPartitions(
        "track_id"
    )
    vectors = materialize(
        partitioned.select(array_to_vector("point").alias("features"))
    )
    estimators = (
        KMeans(k=n_clusters, seed=seed + i, tol=_TOLERANCE)
        for i in range(_N_INITIALIZATIONS)
    )
    models = run_concurrently(
        points.sparkSession, (partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / n_points, 9)
    )
    return sorted(
        centroid.round(_CENTRE_DECIMALS).tolist()
        for centroid in best_model.clusterCenters()
    )
