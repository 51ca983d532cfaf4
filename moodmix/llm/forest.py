"""Train a random forest with Spark ML and export it for NumPy inference inside tasks."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from moodmix.scratch import make_scratch_path


class Forest(NamedTuple):
    """The nodes of all trees, stored as parallel arrays.

    A leaf points to itself as both children, and its ``share`` is the positive-class fraction.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, averaged over all trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.share[nodes].mean(axis=1)


def fit_forest(
    examples: DataFrame, n_trees: int = 30, depth: int = 10, seed: int = 0
) -> Forest:
    """Train a random forest on rows with a ``features`` array and a ``label`` of 0 or 1.

    The result has fewer than ``n_trees * 2 ** (depth + 1)`` nodes.
    """
    spark = examples.sparkSession
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed)
    model_dir = make_scratch_path(spark)
    classifier.fit(examples.withColumn("features", array_to_vector("features"))).save(
        model_dir
    )
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "*", "aggregate(impurityStats, 0D, (total, n) -> total + n) AS n_examples"
        )
        .selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "greatest(leftChild, id)",
            "greatest(rightChild, id)",
            "coalesce(1 - try_divide(impurityStats[0], n_examples), 0.5)",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, node_id, feature, threshold, left, right, prob = (
        column.to_numpy() for column in nodes
    )
    root = np.arange(len(node_id)) - node_id
    return Forest(np.unique(root), feature, threshold, root + left, root + right, prob)
