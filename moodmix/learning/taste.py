"""Track recommendations from taste clusters, using a multinomial mixture fitted by hard EM.

Each user belongs to one cluster, and each cluster has a probability distribution over tracks. Each
iteration reassigns a user to the cluster that maximizes the likelihood of their saved tracks,
excluding the user's own contribution to the track counts.

Users in a cluster share one ranking, so a user's recommendations are exactly its top entries that
they have not saved. This avoids scoring each user against the whole catalog.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, pmod

from moodmix.functions.clock import timestamp_ntz_literal
from moodmix.functions.draws import random_sort_key
from moodmix.functions.lists import distinct_valid_uris
from moodmix.learning.results import ModelResult
from moodmix.operators.joins import join_lookup
from moodmix.operators.ranking import top_per_key, with_row_index
from moodmix.scratch import materialize


def recommend_by_taste(
    playlists: DataFrame,
    cutoff: datetime,
    top_k: int,
    seed: int,
    n_clusters: int = 16,
    n_passes: int = 3,
) -> ModelResult:
    """Recommend ``top_k`` new URIs per user, training before ``cutoff`` and counting later hits."""
    before_cutoff = col("created_ts") < timestamp_ntz_literal(cutoff)
    saved = materialize(_saved_uris(playlists.filter(before_cutoff)))
    users = materialize(
        saved.groupBy("user_id")
        .agg(count("*").alias("n_saved"))
        .withColumn("taste", pmod(random_sort_key(seed, "user_id"), lit(n_clusters)))
    )
    for _ in range(n_passes):
        users = materialize(_TasteClusterModel(saved, users, n_clusters).reassign())
    recommendations = materialize(
        _TasteClusterModel(saved, users, n_clusters).suggest(top_k)
    )

    test_df = _saved_uris(playlists.filter(~before_cutoff)).withColumn(
        "is_hit", lit(True)
    )
    report = recommendations.join(test_df, ["user_id", "uri"], "left").selectExpr(
        "count(*) AS n_suggested", "count(is_hit) AS n_hits"
    )
    return ModelResult(recommendations, report)


def _saved_uris(playlists: DataFrame) -> DataFrame:
    return playlists.select(
        "user_id", explode(distinct_valid_uris()).alias("uri")
    ).distinct()


class _TasteClusterModel:
    """Mixture model estimated from a fixed assignment of users to clusters.

    Each cluster's counts are smoothed with the average counts across clusters, so no known track
    has zero probability and sparse clusters fall back on global popularity.
    """

    def __init__(self, saved: DataFrame, users: DataFrame, n_clusters: int):
        self.saved = saved
        self.users = users
        self.groups = range(n_clusters)
        self.sizes = dict(users.groupBy("taste").agg(F.sum("n_saved")).collect())
        self.votes = join_lookup(
            saved, users.select("user_id", "taste"), ["user_id"], "inner"
        )
        cluster_counts = ", ".join(
            f"count_if(taste = {cluster})" for cluster in self.groups
        )
        self.counts = self.votes.groupBy("uri").agg(
            count("*").alias("n_users"), expr(f"array({cluster_counts}) AS n_in_group")
        )

    def reassign(self) -> DataFrame:
        """Assign each user to the cluster that maximizes the likelihood of their saved tracks."""
        log_likelihoods = ", ".join(
            f"sum(ln({self._chance(cluster, own_vote=f'int(taste = {cluster})')}))"
            for cluster in self.groups
        )
        return (
            join_lookup(self.votes, self.counts, ["uri"], "inner")
            .groupBy("user_id")
            .agg(count("*").alias("n_saved"), expr(f"array({log_likelihoods}) AS fits"))
            .selectExpr(
                "user_id",
                "n_saved",
                "array_position(fits, array_max(fits)) - 1 AS taste",
            )
        )

    def suggest(self, top_k: int) -> DataFrame:
        """Return each user's ``top_k`` most probable URIs, excluding those already saved."""
        probabilities = ", ".join(self._chance(cluster) for cluster in self.groups)
        scored = materialize(self.counts).selectExpr(
            "uri", f"posexplode(array({probabilities})) AS (taste, score)"
        )
        rankings = with_row_index(scored, ["taste", desc("score"), "uri"], "entry")
        n_uris = rankings.count() // len(self.groups)
        first_index = f"taste * {n_uris}L"
        last_index = f"{first_index} + least(n_saved + {int(top_k)}, {n_uris}) - 1"
        # Explode in chunks to bound the array size for users with very many saved URIs.
        candidate_indices = self.users.selectExpr(
            "user_id",
            f"{last_index} AS last",
            f"explode(sequence({first_index}, {last_index}, 10000)) AS start",
        ).selectExpr(
            "user_id", "explode(sequence(start, least(start + 9999, last))) AS entry"
        )
        unseen = join_lookup(candidate_indices, rankings, ["entry"], "inner").join(
            self.saved, ["user_id", "uri"], "left_anti"
        )
        ranked = top_per_key(unseen, ["user_id"], ["entry"], top_k, "position")
        return ranked.select("user_id", "position", "uri", "score")

    def _chance(self, cluster: int, own_vote: str = "0") -> str:
        n_clusters = len(self.groups)
        smoothed_total = (
            self.sizes.get(cluster, 0) + sum(self.sizes.values()) / n_clusters
        )
        return f"(n_in_group[{cluster}] - {own_vote} + n_users / {n_clusters}) / {smoothed_total or 1}D"
