"""Tests for graph traversals against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from moodmix.operators import graph
from moodmix.operators.affinity import condition_affinity
from moodmix.plans.saved_sql import WEATHER_TRACK_AFFINITY
from moodmix.sources.inputs import SAVED_PLAYLISTS
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    with_settings,
)


def compute_shortest_distances(source, groups):
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("kind", [int, str])
def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(graph, "_LINKS_PER_TASK", 50)
    rng = random.Random(2)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4900, 5100)),
        (7000, 7000),
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    edges = [(kind(src), kind(dst)) for src, dst in rng.sample(edges, len(edges))]
    component_by_node = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in component_by_node:
            component_by_node.update(
                dict.fromkeys(compute_shortest_distances(node, edges), node)
            )

    with with_settings(spark, MULTI_PARTITION_CONF):
        components_df = graph.connected_components(
            spark.createDataFrame(edges, ["a", "b"]), "a", "b"
        )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in component_by_node.items() if pair[0] != pair[1]
    )


def test_labels_propagate_from_nearest_seed_per_lane(spark, monkeypatch):
    monkeypatch.setattr(graph, "_PASSES_PER_UNION", 2)
    groups = [[node, node + 1] for node in range(8)] + [[3, 20, 21, 22], [30], [31, 32]]
    seeds = [("both", 0, "z"), ("both", 8, "a"), ("one", 21, "m"), ("one", 99, "alone")]
    nearest_labels = {}
    for lane, seed, label in seeds:
        for node, hops in compute_shortest_distances(seed, groups).items():
            nearest_labels[lane, node] = min(
                nearest_labels.get((lane, node), (hops, label)), (hops, label)
            )

    labels_df = graph.propagate_labels(
        spark.createDataFrame([(group,) for group in groups], ["nodes"]),
        spark.createDataFrame(seeds, ["lane", "node", "label"]),
    )
    expected = sorted((*key, *nearest) for key, nearest in nearest_labels.items())
    assert collect_sorted_tuples(labels_df, "lane", "node", "hops", "label") == expected


def test_long_chain_propagates_multiple_hops_per_iteration_and_prunes_groups(
    spark, monkeypatch
):
    def spy_save(df, original_save=graph.save_and_reload):
        saved_dfs.append(original_save(df))
        return saved_dfs[-1]

    saved_dfs = []
    monkeypatch.setattr(graph, "save_and_reload", spy_save)
    chain_df = spark.range(30, numPartitions=1).selectExpr("array(id, id + 1) AS nodes")
    labels_df = graph.propagate_labels(
        chain_df, spark.sql("SELECT '' AS lane, 0L AS node, 'a' AS label")
    )
    assert collect_sorted_tuples(labels_df, "node", "hops") == [
        (node, node) for node in range(31)
    ]
    remaining_group_counts = [
        df.filter("cost = 1").count() // 2 for df in saved_dfs if "cost" in df.columns
    ]
    assert remaining_group_counts == [30, 28, 26, 22, 14, 6, 0]


def test_affinity_matches_sql_when_tracks_exceed_broadcast_limit(spark, awkward_dir):
    playlists_df = SAVED_PLAYLISTS.read_distinct(spark, awkward_dir)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores_df = condition_affinity(playlists_df, max_broadcast_tracks=0)
    assert_same_rows(scores_df, run_sql(WEATHER_TRACK_AFFINITY, awkward_dir))
