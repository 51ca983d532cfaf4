"""Graph algorithms as checkpointed iterative joins that spread high-degree nodes across tasks."""

import sys
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from moodmix.functions.expressions import literal_column
from moodmix.operators.joins import join_lookup
from moodmix.scratch import materialize, save_and_reload

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINKS_PER_TASK = 500_000
_BYTES_PER_CONTRACTION = 16 << 20
_MAX_HOPS_PER_PASS = 8
_PASSES_PER_UNION = 32


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by its minimum node.

    The minimum node itself is omitted. Nodes are numbers or strings. Partitions of roughly equal
    size first contract their edges locally, without a shuffle. The remaining edges go through the
    alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which flatten chains in a polylogarithmic number of iterations and
    never add edges.
    """
    edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).filter("high != low")
    edges = materialize(edges)
    # Edges are often the sparse output of a wide join, and near-empty partitions contract nothing.
    n_tasks = max(1, ceil(edges.count() / _LINKS_PER_TASK))
    edges = materialize(
        edges.coalesce(n_tasks).mapInArrow(_contract_edges, edges.schema)
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def propagate_labels(groups: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels breadth-first to every reachable node.

    Each row of ``groups`` lists mutually connected ``nodes``. ``seeds`` assigns a ``label`` to each
    starting ``node`` per ``lane``; lanes are a few independent traversals that share iterations.
    The result has the ``hops`` to the lane's nearest seeds and the minimum of their labels. Labels
    propagate from nodes to groups and back to nodes, so node pairs are never generated.

    The number of hops between checkpoints grows with the traversal depth. Visited groups are
    pruned, so the later iterations of a deep traversal only process the remaining groups.
    """
    lanes = literal_column(
        [row.lane for row in seeds.select("lane").distinct().collect()]
    )
    # Give each node a zero-cost singleton group (a self-loop) so that it retains its label.
    with_self_loops = (
        "concat(array(sort_array(nodes)), transform(nodes, node -> array(node)))"
    )
    memberships = save_and_reload(
        groups.filter("size(nodes) > 1")
        .selectExpr(f"explode({with_self_loops}) AS nodes")
        .distinct()
        .withColumn("lane", explode(lanes.cast("array<string>")))
        .withColumn("group_id", monotonically_increasing_id())
        .selectExpr(
            "lane", "group_id", "int(size(nodes) > 1) AS cost", "explode(nodes) AS node"
        )
    )
    frontier = save_and_reload(seeds.selectExpr("lane", "node", "label", "0 AS hops"))
    results, depth = [frontier], 0
    while not frontier.isEmpty():
        n_hops = min(max(depth, 2), _MAX_HOPS_PER_PASS)
        labelled = frontier
        for _ in range(n_hops):
            labelled = _propagate_one_hop(labelled, memberships)
        labelled = save_and_reload(labelled)
        results.append(labelled.filter(col("hops") > depth))
        depth += n_hops
        frontier = labelled.filter(f"hops = {depth}")
        expanded = labelled.filter(f"hops < {depth}")
        visited_groups = join_lookup(
            memberships, expanded, ["lane", "node"], "left_semi"
        ).select("group_id")
        memberships = save_and_reload(
            memberships.join(visited_groups, "group_id", "left_anti")
        )
        if len(results) > _PASSES_PER_UNION:
            results = [save_and_reload(_union_all(results))]
    return _union_all(results)


def _propagate_one_hop(labelled: DataFrame, memberships: DataFrame) -> DataFrame:
    """Propagate labels to neighbours. ``labelled`` is referenced once, so calls can be chained."""
    best = expr("min(struct(hops, label)) AS best")
    member_labels = join_lookup(memberships, labelled, ["lane", "node"], "inner")
    group_labels = member_labels.groupBy("group_id").agg(best)
    candidates = join_lookup(
        memberships, group_labels, ["group_id"], "inner"
    ).selectExpr("lane", "node", "best.hops + cost AS hops", "best.label")
    return candidates.groupBy("lane", "node").agg(best).select("lane", "node", "best.*")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every component is a star: any node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violates_star = expr("bool_or(is_high) AND count(*) > 1 AS is_tangled")
    return endpoints.groupBy("node").agg(violates_star).filter("is_tangled").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each size-bounded batch of edges into stars with the same connectivity."""
    for batch in _coalesce_batches(batches):
        endpoints = pa.concat_arrays(batch.columns)
        nodes = endpoints.unique().sort()
        edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[edge_index[0]] != root[edge_index[1]]).any():
            np.minimum.at(
                root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"high": nodes.filter(is_leaf), "low": nodes.take(root[is_leaf])}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _BYTES_PER_CONTRACTION:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
