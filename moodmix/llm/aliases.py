"""Connected components by randomised contraction, using only aggregations and joins.

Each iteration maps every node to the minimum-hash node among itself and its neighbours, then drops
self-loops. This shrinks every component by a constant fraction in expectation, even a sequentially
numbered path. A high-degree node's neighbours are never collected in one task: the minimum uses
partial aggregation, and joins split skewed keys. See Bögeholz, Brand and Todor, "In-database
connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmix.llm.staging import stage
from moodmix.operators.joins import join_lookup


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative member of its ``component``.

    Edges are undirected, with endpoints ``one`` and ``other``. Any with a null endpoint is ignored.
    """
    mappings, links = [], _normalize_edges(links)
    while not mappings or not links.isEmpty():
        mappings.append(stage(_hosts(links, seed=len(mappings))))
        for endpoint in ("one", "other"):
            joined = join_lookup(
                links, mappings[-1].toDF(endpoint, "host"), [endpoint], "inner"
            )
            links = joined.drop(endpoint).withColumnRenamed("host", endpoint)
        links = _normalize_edges(links)

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = join_lookup(mapping, components.toDF("host", "component"), ["host"])
        components = stage(
            resolved.selectExpr("node", "coalesce(component, host) AS component")
        )
    return components


def _normalize_edges(links: DataFrame) -> DataFrame:
    ordered = links.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return stage(ordered.filter("one != other").distinct())


def _hosts(links: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS host)"
        for endpoint in ("one", "other")
    )
    candidates = links.selectExpr(
        "explode(array(one, other)) node", f"least({', '.join(hashed_nodes)}) offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["host"].alias("host"))
