"""Exact top-k inner product search, using a pivot table to prune candidates.

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the maximum
difference between two vectors' pivot distances is a lower bound on the distance between them. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, that gives an upper bound on the score. Candidates are
scored in descending order of their bounds until none can enter the top k (Micó, Oncina and
Vidal, "A new version of the nearest-neighbour approximating and eliminating search algorithm",
1994).

In high dimensions a single pivot gives a weak bound. The pivots are therefore the origin and points
on the data's principal axes, so that the pivot distances determine a vector's projection onto those
axes. Only the orthogonal residual is unknown, which gives a second, usually much tighter bound.

Neither side is broadcast. Query blocks are cogrouped with candidate shards in tasks of bounded
size, and only each shard's top k results are merged.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from moodmix.llm.batches import expand_counts
from moodmix.operators.ranking import top_per_key
from moodmix.scratch import save_and_reload

# Doubles represent every integer up to this value exactly.
_MAX_EXACT_INTEGER = 2.0**53
# Distances are stored in single precision; bounds are relaxed by far more than the rounding error.
_TOLERANCE = 1e-6
_INITIAL_STEP_SIZE = 32
_BLOCK_SIZES = (1 << 12, 1 << 16)

# ``overflow`` is the sign of a score that does not fit in 64 bits, and 0 otherwise.
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "overflow", "score"], pa.int64())
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id, vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Other
    columns are ignored. Quantized values remain doubles, so they are not limited to 64-bit integers.
    """
    # NaN compares as greater than any number.
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    scaled = f"transform(embedding, x -> {int(scale)} * double(x))"
    return embeddings.where(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform({scaled}, x -> if(abs(x) < {_MAX_EXACT_INTEGER}D, double(floor(x)), x)) AS vector",
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    n_pivots: int = 49,
    pivot_sample: int = 1000,
    block_size: int | None = None,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs must be in the format returned by ``quantize``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``. Candidates with the query's own id are excluded, ties
    go to the smaller id, and input rows are deduplicated. Shorter vectors are zero-padded. If either
    input is empty, so is the result. Scores are exact at any magnitude; an error is raised only if
    a score in the final result does not fit in 64 bits.

    Pivots are fitted on ``pivot_sample`` candidates, and a task holds about ``block_size`` rows
    of each side. Each side is shuffled once per block of the other, so the default is the largest
    block size that keeps every core busy, up to 65,536 rows. ``n_pivots``, ``pivot_sample`` and
    ``block_size`` do not affect the result.
    """
    queries, candidates = (
        save_and_reload(df.select("vec_id", "vector").distinct())
        for df in (queries, candidates)
    )
    n_queries = queries.count()
    n_candidates = candidates.count()
    sampled_df = candidates.where(
        _hash_bucket(max(1, n_candidates // pivot_sample)) == 0
    )
    sample = sampled_df.orderBy(xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivots = _select_pca_pivots(
        _to_dense_matrix(sample["vector"].combine_chunks()), n_pivots
    )
    if block_size is None:
        n_tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
        target_size = max(
            isqrt(n_queries * n_candidates // n_tasks), n_candidates // n_tasks + 1
        )
        block_size = np.clip(target_size, *_BLOCK_SIZES)
    n_blocks, n_shards = (
        max(1, ceil(count / block_size)) for count in (n_queries, n_candidates)
    )
    blocks = _pivot_table(queries, pivots).withColumn("block", _hash_bucket(n_blocks))
    shards = _pivot_table(candidates, pivots).withColumn(
        "shard", _hash_bucket(n_shards)
    )
    radius = np.linalg.norm(pivots[-1])
    schema = from_arrow_schema(_HITS_SCHEMA)
    hits = (
        blocks.withColumn("shard", _explode_buckets(n_shards))
        .groupBy("block", "shard")
        .cogroup(
            shards.withColumn("block", _explode_buckets(n_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, radius, k), schema
        )
    )
    order = [desc("overflow"), desc("score"), "vec_id"]
    top_hits = top_per_key(hits, ["query_id"], order, k, "rank")
    overflow_error = (
        "raise_error('A score of query ' || query_id || ' does not fit 64 bits')"
    )
    return top_hits.selectExpr(
        "query_id", "rank", "vec_id", f"coalesce(score, {overflow_error}) AS score"
    )


class PivotTable(NamedTuple):
    """Vectors with their squared norms, and one row of ``distances`` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "PivotTable":
        """Build from ``vec_id``, ``vector`` and ``distances``, padding vectors to ``width``."""
        vectors = _to_dense_matrix(table["vector"].combine_chunks(), width)
        distances = _to_dense_matrix(table["distances"].combine_chunks()).T.copy()
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        return cls(table["vec_id"].to_numpy(), vectors, squared_norms, distances)

    def upper_bounds(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        """Return score upper bounds, given a query's squared norm and pivot distances."""
        diffs = self.distances - distances[:, None]
        min_dist = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        min_dist = np.maximum(
            min_dist - _TOLERANCE * (min_dist + 2 * distances.max()), 0
        )
        return ((squared_norm + self.squares) * (1 + _TOLERANCE) - min_dist**2) / 2

    def projections(self, radius: float) -> np.ndarray:
        """Project the vectors onto the pivot axes, for computing score upper bounds.

        Each row holds the coordinates on the pivot axes, an upper bound on the residual norm, the
        vector's norm plus the maximum coordinate error, and that error. The dot product of two rows
        is an upper bound on the score once the last two values of one row are swapped.
        """
        norms = np.sqrt(self.squares)
        axis_distances = self.distances[1:].astype(float)
        coordinates = (self.squares + radius**2 - axis_distances**2) / (2 * radius)
        error = _TOLERANCE * (
            norms
            + np.sqrt(len(axis_distances)) * (norms + radius) ** 2 / max(radius, 1)
        )
        projected_norms = np.maximum(np.linalg.norm(coordinates, axis=0) - error, 0)
        residual_norms = np.sqrt(np.maximum(self.squares - projected_norms**2, 0))
        return np.vstack([coordinates, residual_norms, norms + error, error]).T

    def scores(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute exact scores for the given rows, using Python ints where doubles could round."""
        vectors = self.vectors.take(indices, 0)
        if (
            np.sqrt(self.squares[indices].max() * (query @ query))
            < _MAX_EXACT_INTEGER / 2
        ):
            return (vectors @ query).astype(np.int64)
        to_int = np.frompyfunc(int, 1, 1)
        return to_int(vectors) @ to_int(query)

    def best(
        self, query: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores. A bound of negative infinity excludes a vector."""
        order = np.argsort(-bounds)
        neg_bounds = -bounds[order]
        ids = scores = np.empty(0, np.int64)
        n_scored = 0
        n_eligible = np.searchsorted(neg_bounds, np.inf)
        while n_scored < n_eligible:
            indices = order[
                n_scored : min(n_eligible, max(_INITIAL_STEP_SIZE, 4 * n_scored))
            ]
            n_scored += len(indices)
            ids = np.concatenate([ids, self.ids[indices]])
            scores = np.concatenate([scores, self.scores(query, indices)])
            if len(scores) >= k:
                threshold = np.partition(scores, -k)[-k]
                ids = ids[scores >= threshold]
                scores = scores[scores >= threshold]
                n_eligible = np.searchsorted(
                    neg_bounds, -float(min(max(threshold, -1e300), 1e300)), "right"
                )
        ranked = np.lexsort([ids, -scores])[:k]
        return ids[ranked], scores[ranked]


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    schema = "vec_id bigint, vector array<double>, distances array<float>"
    return vectors.mapInArrow(partial(_compute_pivot_distances, pivots=pivots), schema)


def _to_dense_matrix(lists: pa.ListArray, width: int = 0) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix with at least ``width`` columns."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), values.dtype)
    matrix[expand_counts(lengths)] = values
    return matrix


def _select_pca_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the origin and a point at the median norm on each leading principal axis."""
    directions = sample / np.abs(sample).max(axis=1, initial=1, keepdims=True)
    _, _, axes = np.linalg.svd(directions, full_matrices=False)
    norms = np.sort(np.append(np.hypot.reduce(sample, axis=1, initial=0), 1))
    radius = max(norms[len(sample) // 2], 1)
    return np.vstack([np.zeros(sample.shape[1]), radius * axes[: n_pivots - 1]])


def _compute_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_dense_matrix(batch["vector"], pivots.shape[1]).astype(float)
        padded = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
        distances = np.stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded], axis=1
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
        distance_lists = pa.ListArray.from_arrays(
            offsets, distances.astype(np.float32).ravel()
        )
        yield batch.append_column("distances", distance_lists)


def _search_shard(block: pa.Table, shard: pa.Table, radius: float, k: int) -> pa.Table:
    hits = []
    if len(block) and len(shard):
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
        queries = PivotTable.of(block, width)
        candidates = PivotTable.of(shard, width)
        candidate_projs = candidates.projections(radius)
        query_projs = queries.projections(radius)
        query_projs[:, -2:] = query_projs[:, :-3:-1].copy()
        query_rows = zip(*queries[:3], queries.distances.T, query_projs)
        for query_id, query, squared_norm, distances, query_proj in query_rows:
            bounds = np.stack(
                [
                    candidates.upper_bounds(squared_norm, distances),
                    candidate_projs @ query_proj,
                ]
            )
            # A bound that has overflowed cannot be used for pruning.
            bounds = np.where(np.isfinite(bounds), bounds, np.inf).min(axis=0)
            bounds[candidates.ids == query_id] = -np.inf
            for vec_id, score in zip(*candidates.best(query, bounds, k)):
                overflow = int(score >= 2**63) - int(score < -(2**63))
                hits.append((query_id, vec_id, overflow, None if overflow else score))
    return pa.Table.from_struct_array(pa.array(hits, pa.struct(_HITS_SCHEMA)))
