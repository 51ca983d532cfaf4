"""Test that pivot-based pruning scores fewer candidates without changing the top-k results."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmix.llm import search
from moodmix.llm.jobs import nearest_embeddings
from moodmix.llm.jobs_sql import NEAREST_EMBEDDINGS
from moodmix.llm.search import PivotTable, exact_top_k, quantize
from tests.llm.support import read_rows, table
from tests.support import assert_same_rows, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_expected_top_k(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in values] for vec_id, values in rows}
    hits = []
    for query_id, query in sorted(vectors.items()):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return hits


def test_job_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet")
        )
        expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    rng = random.Random(0)
    vectors = [[rng.randint(-6, 6) / 256 for _ in range(3)] for _ in range(400)]
    vectors += [[0.01, 0.0, -0.02]] * 200 + [
        [],
        [-0.001],
        [0, 0, 0, 9.0],
        [0, 0, 0, 4e6, -4e6],
    ]
    valid_rows = [(n, [float(x) for x in vector]) for n, vector in enumerate(vectors)]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [
        *valid_rows,
        *valid_rows[:9],
        *enumerate(invalid_vectors, start=1000),
        (None, [9.0]),
    ]
    vectors = quantize(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert collect_sorted_tuples(
        exact_top_k(vectors, vectors, 3, block_size=200)
    ) == compute_expected_top_k(valid_rows, 3)


def test_large_vectors_are_ranked_and_overflow_raises_only_within_top_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [9e6, 1.0]),
        (2, [1e7, 0.0]),
        (3, [1e7, 1 / 256]),
        (4, [2.0, 0.0]),
    ]
    rows += [(5, [-1e30, 0.0]), (6, [3.0, 0.0, 1e200])]
    vectors_df = quantize(table(spark, rows, EMBEDDINGS_SCHEMA))
    actual = collect_sorted_tuples(
        exact_top_k(vectors_df.filter("vec_id < 2"), vectors_df, 4)
    )
    assert actual == compute_expected_top_k(rows, 4)[:8] and actual[0] == (
        0,
        1,
        2,
        655_360_000_000,
    )
    with pytest.raises(Exception, match="query 0 does not fit 64 bits"):
        exact_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 6).collect()


def test_pivots_prune_most_candidates_in_high_dimensions(larger_dir, monkeypatch):
    def spy_on_scores(
        pivot_table, query, candidates, original_scores=PivotTable.scores
    ):
        scored_counts.append(len(candidates))
        return original_scores(pivot_table, query, candidates)

    scored_counts = []
    monkeypatch.setattr(PivotTable, "scores", spy_on_scores)
    embeddings = [row["embedding"] for row in read_rows(larger_dir, "embeddings")]
    vectors = np.floor(256 * np.array(embeddings))
    pivots = search._select_pca_pivots(vectors[:1000], 49)
    rows = pa.record_batch({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    rows = pa.Table.from_batches(search._compute_pivot_distances([rows], pivots))
    hits = search._search_shard(rows[:40], rows[40:], np.linalg.norm(pivots[-1]), 5)
    expected = -np.sort(-vectors[:40] @ vectors[40:].T)[:, :5]
    assert hits["score"].to_pylist() == expected.ravel().tolist()
    assert sum(scored_counts) < 0.3 * 40 * len(vectors)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0]), (2, [-1.0])]
    vectors_df = quantize(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert collect_sorted_tuples(exact_top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]


def test_upper_bounds_hold_and_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(0).integers(-256, 256, (2000, 4))
    distances = np.linalg.norm(vectors - vectors[:32, None], axis=2).astype(np.float32)
    pivot_table = PivotTable(
        np.arange(2000), vectors, np.square(vectors).sum(axis=1), distances
    )
    for query_id in range(100, 120):
        scores = vectors @ vectors[query_id]
        bounds = pivot_table.upper_bounds(
            pivot_table.squares[query_id], distances[:, query_id]
        )
        assert (bounds >= scores).all()
        # Corrupt the vectors that should be pruned; the result only changes if they are scored.
        should_prune = bounds < np.quantile(bounds, 0.7)
        corrupted_vectors = np.where(
            should_prune[:, None], vectors[query_id] * 99, vectors
        )
        _, top_scores = pivot_table._replace(vectors=corrupted_vectors).best(
            vectors[query_id], bounds, 5
        )
        assert list(top_scores) == sorted(scores, reverse=True)[:5]
