"""Test that source mixing is deterministic and meets its targets in whole blocks per shard."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmix.llm.apportionment import allocate_with_caps, sainte_lague, permute_indices
from moodmix.llm.jobs import source_mix
from moodmix.llm.mixing import plan_mix
from tests.llm.support import read_rows, table
from tests.support import MULTI_PARTITION_CONF, collect_sorted_tuples, with_settings

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{position}" for position in range(n_words))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 25)), max_size=6),
    st.integers(0, 80),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(parties, n_seats):
    seats = [0] * len(parties)
    for _ in range(n_seats):
        if eligible := [n for n, (_, limit) in enumerate(parties) if seats[n] < limit]:
            seats[max(eligible, key=lambda n: parties[n][0] / (2 * seats[n] + 1))] += 1
    votes, limits = np.array(parties, int).reshape(-1, 2).T
    assert list(sainte_lague(votes.astype(float), n_seats, limits)) == seats


def test_excess_over_caps_is_redistributed_iteratively():
    weights = np.array([5.0, 2, 1, 1, 0])
    assert list(allocate_with_caps(90, weights, np.array([6, 30, 99, 99, 99]))) == [
        6,
        30,
        27,
        27,
        0,
    ]
    assert list(allocate_with_caps(90, weights, np.array([1, 2, 3, 0, 9]))) == [
        1,
        2,
        3,
        0,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    perm_a, perm_b = (
        permute_indices(np.arange(size), np.full(size, size), np.full(size, k))
        for k in (1, -2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 16 or list(perm_a) != list(perm_b)


def test_job_meets_targets_within_rounding_regardless_of_partitioning(
    spark, sample_dir
):
    rows = collect_sorted_tuples(source_mix(spark, sample_dir))
    doc_sizes = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    sampled_counts, targets = Counter(), {}
    for doc_id, size, source_size, target, n_words, source in rows:
        assert (
            size == doc_sizes[doc_id]
            and 0 <= n_words <= 3 * size
            and target <= 3 * source_size
        )
        sampled_counts[source] += n_words
        targets[source] = target
    assert len(rows) == len(doc_sizes) and sum(targets.values()) == pytest.approx(
        sum(doc_sizes.values())
    )
    assert targets["src0"] / 5 == pytest.approx(targets["src1"] / 2) == targets["src10"]
    assert sampled_counts == pytest.approx(targets, abs=0.5)
    with with_settings(spark, MULTI_PARTITION_CONF):
        assert collect_sorted_tuples(source_mix(spark, sample_dir)) == rows


def test_shards_meet_quotas_with_equal_blocks_and_sample_words_evenly(spark):
    rows = [
        (n, "big" if n % 4 else "small", make_numbered_words(n, 100 + n))
        for n in range(80)
    ]
    documents_df = table(
        spark, [*rows, (99, "unlisted", "never taken")], DOCUMENTS_SCHEMA
    )
    mix = plan_mix(
        documents_df, {"big": 2, "small": 3}, block_words=16, shard_blocks=50, seed=1
    )
    *full_shard_quotas, _, _ = collect_sorted_tuples(mix.quotas)
    assert {row[1:] for row in full_shard_quotas} == {("big", 20), ("small", 30)}

    block_sizes = Counter()
    word_counts = defaultdict(Counter)
    for row in mix.texts(documents_df).collect():
        words = row.text.split()
        assert words == [f"{row.doc_id}:{row.first_word + n}" for n in range(row.taken)]
        block_sizes[row.shard, row.source, row.block] += len(words)
        word_counts[row.source].update(words)
    targets = dict(
        collect_sorted_tuples(mix.documents.filter("target > 0"), "source", "target")
    )
    partial_blocks = {
        (source, size) for (_, source, _), size in block_sizes.items() if size != 16
    }
    assert partial_blocks <= {
        (source, round(target) % 16) for source, target in targets.items()
    }
    assert sum(size != 16 for size in block_sizes.values()) == len(partial_blocks)
    assert Counter(key[:2] for key in block_sizes) == {
        row[:2]: row[2] for row in collect_sorted_tuples(mix.quotas)
    }
    assert {source: set(counts.values()) for source, counts in word_counts.items()} == {
        "big": {1},
        "small": {2, 3},
    }


def test_quotas_and_word_counts_match_sequential_apportionment_with_tiny_sources(spark):
    sizes = {"a": 9000, "b": 3, "c": 700, "d": 130, "e": 4000, "f": 45}
    weights = {"a": 5, "b": 2, "c": 3, "d": 0.2, "e": 1, "f": 0.05}
    rows = [
        (n, source, make_numbered_words(n, size))
        for n, (source, size) in enumerate(sizes.items())
    ]
    mix = plan_mix(
        table(spark, rows, DOCUMENTS_SCHEMA), weights, block_words=100, shard_blocks=16
    )

    targets = {source: 3 * sizes[source] for source in "bc"}
    remaining = sum(sizes.values()) - sum(targets.values())
    targets |= {
        source: remaining * weights[source] / sum(map(weights.get, "adef"))
        for source in "adef"
    }
    block_counts = Counter()
    quotas = Counter()
    word_counts = Counter()
    while below_target := [
        source
        for source in sizes
        if 100 * block_counts[source] < round(targets[source])
    ]:
        source = max(
            below_target,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        quotas[block_counts.total() // 16, source] += 1
        word_counts[block_counts.total() // 16, source] += min(
            100, round(targets[source]) - 100 * block_counts[source]
        )
        block_counts[source] += 1
    assert {row[:2]: row[2] for row in collect_sorted_tuples(mix.quotas)} == quotas
    sampled_counts_df = (
        mix.slices.join(mix.documents, "doc_id").groupBy("shard", "source").sum("taken")
    )
    assert {
        row[:2]: row[2] for row in collect_sorted_tuples(sampled_counts_df)
    } == word_counts and mix.block_words == 100


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "B", "x\ty"),
        (1, "B", "x\ty"),
        (2, "a", None),
        (3, "a", " "),
        (None, "a", "z"),
    ]
    rows += [
        (4, "é", make_numbered_words(4, 12)),
        (5, None, "a\u00a0b"),
        (6, "😀", "one"),
    ]
    results = collect_sorted_tuples(
        plan_mix(table(spark, rows, DOCUMENTS_SCHEMA), [5, 2, 1]).taken_per_document()
    )
    assert results == [
        (1, 2, 2, 6.0, 6, "B"),
        (2, 0, 0, 0.0, 0, "a"),
        (3, 0, 0, 0.0, 0, "a"),
        (4, 12, 12, 4.0, 4, "é"),
        (5, 1, 1, 3.0, 3, None),
        (6, 1, 1, 3.0, 3, "😀"),
    ]


def test_long_document_is_partially_sampled_alongside_tiny_source(spark):
    rows = [(1, "a", "one two"), (2, "b", make_numbered_words(2, 200_000))]
    mix = plan_mix(table(spark, rows, DOCUMENTS_SCHEMA), [1], share=0.5)
    (tiny_doc_words,), (long_doc_words,) = collect_sorted_tuples(
        mix.taken_per_document(), "taken"
    )
    assert tiny_doc_words == 6 and long_doc_words == 99_995
