"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from moodmix.llm.jobs import near_duplicate_groups
from moodmix.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.support import generate_text, read_rows, table, texts
from tests.support import collect_sorted_tuples


def compute_expected_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def compute_expected_groups(rows):
    fingerprints = [
        (doc_id, compute_expected_fingerprint(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    groups = {index: {index} for index in range(len(fingerprints))}
    for left, right in combinations(groups, 2):
        if (fingerprints[left][1] ^ fingerprints[right][1]).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (*row, min(fingerprints[i][0] for i in groups[n]))
        for n, row in enumerate(fingerprints)
    )


def collect_groups(spark, rows):
    group_rows = collect_sorted_tuples(
        simhash_groups(texts(spark, rows)), "doc_id", "fingerprint", "component_id"
    )
    return [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in group_rows
    ]


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_expected_groups(rows)
    ]
    assert collect_sorted_tuples(near_duplicate_groups(spark, sample_dir)) == expected


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(2400, 0).split()
    rows = [
        (-start, " ".join(words[start : start + 2000])) for start in range(0, 120, 2)
    ]
    actual = collect_groups(spark, rows)
    assert actual == compute_expected_groups(rows)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(actual, 2)
    )


def test_handles_edge_case_texts(spark):
    long_text = generate_text(60_000, 1)
    edge_cases = [
        None,
        "",
        " \t\x0b\n",
        "One",
        "one",
        "a\u00a0b c",
        "É b",
        "é b",
        "a b c d",
        long_text,
    ]
    rows = [*enumerate([*edge_cases, long_text + " more"]), (3, "One"), (None, "no id")]
    assert collect_groups(spark, rows) == compute_expected_groups(rows)


@pytest.mark.parametrize("max_distance, bucket_size", [(0, 1), (2, 24), (3, 1000)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    flip_masks = [1 << bit for bit in [0, 63, *rng.sample(range(1, 63), 12)]]
    fingerprints = {
        (0x5EED << 40 ^ sum(rng.sample(flip_masks, rng.randint(0, 5))))
        for _ in range(400)
    }
    fingerprints = sorted(fingerprint - 2**63 for fingerprint in fingerprints)
    expected = {
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    }
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints), "fingerprint bigint"
    ).coalesce(1)
    assert (
        set(
            collect_sorted_tuples(
                find_near_duplicate_pairs(fingerprints_df, max_distance, bucket_size)
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_rows_or_ids(spark):
    rows = [
        (5, "a b c", "x"),
        (5, generate_text(20, 2), "x"),
        (7, generate_text(20, 1), None),
        (None, "a b c", ""),
    ]
    rows += [
        (2, "A  B C", "y"),
        (2, "A  B C", "x"),
        (2, "A  B C", "x"),
        *[(8, None, None)] * 2,
    ]
    documents_df = table(spark, rows, "doc_id bigint, text string, source string")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "source") == [
        rows[n] for n in (5, 1, 2, 7, 3)
    ]
