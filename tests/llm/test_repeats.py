"""Test substring deduplication against a brute-force sliding window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmix.llm.batches import rebatch_by_key
from moodmix.llm.jobs import repeated_passages
from moodmix.llm.repeats import remove_duplicate_substrings
from moodmix.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.support import generate_text, read_rows, texts
from tests.support import collect_sorted_tuples


def compute_expected_removals(rows, window_size, keep_first):
    """Return (doc_id, size in bytes, retained bytes, removed span count) for each document."""
    documents = [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)]

    def hash_windows(data):
        return (
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        )

    counts = Counter(
        window_hash for _, data in documents for window_hash in hash_windows(data)
    )
    seen, result = set(), []
    for doc_id, data in documents:
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1 and (window_hash in seen or not keep_first):
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window_hash)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                sum(flag for flag, _ in groupby(removal_mask)),
            )
        )
    return result


def collect_removals(spark, rows, **options):
    deduplicated_df = remove_duplicate_substrings(texts(spark, rows), **options)
    return collect_sorted_tuples(
        deduplicated_df.selectExpr("doc_id", "n_bytes", "kept", "size(spans)")
    )


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp = sort_suffixes(data, np.arange(len(text)), len(text))
    assert [text[start:] for start in suffix_array] == sorted(
        text[start:] for start in suffix_array
    )
    for start, length, source_rank in zip(
        suffix_array, *longest_previous_factors(suffix_array, lcp)
    ):
        match_lengths = [
            len(commonprefix([text[start:], text[prev_start:]]))
            for prev_start in range(start)
        ]
        assert length == max(match_lengths, default=0)
        assert length == 0 or match_lengths[suffix_array[source_rank]] == length


@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = [
        pa.record_batch({"k": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, retained_bytes, n_spans in compute_expected_removals(
            rows, 200, keep_first=False
        )
    ]
    assert collect_sorted_tuples(repeated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_skewed_keys_and_edge_case_texts(spark, keep_first):
    passage = generate_text(80, "shared")
    edge_cases = [
        None,
        "",
        "x" * 200,
        "y" * 201,
        "ab" * 3000,
        "é" * 150,
        generate_text(30_000, 1) + passage,
    ]
    partial_matches = [
        generate_text(40, 2) + passage[:150],
        passage[150:300] + generate_text(40, 3),
    ]
    embedded_matches = [
        generate_text(9, n % 20) + passage[: 185 + n] + generate_text(9, -n)
        for n in range(40)
    ]
    rows = list(
        enumerate(
            [
                *edge_cases,
                *partial_matches,
                *embedded_matches,
                *[generate_text(60, "copy")] * 30,
            ]
        )
    )
    actual = collect_removals(spark, rows, keep_first=keep_first, bucket_runs=12)
    assert actual == compute_expected_removals(rows, 200, keep_first)


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_short_strings_over_binary_alphabet_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(40)]
    assert collect_removals(
        spark, rows, min_bytes=min_bytes
    ) == compute_expected_removals(rows, min_bytes, keep_first=True)


def test_handles_duplicate_rows_duplicate_ids_and_split_utf8_characters(spark):
    rows = [(1, "abcdä"), (1, "abcdä"), (2, "abcdö!"), (2, "wxyz"), (None, "wxyz")]
    actual = collect_sorted_tuples(
        remove_duplicate_substrings(texts(spark, rows), min_bytes=4), "doc_id", "text"
    )
    assert actual == [(1, "abcdä"), (1, "abcdä"), (2, "wxyz"), (2, "\ufffd!")]
