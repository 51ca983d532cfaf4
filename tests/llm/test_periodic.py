"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import hashlib
import random
import time
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmix.llm import tandems
from moodmix.llm.jobs import collapsed_documents, looping_passages
from moodmix.llm.periodic import collapse_runs, summarize_runs, find_periodic_runs
from moodmix.llm.tandems import EnhancedSuffixArray, maximal_runs
from tests.llm.support import generate_text, read_rows, texts
from tests.support import get_physical_plan, collect_sorted_tuples

SEGMENTS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 5)), max_size=6
)


def compute_expected_runs(words, min_words=6, min_repeats=4):
    """Find runs by trying every period in ascending order, keeping the smallest for each span."""
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, int(len(words) / min_repeats) + 1):
        is_match = np.concatenate(
            [[False], token_ids[period:] == token_ids[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        is_long = stops - starts + period >= max(min_words, min_repeats * period)
        for start, stop in zip(starts[is_long].tolist(), stops[is_long].tolist()):
            period_by_span.setdefault((start, stop - start + period), period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def compute_expected_report(doc_id, text):
    words = (text or "").encode().split()
    runs = compute_expected_runs(words)
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    collapsed_text = b" ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = (
        hashlib.sha256(data).hexdigest() for data in (serialized_runs, collapsed_text)
    )
    return doc_id, len(runs), *top_run_fields, *digests, len(dropped_indices)


def find_all_runs(symbols):
    starts, lengths, periods = maximal_runs(np.array([-1, *symbols, -2]))
    return list(zip((starts - 1).tolist(), lengths.tolist(), periods.tolist()))


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@given(SEGMENTS_STRATEGY)
@settings(max_examples=300, deadline=None)
def test_enhanced_suffix_array_matches_sorted_suffixes(segments):
    symbols = [
        -1,
        *(symbol for pattern, repeats in segments for symbol in pattern * repeats),
        -2,
    ]
    suffixes, ranks, lcp = EnhancedSuffixArray.of(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert ranks[suffixes].tolist() == list(range(len(symbols)))
    for prev, curr, prefix_length in zip(np.roll(suffixes, 1), suffixes, lcp):
        assert (
            symbols[prev : prev + prefix_length] == symbols[curr : curr + prefix_length]
        )
        assert symbols[prev + prefix_length] != symbols[curr + prefix_length]


@given(SEGMENTS_STRATEGY, st.integers(1, 3))
@settings(max_examples=500, deadline=None)
def test_finds_each_maximal_repetition_once(segments, n_copies):
    symbols = [
        symbol for pattern, repeats in segments for symbol in pattern * repeats
    ] * n_copies
    assert find_all_runs(symbols) == compute_expected_runs(symbols, 2, 2)


def test_small_batch_size_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tandems, "_CHECKS_AT_ONCE", 16)
    assert find_all_runs(fibonacci_word(700)) == compute_expected_runs(
        fibonacci_word(700), 2, 2
    )


def test_worst_case_sequences_run_in_subquadratic_time():
    start_time, size = time.process_time(), 100_000
    assert find_all_runs([1] * size + [0] + [1] * size + [2]) == [
        (0, size, 1),
        (size + 1, size, 1),
    ]
    assert len(find_all_runs(fibonacci_word(196_418))) == 2 * 75_025 - 3
    assert time.process_time() - start_time < 30


def test_finds_and_collapses_runs_in_simple_example(spark):
    rows = [
        (1, "go no no no no no no\tstop a b a b\n a b a b a end"),
        (2, "no no no no no No"),
    ]
    assert collect_sorted_tuples(find_periodic_runs(texts(spark, rows))) == [
        (
            1,
            18,
            12,
            [
                {"start": 1, "length": 6, "period": 1},
                {"start": 8, "length": 9, "period": 2},
            ],
            "go no stop a b end",
        ),
        (2, 6, 0, [], "no no no no no No"),
    ]


def test_edge_cases_and_nested_runs_match_brute_force(spark):
    rng = random.Random(3)
    edge_cases = [
        None,
        "",
        " \t\v\f\r\n",
        "a",
        "a a a",
        "a a a",
        "é é " * 7,
        "x\x1cy\x85 " * 6,
    ]
    nested_texts = [("a " * 6 + "b ") * 4, "a " * 8 + "a b " * 8, "a b " * 6 + "c " * 6]
    long_texts = [generate_text(4000, 1) + " " + (generate_text(900, 2) + " ") * 5]
    random_texts = [
        "".join(
            " ".join(rng.choices("ab", k=3)) * rng.randint(1, 7) + " " for _ in range(6)
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate(edge_cases + nested_texts + long_texts + random_texts),
        (None, "z " * 9),
        (9, nested_texts[1]),
    ]
    reports = summarize_runs(find_periodic_runs(texts(spark, rows))).collect()
    assert list(map(tuple, reports)) == [compute_expected_report(*row) for row in rows]
    for report, row in zip(
        reports, collapse_runs(texts(spark, rows)).collect(), strict=True
    ):
        collapsed_text = b" ".join((row.text or "").encode().split())
        assert hashlib.sha256(collapsed_text).hexdigest() == report.collapsed_sha256


def test_collapse_preserves_whitespace_and_other_columns(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "no  no\r\nno "),
        (4, generate_text(50_000, 1)),
    ]
    periodic_rows = [(5, " Menu\n\n" + "é  b\n" * 4 + "\nThe\tend.\n")] * 2
    documents_df = texts(spark, clean_rows + periodic_rows)
    collapsed_df = collapse_runs(documents_df)
    expected_df = texts(spark, clean_rows + [(5, " Menu\n\né  b\n\nThe\tend.\n")] * 2)
    assert collapsed_df.dtypes == documents_df.dtypes and collect_sorted_tuples(
        collapsed_df
    ) == collect_sorted_tuples(expected_df)
    assert collapse_runs(
        texts(spark, [])
    ).isEmpty() and "Exchange" not in get_physical_plan(collapsed_df)


def test_thresholds_are_configurable(spark):
    runs_df = find_periodic_runs(
        texts(spark, [(1, "a b a b a c c")]), min_words=2, min_repeats=2.5
    )
    assert collect_sorted_tuples(runs_df, "collapsed") == [("a b c c",)]
    with pytest.raises(ValueError):
        find_periodic_runs(texts(spark, []), min_repeats=1.5)


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    reports_df = summarize_runs(find_periodic_runs(texts(spark, [])))
    assert reports_df.isEmpty() and "Exchange" not in get_physical_plan(reports_df)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = sorted(
        compute_expected_report(row["doc_id"], row["text"]) for row in rows
    )
    assert collect_sorted_tuples(looping_passages(spark, sample_dir)) == expected


def test_collapse_job_changes_only_documents_with_runs(spark, sample_dir):
    before = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    collapsed_df = collapsed_documents(spark, sample_dir)
    after = collect_sorted_tuples(collapsed_df, "doc_id", "text", "n_chars")
    changed_ids = [(doc_id,) for doc_id, text, _ in after if text != before[doc_id]]
    assert changed_ids == collect_sorted_tuples(
        looping_passages(spark, sample_dir).filter("n_runs > 0"), "doc_id"
    )
    assert (
        changed_ids
        and len(after) == len(before)
        and all(len(text) == n for _, text, n in after)
    )
    assert get_physical_plan(collapsed_df).count("collapse(") == 1
