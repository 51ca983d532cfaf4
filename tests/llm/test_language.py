"""Test language identification on held-out texts and rejection of unknown languages."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from moodmix.llm.jobs import document_languages
from moodmix.llm.language import (
    fit_languages,
    identify_languages,
    assign_nearest_centroids,
)
from moodmix.llm.ngrams import count_ngrams
from tests.llm.support import generate_text, read_rows, table, texts
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELLED_DOCUMENTS = [
    (n, generate_text(60, n, lang), lang) for n, lang in enumerate(["aa", "bb"] * 40)
]


def test_job_has_high_held_out_accuracy_and_low_rejection_rate(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.005


def test_handles_unknown_languages_and_edge_case_rows(spark):
    cases = [
        (generate_text(70, 1, "bb").upper(), "bb", False),
        (generate_text(100_000, 2, "aa"), "aa", False),
        ("kalomi", "aa", False),
        (generate_text(70, 3, "cc"), None, True),
        ("Ж", None, True),
        *[(text, "und", True) for text in (None, "", " 12 + 3 \u0301😀")],
    ]
    # These rows are mislabelled. The label must not leak into training or affect their predictions.
    rows = [(1000 + n, case[0], "cc") for n, case in enumerate(cases)]
    rows += [(None, cases[0][0], None)] * 2
    predictions = identify_languages(
        table(spark, LABELLED_DOCUMENTS + rows, DOCUMENTS_SCHEMA), col("doc_id") < 1000
    )
    predictions = collect_sorted_tuples(predictions)[len(LABELLED_DOCUMENTS) :]
    for (_, lang, score, rejected), case in zip(
        predictions, [*cases, cases[0], cases[0]], strict=True
    ):
        assert lang in ([case[1]] if case[1] else ["aa", "bb"]) and rejected == case[2]
        assert lang != "und" or score == 0


@pytest.mark.parametrize("n_texts", [1, 9, 10])
def test_rejects_unknown_language_with_few_training_examples(spark, n_texts):
    train_df = table(spark, LABELLED_DOCUMENTS[::2][:n_texts], DOCUMENTS_SCHEMA)
    rows = [
        (1, generate_text(60, -1), None),
        (2, generate_text(8, -2), None),
        (3, generate_text(60, -3, "cc"), None),
    ]
    predictions_df = identify_languages(
        table(spark, rows, DOCUMENTS_SCHEMA), examples=train_df
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "rejected") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_scores_and_rejections_match_reference_implementation(spark):
    def count_char_ngrams(text):
        spans = (
            (offset, offset + size)
            for size in (1, 2, 3)
            for offset in range(len(text) + 3 - size)
        )
        return Counter(f" {text} "[start:stop] for start, stop in spans) - Counter(
            {" ": 10**9}
        )

    def l2_normalize(weights):
        norm = math.hypot(*weights.values())
        return Counter({ngram: weight / norm for ngram, weight in weights.items()})

    def compute_tfidf(text):
        idf = {
            ngram: 1 + math.log(61 / (1 + doc_freq[ngram]))
            for ngram in count_char_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(n)) * idf[ngram]
                for ngram, n in count_char_ngrams(text).items()
            }
        )

    def find_nearest_centroid(text):
        features = compute_tfidf(text).items()
        similarities = [
            (sum(x * centroids[lang][ngram] for ngram, x in features), lang)
            for lang in centroids
        ]
        return *max(similarities), len(features).bit_length()

    def compute_rejection_threshold(lang, length_class):
        samples = [
            (score, length_class - train_class)
            for score, lang_pred, train_class in train_predictions
            if lang_pred == lang
        ]
        scores, class_diffs = np.array(samples).T
        weights = 10 * 32 ** -abs(class_diffs) / (32 ** -abs(class_diffs)).sum() + (
            class_diffs == 0
        )
        expected = scores * 2 ** (class_diffs.clip(max=0) / 2)
        mean = np.average(expected, weights=weights)
        stddev = np.average((expected - mean) ** 2, weights=weights) ** 0.5
        return (mean - max(4 * stddev, 0.35 * mean)) * len(samples) / (len(samples) + 2)

    train_rows = [
        (n, generate_text(4 + 2 * n, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    doc_freq = Counter(
        ngram for _, text, _ in train_rows for ngram in count_char_ngrams(text)
    )
    centroids = {
        lang: l2_normalize(
            sum(
                (compute_tfidf(text) for _, text, label in train_rows if label == lang),
                Counter(),
            )
        )
        for lang in ("aa", "bb")
    }
    train_predictions = [find_nearest_centroid(text) for _, text, _ in train_rows]
    mixed_rows = [
        (
            100 * n_known + n_unknown,
            f"{generate_text(n_known, n_known)} {generate_text(n_unknown, n_unknown, 'cc')}",
            None,
        )
        for n_known in (2, 10, 40, 300)
        for n_unknown in (1, 5, 20, 90)
    ]
    predictions = collect_sorted_tuples(
        identify_languages(
            table(spark, train_rows + mixed_rows, DOCUMENTS_SCHEMA), centroids=1
        )
    )
    for (_, text, _), row in zip(train_rows + mixed_rows, predictions, strict=True):
        score, lang, length_class = find_nearest_centroid(text)
        # The operator hashes its n-grams, so allow a small tolerance for hash collisions.
        assert row[1:] == (
            lang,
            pytest.approx(score, abs=0.02),
            score <= compute_rejection_threshold(lang, length_class),
        )
    assert 4 < sum(row[3] for row in predictions) < 14


def test_predicts_undetermined_without_labelled_text(spark):
    predictions_df = identify_languages(
        table(spark, [(1, "some text", None), (2, None, "aa")], DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_tuples(predictions_df) == [
        (1, "und", 0.0, True),
        (2, "und", 0.0, True),
    ]


def test_fits_centroid_per_spelling_variant_and_breaks_ties_by_name(spark):
    rows = [(n, text, "both") for n, text, _ in LABELLED_DOCUMENTS] + [
        (0, "qué", "y"),
        (0, "qué", "x"),
    ]
    train_df = table(spark, rows, DOCUMENTS_SCHEMA)
    test_df = texts(
        spark,
        [
            (1, generate_text(200, -1, "aa")),
            (2, generate_text(200, -1, "bb")),
            (3, "qué"),
        ],
    )
    models = (
        fit_languages(train_df, centroids=n_centroids, sample_size=30)
        for n_centroids in (1, 4)
    )
    columns = ("doc_id", "lang_pred", "score")
    single_centroid_rows, multi_centroid_rows = (
        collect_sorted_tuples(assign_nearest_centroids(test_df, m), *columns)
        for m in models
    )
    assert [row[1] for row in multi_centroid_rows] == ["both", "both", "x"]
    assert all(
        multi[2] > single[2] + 0.1
        for multi, single in zip(multi_centroid_rows[:2], single_centroid_rows)
    )


def test_rejects_model_exceeding_centroid_limit(spark):
    with pytest.raises(ValueError, match="centroids"):
        fit_languages(
            table(spark, LABELLED_DOCUMENTS, DOCUMENTS_SCHEMA), centroids=1000
        )


def test_ngram_counts_are_independent_of_other_rows_in_batch():
    batch_counts = count_ngrams(pa.array(["xyz", None, "Ab, ab", "", "q"]))
    single_counts = count_ngrams(pa.array(["ab ab!"]))
    row_slice = slice(*batch_counts.offsets[2:4])
    assert list(batch_counts.features[row_slice]) == list(single_counts.features)
    assert sorted(batch_counts.weights[row_slice]) == [1] + [2] * 7
