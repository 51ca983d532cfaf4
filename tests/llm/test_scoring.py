"""Test the n-gram model against a dictionary-based reference. All texts are synthetic."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from moodmix.llm.jobs import document_scores, score_by_model, train_ngram_model
from moodmix.llm.log_bloom import (
    LogBloomFilter,
    optimal_filter_bytes,
    dequantize_levels,
    build_filter_shard,
    quantize_counts,
)
from moodmix.llm.packing import unpack_rows, pack, pack_rows, unpack
from moodmix.llm.scoring import (
    fit_ngram_model,
    load_ngram_model,
    save_ngram_model,
    score_texts,
)
from tests.llm.support import generate_text, read_rows, texts
from tests.support import (
    MULTI_PARTITION_CONF,
    stopping_after,
    collect_sorted_tuples,
    with_settings,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\v\f\r\n",
    "KA Ka ka É é",
    "a b </s> \x1c",
    "ka " * 3000,
    generate_text(30_000, 0),
]


def tokens_of(text):
    """Tokenize text with ``None`` as the end marker. The leading one ends the previous text."""
    return [None, *(text or "").encode().lower().split(), None]


def build_reference_scorer(training_texts, order=2, smoothing=8.0):
    """Build a scorer returning ``(n_tokens, n_known, base_score, score)`` with no false positives."""
    counts = Counter(
        tuple(tokens[stop - length : stop])
        for tokens in map(tokens_of, training_texts)
        for stop in range(2, len(tokens) + 1)
        for length in range(1, min(order, stop) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    n_tokens = sum(unigram_counts)
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def approximate_count(ngram):
        lower_bound = 1 << counts[tuple(ngram)].bit_length() >> 1
        return min((3 * lower_bound - 1) / 2, n_tokens) if lower_bound else 0

    def score_text(text):
        tokens, base_score, score = tokens_of(text), 0, 0
        for stop in range(2, len(tokens) + 1):
            base_score += log10((counts[(tokens[stop - 1],)] + 0.5) / smoothed_total)
            prob = (approximate_count(tokens[stop - 1 : stop]) + 0.5) / smoothed_total
            for length in range(2, min(order, stop) + 1):
                ngram = tokens[stop - length : stop]
                backoff_mass = smoothing * max(approximate_count(ngram[:-1]), 1) ** 0.75
                prob = (approximate_count(ngram) + backoff_mass * prob) / (
                    approximate_count(ngram[:-1]) + backoff_mass
                )
            score += log10(prob)
        return (
            len(tokens) - 1,
            sum((token,) in counts for token in tokens[1:]),
            base_score,
            score,
        )

    return score_text


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.5, len(keys))
    levels = quantize_counts(counts)
    bloom_filter = LogBloomFilter.of(
        [
            build_filter_shard(
                keys, levels, 1, optimal_filter_bytes(int(levels.sum()), 6), 6
            )
        ],
        [1],
        6,
    )
    level_errors = bloom_filter.levels(keys).astype(int) - levels
    assert level_errors.min() == 0 and (level_errors > 1).mean() < 0.001
    assert (level_errors > 0).mean() == pytest.approx(2**-6, rel=0.2)
    assert (bloom_filter.levels(absent_keys) > 0).mean() == pytest.approx(
        2**-6, rel=0.2
    )
    assert (np.abs(np.log2(dequantize_levels(levels) / counts)) < 0.6).all()


@pytest.mark.parametrize("dtype", [np.uint8, np.int32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_pack_unpack_round_trip(dtype, size):
    values = np.random.default_rng(2).integers(0, np.iinfo(dtype).max, size, dtype)
    assert unpack(pack(values, dtype), dtype).tolist() == values.tolist()
    tail, offsets = unpack_rows(
        pack_rows(values, np.array([0, size // 2, size, size]))[1:], dtype
    )
    assert tail.tolist() == values[size // 2 :].tolist() and list(offsets) == [
        0,
        *[len(tail)] * 2,
    ]


@pytest.mark.parametrize(
    "order, broadcast_bytes, floors",
    [
        (2, 1 << 22, {1}),
        (3, 60_000, {2, 3}),
        (1, 0, set(range(2, 20))),
        (4, 0, set(range(2, 20))),
    ],
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, order, broadcast_bytes, floors
):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(80, seed % 40) for seed in range(60)),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(80, 1),
                generate_text(80, "new"),
                generate_text(80, 1, "bb"),
            ]
        )
    ]
    rows += [(None, "ka lo"), rows[3]]
    size_options = {
        "broadcast_bytes": broadcast_bytes,
        "shard_ngrams": 40_000,
        "chunk_bytes": 2000,
    }
    with with_settings(spark, MULTI_PARTITION_CONF):
        corpus_df = texts(spark, enumerate(training_texts))
        model = fit_ngram_model(corpus_df, order=order, n_hashes=30, **size_options)
        scores = collect_sorted_tuples(
            score_texts(texts(spark, rows), model, chunk_bytes=300)
        )
    broadcast_filter = LogBloomFilter(*model.frequent.value)
    scorer = build_reference_scorer(training_texts, order)
    assert (
        len(broadcast_filter.floors) > 1
        and set(broadcast_filter.floors.tolist()) <= floors
    )
    assert len(broadcast_filter.bits) <= broadcast_bytes + len(broadcast_filter.floors)
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    assert scores == [
        pytest.approx((doc_id, *scorer(text))) for doc_id, text in expected
    ]


def test_broadcast_size_stays_constant_as_model_grows(spark):
    def measure_model_sizes(n_texts):
        corpus_df = texts(spark, [(n, generate_text(200, n)) for n in range(n_texts)])
        model = fit_ngram_model(corpus_df, broadcast_bytes=2000)
        (stored_bytes,) = model.shards.selectExpr("sum(length(rare))").first()
        return np.array([model.n_ngrams, stored_bytes, len(model.frequent.value[0])])

    ngram_ratio, storage_ratio, broadcast_ratio = measure_model_sizes(
        400
    ) / measure_model_sizes(40)
    assert ngram_ratio > 6 and storage_ratio > 6 and broadcast_ratio == 1


def test_word_order_affects_score_but_not_base_score(spark):
    rng = random.Random(4)
    phrases = [generate_text(5, seed) for seed in range(60)]
    corpus = [" ".join(rng.choices(phrases, k=12)) for _ in range(201)]
    words = corpus[-1].split()
    rows = [(0, corpus.pop()), (1, " ".join(rng.sample(words, len(words))))]
    model = fit_ngram_model(texts(spark, enumerate(corpus)))
    original, shuffled = sorted(score_texts(texts(spark, rows), model).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


def test_handles_empty_training_or_scoring_input(spark):
    empty_df = texts(spark, [])
    non_empty_df = texts(spark, [(1, "ka lo")])
    assert collect_sorted_tuples(
        score_texts(non_empty_df, fit_ngram_model(empty_df))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(empty_df, fit_ngram_model(non_empty_df)).isEmpty()


def test_empty_shard_treats_all_ngrams_as_unseen(spark):
    model = fit_ngram_model(texts(spark, [(1, "x" * 20)]), shard_ngrams=2)
    (row,) = collect_sorted_tuples(
        score_texts(texts(spark, [(2, generate_text(200, 1))]), model)
    )
    assert row == pytest.approx(
        (2, *build_reference_scorer(["x" * 20])(generate_text(200, 1)))
    )


@pytest.mark.parametrize("training", [[], EDGE_CASE_TEXTS])
def test_save_and_load_preserves_scores(spark, output_dir, training):
    size_options = {"broadcast_bytes": 5000, "shard_ngrams": 100_000}
    model = fit_ngram_model(
        texts(spark, enumerate(training)), order=3, n_hashes=5, **size_options
    )
    save_ngram_model(model, output_dir)
    loaded_model = load_ngram_model(spark, output_dir)
    documents_df = texts(spark, enumerate(EDGE_CASE_TEXTS))
    assert all(
        file.startswith(f"file://{output_dir}/")
        for file in loaded_model.shards.inputFiles()
    )
    assert loaded_model[2:] == model[2:]
    assert collect_sorted_tuples(
        score_texts(documents_df, loaded_model)
    ) == collect_sorted_tuples(score_texts(documents_df, model))


def test_partially_saved_model_cannot_be_loaded_or_overwritten(spark, output_dir):
    model = fit_ngram_model(texts(spark, [(1, "ka lo")]))
    with stopping_after(0):
        save_ngram_model(model, output_dir)
    with pytest.raises(FileNotFoundError, match="no complete model"):
        load_ngram_model(spark, output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_ngram_model(model, output_dir)


def test_scoring_job_uses_model_from_training_job(spark, tmp_path, output_dir):
    corpora = {
        "trusted": [generate_text(80, seed) for seed in range(9)],
        "crawled": [generate_text(80, 1), None],
    }
    for name, corpus in corpora.items():
        texts(spark, enumerate(corpus)).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    model_stats_df = train_ngram_model(spark, f"{tmp_path}/trusted", output_dir)
    assert collect_sorted_tuples(model_stats_df, "model", "n_tokens") == [
        (output_dir, 9 * 81)
    ]
    scores_df = score_by_model(spark, f"{tmp_path}/crawled", model=output_dir)
    expected = map(build_reference_scorer(corpora["trusted"]), corpora["crawled"])
    assert collect_sorted_tuples(scores_df, "doc_id", "score", "perplexity") == [
        pytest.approx((doc_id, score, 10 ** (-score / n_tokens)))
        for doc_id, (n_tokens, _, _, score) in enumerate(expected)
    ]


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    corpus = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [
        text for doc_id, text in corpus.items() if doc_id not in held_out_ids
    ]
    scorer = build_reference_scorer(training_texts)
    n_train_tokens = sum(len(tokens_of(text)) - 1 for text in training_texts)
    rows = document_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            n_train_tokens,
        )
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(scorer(corpus[row.doc_id]))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
