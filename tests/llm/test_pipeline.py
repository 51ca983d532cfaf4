"""Test that each pipeline stage removes only the expected data. All texts and credentials are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from moodmix.llm.jobs import JOBS, read_table
from moodmix.scratch import save_and_reload
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, table
from tests.support import collect_sorted_tuples

TABLES = ("documents", "benchmark", "conversations", "embeddings", "pages")


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = generate_text(30, "item")
    secret = random.Random(0).randbytes(16).hex()
    clean_texts = {n: generate_text(80, n, "aa" if n % 2 else "bb") for n in range(60)}
    dirty_texts = {
        100: None,
        101: "",
        102: generate_text(80, 1, "cc"),
        103: clean_texts[1].upper(),
        104: f"{generate_text(40, 104)} {benchmark_text}",
        105: f"{generate_text(80, 105)} password={secret}",
        106: generate_text(50_000, 106),
        107: generate_text(50_000, 106) + " ka",
        None: generate_text(80, 108),
    }
    rows = [
        (n, text, "aa" if n % 2 else "bb", f"s{n % 3}", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, None, None) for n, text in dirty_texts.items()]
    documents_df = table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{100, 101, 102, None}, {103, 107}, {104}, set()]
    ):
        result_df = save_and_reload(stage(spark, documents_df, str(tmp_path)))
        assert result_df.dtypes == documents_df.dtypes
        expected = [
            row
            for row in collect_sorted_tuples(documents_df, "doc_id")
            if row[0] not in dropped_ids
        ]
        if name == "simhash_near_dedup":
            expected.remove((0,))
        assert collect_sorted_tuples(result_df, "doc_id") == expected
        documents_df = result_df
    redacted = dirty_texts[105].replace(secret, "[REDACTED]")
    expected = {**clean_texts, 105: redacted, 106: dirty_texts[106]}
    assert collect_sorted_tuples(documents_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, None if doc_id == 106 else len(text))
        for doc_id, text in expected.items()
    ]
    slices = collect_sorted_tuples(
        mix_stage(spark, documents_df, str(tmp_path)), "doc_id", "text"
    )
    assert all(text in expected[doc_id] for doc_id, text in slices)
    n_words = sum(len(text.split()) for text in expected.values())
    assert sum(len(text.split()) for _, text in slices) == pytest.approx(
        n_words, rel=0.01
    )


def test_language_filter_warns_and_keeps_texts_when_corpus_is_unlabelled(spark, caplog):
    rows = [
        (n, text, None, "s", 0)
        for n, text in enumerate([generate_text(9, 1), None, "42", "Ж"])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert (
        collect_sorted_tuples(filtered_df, "doc_id") == [(0,), (3,)]
        and "No text is labelled" in caplog.text
    )


def test_redaction_preserves_n_chars_of_already_redacted_text(spark):
    rows = [(1, "token = [REDACTED]", None, None, 99), (2, None, None, None, None)] * 2
    redacted_df = corpus_pipeline.redact_credentials(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert collect_sorted_tuples(
        redacted_df, "doc_id", "text", "lang", "source", "n_chars"
    ) == sorted(rows)


def test_pipeline_and_all_jobs_handle_empty_tables(spark, sample_dir, tmp_path):
    for name in TABLES:
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    jobs = [corpus_pipeline.run, *JOBS]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        assert list(results) == [[]] * len(jobs)
