"""Jobs that run each corpus operator with default settings on the tables of an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, lower, lpad

from moodmix.llm.chat import format_chats, compute_chat_digests
from moodmix.llm.decontamination import find_contamination
from moodmix.llm.language import identify_languages
from moodmix.llm.mixing import plan_mix
from moodmix.llm.periodic import collapse_runs, summarize_runs, find_periodic_runs
from moodmix.llm.repair import (
    repair_conversations,
    extract_repaired_turns,
    report_repairs,
)
from moodmix.llm.repeats import remove_duplicate_substrings
from moodmix.llm.scoring import (
    fit_ngram_model,
    load_ngram_model,
    save_ngram_model,
    score_texts,
)
from moodmix.llm.search import exact_top_k, quantize
from moodmix.llm.secret_scan import fit_scanner, scan_secrets
from moodmix.llm.simhash import simhash_groups
from moodmix.llm.urls import RULES_SCHEMA, filter_urls
from moodmix.llm.warc import read_warc, write_warc
from moodmix.operators.joins import join_lookup
from moodmix.scratch import make_scratch_path, save_and_reload

SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    return spark.createDataFrame(list(URL_RULES), RULES_SCHEMA)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash_groups(
        read_table(spark, input_dir, "documents"), **SIMHASH_OPTIONS
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(
    spark: SparkSession, input_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Report per-document statistics after removing all occurrences of duplicate substrings."""
    documents = read_table(spark, input_dir, "documents")
    return remove_duplicate_substrings(
        documents, min_bytes=min_bytes, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation for training, then hash the re-parsed turns and loss-span text."""
    return compute_chat_digests(
        format_chats(read_table(spark, input_dir, "conversations"))
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbours by inner product for ids divisible by ``query_every``."""
    vectors = quantize(read_table(spark, input_dir, "embeddings"))
    return exact_top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def leaked_secrets(
    spark: SparkSession, input_dir: str, *, findings: str | None = None
) -> DataFrame:
    """Scan each document for credentials and report their locations.

    ``findings`` names a table of labelled training examples with the columns ``path``,
    ``before``, ``value``, ``after`` and ``is_secret``.
    """
    documents = read_table(spark, input_dir, "documents")
    labelled = read_table(spark, input_dir, findings) if findings else None
    return scan_secrets(documents, fit_scanner(documents, labelled))


def benchmark_leaks(
    spark: SparkSession, input_dir: str, *, min_coverage: float = 0.5
) -> DataFrame:
    """Check each document for benchmark contamination, including reordered passages."""
    documents, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items, min_coverage=min_coverage)


def archive_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    captured_at: str | None = None,
) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, and list the records read back.

    A revisit record reports the size and digest of the payload it ``refers_to``. ``captured_at``
    names a timestamp column to use as the record date instead of the current time.
    """
    warc_dir = output_dir or make_scratch_path(spark)
    index = write_warc(
        read_table(spark, input_dir, "pages"), warc_dir, captured_at=captured_at
    )
    records = read_warc(index, warc_dir).selectExpr(
        "*", "bigint(length(payload)) AS payload_bytes"
    )
    records = save_and_reload(records.drop("payload", "url"))
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved = join_lookup(revisits, originals.distinct(), ["refers_to_record"])
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(
    spark: SparkSession, input_dir: str, *, redirects: str | None = None
) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, also blocking aliases of blocked URLs.

    ``redirects`` names a crawler table of (url, target) to follow along with the pages' own links.
    """
    redirects_df = read_table(spark, input_dir, redirects) if redirects else None
    return filter_urls(
        read_table(spark, input_dir, "pages"), url_rules(spark), redirects_df
    )


def source_mix(spark: SparkSession, input_dir: str, *, seed: int = 0) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    documents = read_table(spark, input_dir, "documents")
    return plan_mix(documents, SOURCE_WEIGHTS, seed=seed).taken_per_document()


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of the documents ``held_out`` from training."""
    held_out = expr("crc32(binary(string(doc_id))) % 5 = 0")
    predicted = identify_languages(read_table(spark, input_dir, "documents"), ~held_out)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def conversation_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each conversation's defects and the minimum-cost edits that repair it."""
    return report_repairs(
        repair_conversations(read_table(spark, input_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the conversations with minimum-cost edits applied and turns renumbered."""
    return extract_repaired_turns(
        repair_conversations(read_table(spark, input_dir, "conversations"))
    )


def document_scores(
    spark: SparkSession, input_dir: str, *, order: int = 2
) -> DataFrame:
    """Score each document with an n-gram model trained on the corpus, with 20% ``held_out``."""
    held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 1")
    documents = read_table(spark, input_dir, "documents")
    model = fit_ngram_model(documents.filter(~held_out), order=order)
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def train_ngram_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    order: int = 2,
) -> DataFrame:
    """Fit an n-gram model on all documents, save it to a new directory, and report its size."""
    path = output_dir or make_scratch_path(spark)
    model = fit_ngram_model(read_table(spark, input_dir, "documents"), order=order)
    save_ngram_model(model, path)
    schema = "model string, n_tokens bigint, n_types bigint, n_ngrams bigint"
    return spark.createDataFrame(
        [(path, model.n_tokens, model.n_types, model.n_ngrams)], schema
    )


def score_by_model(
    spark: SparkSession, input_dir: str, *, model: str | None = None
) -> DataFrame:
    """Score each document with a saved n-gram model and add its per-token ``perplexity``.

    ``model`` is the output directory of ``train_ngram_model``; defaults to ``<input_dir>/model``.
    """
    ngram_model = load_ngram_model(spark, model or f"{input_dir}/model")
    scores = score_texts(read_table(spark, input_dir, "documents"), ngram_model)
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def looping_passages(
    spark: SparkSession, input_dir: str, *, min_words: int = 6, min_repeats: float = 4
) -> DataFrame:
    """Report each document's periodic runs (consecutive repetitions of a word sequence)."""
    documents = read_table(spark, input_dir, "documents")
    return summarize_runs(
        find_periodic_runs(documents, min_words=min_words, min_repeats=min_repeats)
    )


def collapsed_documents(
    spark: SparkSession, input_dir: str, *, min_words: int = 6, min_repeats: float = 4
) -> DataFrame:
    """Collapse each periodic run in the documents to one period and recompute ``n_chars``."""
    documents = read_table(spark, input_dir, "documents")
    collapsed = collapse_runs(documents, min_words=min_words, min_repeats=min_repeats)
    return collapsed.withColumn("n_chars", length("text").cast("bigint"))


JOBS = (
    near_duplicate_groups,
    repeated_passages,
    chat_digests,
    nearest_embeddings,
    leaked_secrets,
    benchmark_leaks,
    archive_pages,
    url_verdicts,
    source_mix,
    document_languages,
    conversation_repairs,
    repaired_conversations,
    document_scores,
    looping_passages,
    collapsed_documents,
)
# The scoring job loads the model saved by the training job.
MODEL_JOBS = (train_ngram_model, score_by_model)
