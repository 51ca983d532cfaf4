"""Secret scanning: high-recall regexes find candidates, and a random forest drops false positives.

The forest and its dictionary are of bounded size, so scanning and redacting need no shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from moodmix.llm.batches import split_batches
from moodmix.llm.forest import Forest, fit_forest
from moodmix.llm.secret_examples import starter_findings
from moodmix.llm.secret_features import (
    LONGEST_WORD,
    SHORTEST_WORD,
    Candidate,
    FeatureExtractor,
    find_candidate_spans,
)
from moodmix.llm.staging import stage
from moodmix.scratch import materialize

REDACTED = "[REDACTED]"
LABELLED_FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "score": pa.float64()})
)


class Scanner(NamedTuple):
    """A trained model that classifies candidates scoring at least ``min_score`` as secrets."""

    describer: FeatureExtractor
    forest: Forest
    min_score: float = 0.5

    def find(self, texts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return each text's secret spans in order, merging any that overlap."""
        findings = defaultdict(list)
        if spans := find_candidate_spans(texts):
            rows = {row for row, _, _ in spans}
            docs_by_row = {
                row: (paths[row].as_py() or "", texts[row].as_py()) for row in rows
            }
            candidates = (
                Candidate.at(*docs_by_row[row], start, stop)
                for row, start, stop in spans
            )
            scores = self.forest.probabilities(
                self.describer.features(candidates)
            ).round(6)
            for (row, start, stop), score in zip(spans, scores):
                if score < self.min_score:
                    continue
                if findings[row] and start < findings[row][-1][1]:
                    start, prev_stop, prev_score = findings[row].pop()
                    stop, score = max(stop, prev_stop), max(score, prev_score)
                findings[row].append((start, stop, score))
        return pa.array([findings[row] for row in range(len(texts))], _FINDINGS_TYPE)

    def redact(self, texts: pa.Array, paths: pa.Array) -> pa.Array:
        """Replace each secret with ``REDACTED``, returning null for texts without secrets."""
        redacted = [None] * len(texts)
        for row, secrets in enumerate(self.find(texts, paths).to_pylist()):
            if secrets:
                text = texts[row].as_py()
                offsets = [
                    0,
                    *(secret[key] for secret in secrets for key in ("start", "stop")),
                    None,
                ]
                redacted[row] = REDACTED.join(
                    text[a:b] for a, b in zip(offsets[::2], offsets[1::2])
                )
        return pa.array(redacted, pa.string())


def fit_scanner(
    documents: DataFrame,
    findings: DataFrame | None = None,
    *,
    dictionary_size: int | None = 50_000,
    max_findings: int = 100_000,
    seed: int = 0,
) -> Scanner:
    """Train a scanner on reviewed ``findings`` (``LABELLED_FINDINGS_SCHEMA``) or synthetic ones.

    The dictionary holds the ``dictionary_size`` most frequent words in ``documents``. With ``None``
    it holds every word, and must still fit in each task's memory. The forest is trained on a seeded
    sample of at most ``max_findings`` rows. Findings with a null label or value are dropped, and if
    none remain the synthetic starter findings are used. Other nulls are treated as empty strings.
    """
    words = most_common_words(documents, dictionary_size)
    if findings is not None:
        findings = findings.where("is_secret IS NOT NULL AND value IS NOT NULL")
    if findings is None or findings.isEmpty():
        columns = list(zip(*starter_findings(words, seed=seed)))
        synthetic_findings = pa.table(columns, [*Candidate._fields, "is_secret"])
        findings = documents.sparkSession.createDataFrame(synthetic_findings)
    labelled = findings.select(
        *Candidate._fields, col("is_secret").cast("double").alias("label")
    )
    sample_key = xxhash64(*labelled.columns, lit(seed))
    sample = labelled.fillna("").orderBy(sample_key).limit(max_findings)
    extractor = FeatureExtractor(words)
    examples = sample.mapInArrow(
        partial(_extract_features, describer=extractor),
        "features array<double>, label double",
    )
    return Scanner(extractor, fit_forest(materialize(examples), seed=seed))


def scan_secrets(
    documents: DataFrame, scanner: Scanner, path_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``has_secret``, ``n_secrets`` and ``secrets`` for each input row.

    Each secret is reported as ``start`` and ``stop`` code point offsets and a ``score``, never its
    value. ``path_col`` names the column with each text's source path; null is treated as empty. Null
    or empty texts have no secrets, and long texts are not truncated. Duplicate rows are each
    reported, other columns are ignored, and empty input gives an empty result.
    """
    scanned = documents.select(
        "doc_id",
        _apply_scan_udf(scanner.find, _FINDINGS_TYPE, path_col).alias("secrets"),
    )
    return scanned.selectExpr(
        "doc_id",
        "size(secrets) > 0 AS has_secret",
        "size(secrets) AS n_secrets",
        "secrets",
    )


def redact_secrets(
    documents: DataFrame,
    scanner: Scanner,
    path_col: str = "source",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTED``, preserving all rows and columns.

    If ``length`` names a column, its character count is recomputed for redacted rows. Other rows
    are unchanged, including nulls. Duplicate rows are preserved, even very long texts are scanned
    and redacted in a single pass, and empty input gives an empty result.
    """
    redacted = _apply_scan_udf(scanner.redact, pa.string(), path_col)
    updates = {"text": redacted} | ({length: F.length(redacted)} if length else {})
    return documents.withColumns(
        {name: coalesce(expr, name) for name, expr in updates.items()}
    )


def most_common_words(documents: DataFrame, limit: int | None) -> list[str]:
    """Return the most frequent ASCII-letter words, lowercased, breaking ties alphabetically."""
    partial_counts = documents.selectExpr("string(text) AS text").mapInArrow(
        _count_words, "word string, n bigint"
    )
    totals = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    if limit is None:
        return totals.orderBy(desc("n"), "word").toArrow()["word"].to_pylist()
    # Counts fall into at most 63 log2 buckets. Only words in the highest buckets need ranking.
    bucket = floor(log2("n"))
    min_bucket = 0
    n_words = 0
    for min_bucket, bucket_size in sorted(
        totals.groupBy(bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) >= limit:
            break
    frequent = totals.where(bucket >= min_bucket)
    return (
        frequent.orderBy(desc("n"), "word").limit(limit).toArrow()["word"].to_pylist()
    )


def _apply_scan_udf(
    scan: Callable[..., pa.Array], return_type: pa.DataType, path_col: str
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def scan_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts, "path": paths})], "text", 1 << 21
        )
        return pa.concat_arrays([scan(*batch.columns) for batch in batches])

    return scan_udf(
        make_valid_utf8(col("text").cast("string")), col(path_col).cast("string")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 1 << 22):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
        words, counts = pc.value_counts(pc.ascii_trim(tokens, punctuation)).flatten()
        is_word = pc.match_substring_regex(
            words, f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
        )
        yield pa.record_batch({"word": words, "n": counts}).filter(is_word)


def _extract_features(
    batches: Iterator[pa.RecordBatch], describer: FeatureExtractor
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = zip(*(batch[name].to_pylist() for name in Candidate._fields))
        features = describer.features(candidates).tolist()
        yield pa.record_batch({"features": features, "label": batch["label"]})
