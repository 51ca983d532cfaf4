"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the input directory. Its result is
written to shared storage and read back, so a failure never recomputes more than one stage. All
stages except the last preserve their input columns, regardless of name.
Texts are never truncated, and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmix.llm.decontamination import drop_contaminated
from moodmix.llm.jobs import SIMHASH_OPTIONS, SOURCE_WEIGHTS, read_table
from moodmix.llm.language import HAS_LETTER, identify_languages
from moodmix.llm.mixing import plan_mix
from moodmix.llm.secret_scan import fit_scanner, redact_secrets
from moodmix.llm.selection import exclude_documents
from moodmix.llm.simhash import drop_near_duplicates
from moodmix.llm.staging import stage

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any language labelled in ``lang``.

    Null texts, texts without letters and rows with a null id are also dropped. A null ``lang`` only
    excludes a row from training. If no training data remains, a warning is logged and all texts
    containing a letter are kept. Rows with the same id are kept or dropped together.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    has_letter = col("text").rlike(HAS_LETTER).eqNullSafe(True)
    if docs.filter(has_letter & col("lang").isNotNull()).isEmpty():
        _log.warning("No text is labelled in lang, so none is dropped for its language")
        return exclude_documents(docs, docs.filter(~has_letter))
    return exclude_documents(docs, identify_languages(docs).filter("rejected"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to a single row with the smallest id.

    Null and blank texts form one cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, **SIMHASH_OPTIONS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item.

    Rows with null or empty text or a null id are kept. Rows with the same id are kept or dropped
    together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, keeping every row including duplicates.

    Rows with nothing to redact are unchanged, including their nulls.
    """
    return redact_secrets(docs, fit_scanner(docs), length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per text slice, with its shard and block.

    Each document is sampled zero to three times; those without words or an id are excluded. A null
    source is treated as a separate source, and duplicate rows count once.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in the input directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
