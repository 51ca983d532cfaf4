"""Apply filtering and deduplication decisions to full document rows.

The texts are shuffled only if the set of ids to drop is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

from moodmix.operators.joins import materialize_for_joins
from moodmix.scratch import save_and_reload


def text_variant_hash(text: Column) -> Column:
    """Return a hash that distinguishes texts sharing an id. Null is treated as empty."""
    return xxhash64(coalesce(text.cast("string"), lit("")))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``exclusions``, with all their columns."""
    ids = materialize_for_joins(exclusions.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and ``variant`` marked ``is_kept``, given one decision per row.

    If duplicates differ in another column, the row whose JSON sorts first is kept. Rows with a
    null id are always kept.
    """

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = materialize_for_joins(keys.select("doc_id", "variant"))
        same_id = documents["doc_id"] == keys["doc_id"]
        return documents.join(keys, same_id & (variant == keys["variant"]), how)

    variant = text_variant_hash(col("text"))
    decision_counts = decisions.groupBy("doc_id", "variant", "is_kept").count()
    affected_keys = save_and_reload(decision_counts.filter("NOT is_kept OR count > 1"))
    deduplicated = (
        join_documents(affected_keys.filter("is_kept"), "left_semi")
        .select("doc_id", variant.alias("variant"), struct("*").alias("whole"))
        .groupBy("doc_id", "variant")
        .agg(min_by("whole", to_json("whole")).alias("whole"))
    )
    return join_documents(affected_keys, "left_anti").union(
        deduplicated.select("whole.*")
    )
