"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit
blocks, so only those that share a block are compared (Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling", 2007). Oversized buckets are split recursively by applying the
same principle to the unmasked bits. No pairs are missed, and splitting terminates because the
number of unmasked bits limits the number of distinct fingerprints in a bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from moodmix.llm.batches import split_batches
from moodmix.llm.selection import deduplicate_documents, text_variant_hash
from moodmix.llm.staging import stage
from moodmix.operators.graph import connected_components
from moodmix.operators.joins import join_lookup
from moodmix.scratch import save_and_reload

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_BUCKET_KEY = ["mask", "block"]


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns the rows of ``compute_fingerprints`` with ``component_id``, the smallest ``doc_id`` in
    the connected component, and ``is_kept``, which is true for one text variant of that id.
    Fingerprints are deduplicated before the search. ``bucket_size`` limits how many fingerprints
    are compared pairwise and does not affect the result. Empty input gives an empty result.
    """
    fingerprints = stage(compute_fingerprints(documents, shingle_words))
    doc_key = struct("doc_id", "variant")
    distinct_fingerprints = save_and_reload(
        fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )
    edges = find_near_duplicate_pairs(distinct_fingerprints, max_distance, bucket_size)
    roots = connected_components(edges, "one", "other").toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_docs = components.groupBy("root").agg(F.min("first").alias("keeper"))
    canonical_lookup = join_lookup(components, canonical_docs, ["root"]).select(
        "fingerprint", "keeper"
    )
    return join_lookup(fingerprints, canonical_lookup, ["fingerprint"]).select(
        *fingerprints.columns,
        col("keeper.doc_id").alias("component_id"),
        (doc_key == col("keeper")).alias("is_kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``simhash_groups``.

    A single row with the smallest id is kept, even if that row or id is duplicated. Rows with a
    null id are always kept.
    """
    return deduplicate_documents(documents, simhash_groups(documents, **options))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, text ``variant`` and 64-bit ``fingerprint`` for rows with a non-null id.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, including duplicates. A text shorter than one shingle is
    treated as a single shingle, null or blank text has fingerprint 0, and long texts are not
    truncated. Other columns are ignored.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS data"
    )
    texts = texts.filter("doc_id IS NOT NULL").withColumn(
        "variant", text_variant_hash(col("data"))
    )
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "doc_id bigint, variant bigint, fingerprint bigint",
    )


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return pairs ``one < other`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair appears once for each bucket that contains both values.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, nor bucket_size under 2 to its power"
        )
    pending = distinct_fingerprints.selectExpr("fingerprint", "0L AS mask")
    pair_dfs = []
    masks = {0}
    while True:
        extended_masks = {mask: _extend_mask(mask, max_distance + 1) for mask in masks}
        bucketed = _assign_buckets(pending, extended_masks)
        oversized = save_and_reload(
            bucketed.groupBy(*_BUCKET_KEY)
            .count()
            .filter(col("count") > bucket_size)
            .drop("count")
        )
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}
        if not masks:
            return reduce(
                DataFrame.unionByName,
                pair_dfs,
                _verify_candidate_pairs(bucketed, max_distance),
            )
        pair_dfs.append(
            _verify_candidate_pairs(
                join_lookup(bucketed, oversized, _BUCKET_KEY, "left_anti"), max_distance
            )
        )
        pending = join_lookup(bucketed, oversized, _BUCKET_KEY, "left_semi").select(
            "fingerprint", "mask"
        )
        pending = save_and_reload(pending)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Partition the unmasked bits into ``n_blocks`` blocks and return ``mask`` extended by each."""
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    bit_values = [-(1 << 63) if bit == 63 else 1 << bit for bit in unmasked_bits]
    return [mask | sum(bit_values[block::n_blocks]) for block in range(n_blocks)]


def _assign_buckets(
    fingerprints: DataFrame, extended_masks: dict[int, list[int]]
) -> DataFrame:
    cases = " ".join(
        f"WHEN {mask}L THEN array({', '.join(f'{extended}L' for extended in masks)})"
        for mask, masks in extended_masks.items()
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(CASE mask {cases} END) AS mask"
    )
    # Deduplicate, since different masks can extend to the same mask.
    bucketed = bucketed.distinct() if len(extended_masks) > 1 else bucketed
    return bucketed.withColumn("block", expr("fingerprint & mask"))


def _verify_candidate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        bucketed.withColumnRenamed("fingerprint", name) for name in ("one", "other")
    )
    is_match = f"one < other AND bit_count(one ^ other) <= {int(max_distance)}"
    return (
        left.join(right.hint("merge"), _BUCKET_KEY)
        .filter(is_match)
        .select("one", "other")
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", 1 << 22):
        fingerprints = b"".join(
            _fingerprint(text, shingle_words) for text in batch["data"].to_pylist()
        )
        column = pa.array(np.frombuffer(fingerprints, np.int64))
        yield batch.drop_columns("data").append_column("fingerprint", column)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_weights > 0).tobytes()
