"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size blocks of words.

Each source's documents are concatenated in a seeded order, once per allowed repeat, and split into
blocks. The mix is a sequence of shards. Blocks are apportioned cumulatively over the first ``n``
shards, so every shard has integer quotas close to the weights and rounding errors never accumulate.
Each quota is then filled by seeded sampling of blocks without replacement, and a source repeats
only after all its blocks have been used. Its final block is truncated to meet its target.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle, islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    isnull,
    least,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    struct,
    xxhash64,
)

from moodmix.llm.apportionment import allocate_with_caps, sainte_lague, permute_indices
from moodmix.operators.ordered import with_running_measures, total
from moodmix.scratch import materialize, save_and_reload

MAX_SOURCES = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]*"
# ``lot`` is a document's seeded sort key within its source. It also disambiguates duplicate ids.
_DOCUMENT_KEY = ["doc_id", "lot"]


class MixPlan(NamedTuple):
    """A sampling plan for a weighted mix of sources.

    ``documents`` has each ``doc_id`` with its ``source``, ``size``, ``source_size`` and ``target``.
    ``quotas`` has the ``quota`` of blocks per ``shard`` and ``source``. Each row of ``slices``
    assigns ``taken`` words of a ``doc_id``, starting at ``first_word``, to a ``block`` of a
    ``shard``.
    """

    documents: DataFrame
    quotas: DataFrame
    slices: DataFrame
    block_words: int
    seed: int

    def taken_per_document(self) -> DataFrame:
        """Return ``documents`` with each one's sampled word count ``taken``, including repeats."""
        word_counts = self.slices.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("taken").alias("taken")
        )
        return self.documents.join(word_counts, _DOCUMENT_KEY, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return ``slices`` with their ``source`` and ``text`` from the planned ``documents``.

        Input rows are deduplicated, each text is tokenized only once however long it is, and an
        empty plan returns no rows.
        """
        slice_struct = struct("shard", "block", "first_word", "taken")
        doc_slices = self.slices.groupBy(*_DOCUMENT_KEY).agg(
            collect_list(slice_struct).alias("slices")
        )
        slice_expr = """inline(transform(slices, part -> struct(part.shard, part.block, part.first_word,
            part.taken, array_join(slice(words, part.first_word + 1, part.taken), '') AS text)))"""
        return (
            _with_random_keys(documents, self.seed)
            .join(doc_slices.hint("merge"), _DOCUMENT_KEY)
            .dropDuplicates(_DOCUMENT_KEY)
            .withColumn("words", regexp_extract_all("text", lit(_WORD + _SPACE), 0))
            .selectExpr("doc_id", "source", slice_expr)
        )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, weighted by ``source``.

    ``weights`` is either a mapping, where missing sources get weight 0, or a sequence cycled over
    all sources in code point order, nulls last. No word is used more than ``max_repeats`` times;
    a source's shortfall is redistributed among the others. Each source meets its target to the
    nearest word, in blocks of ``block_words``, of which only the last may be shorter.

    Words are split on ASCII whitespace; a null text has none and a long one spans many blocks.
    Null is treated as a separate source. Rows without an id are dropped, and the rest are
    deduplicated on id, source and text. Other columns are ignored, and empty input gives an empty
    plan. The plan is deterministic for a given seed. One row per source is held in memory, so more
    than ``MAX_SOURCES`` sources raise ``ValueError``.
    """
    spark = documents.sparkSession
    word_count = regexp_count(nvl("text", lit("")), lit(_WORD)).cast("bigint")
    doc_sizes = _with_random_keys(documents, seed).select(
        *_DOCUMENT_KEY, "source", word_count.alias("size")
    )
    doc_sizes = save_and_reload(doc_sizes.distinct())

    names, sizes = _count_source_words(doc_sizes)
    targets = allocate_with_caps(
        share * sizes.sum(), _resolve_weights(names, weights), max_repeats * sizes
    )
    rounded_targets = targets.round().astype(np.int64)
    limits = -(-rounded_targets // block_words)
    n_blocks = int(limits.sum())
    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": sizes,
            "target": targets,
            "wanted": rounded_targets,
            "n_blocks": limits,
        }
    )
    sources = broadcast(spark.createDataFrame(sources))
    enriched_docs = doc_sizes.join(sources, expr("source <=> name"))

    apportion = partial(
        _apportion,
        votes=targets,
        limits=limits,
        n_blocks=n_blocks,
        shard_blocks=shard_blocks,
    )
    quotas = spark.range(ceil(n_blocks / shard_blocks)).mapInArrow(
        apportion, "shard bigint, source_no bigint, first_seat bigint, quota bigint"
    )
    quotas = materialize(quotas).join(sources, "source_no")
    # Force a sort-merge join: Spark estimates size from the few shard rows and would broadcast.
    sampled_blocks = _choose_blocks(quotas, block_words, max_repeats, seed).hint(
        "merge"
    )
    slices = _split_into_blocks(enriched_docs, block_words, max_repeats).join(
        sampled_blocks, ["source_no", "block"]
    )
    slices = slices.filter("ahead < room").withColumn(
        "taken", expr("least(taken, room - ahead)")
    )
    return MixPlan(
        enriched_docs.select(*_DOCUMENT_KEY, "source", "size", "source_size", "target"),
        quotas.selectExpr("shard", "name AS source", "quota"),
        slices.select("shard", "block", *_DOCUMENT_KEY, "first_word", "taken"),
        block_words,
        seed,
    )


def _with_random_keys(documents: DataFrame, seed: int) -> DataFrame:
    texts = documents.selectExpr(
        "doc_id", "string(source) AS source", "string(text) AS text"
    )
    sort_key = xxhash64(lit(seed), "doc_id", isnull("source"), "source", "text")
    return texts.filter("doc_id IS NOT NULL").withColumn("lot", sort_key)


def _count_source_words(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    """Return the sorted source names and their word counts."""
    totals = (
        doc_sizes.groupBy("source")
        .sum("size")
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .sort_by("source")
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"Group the documents into at most {MAX_SOURCES} sources")
    return totals[0].to_pylist(), totals[1].to_numpy()


def _resolve_weights(
    names: list[str | None], weights: Mapping | Sequence[float]
) -> np.ndarray:
    if isinstance(weights, Mapping):
        return np.array([weights.get(name, 0) for name in names], float)
    return np.fromiter(islice(cycle(weights), len(names)), float, len(names))


def _split_into_blocks(
    enriched_docs: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Slice documents into their source's candidate blocks; ``ahead`` is the offset in a block."""
    eligible_docs = enriched_docs.filter("size > 0 AND n_blocks > 0").select(
        "source_no", *_DOCUMENT_KEY, "size", "source_size", "n_blocks"
    )
    return (
        with_running_measures(
            eligible_docs,
            ["source_no"],
            ["lot", "doc_id"],
            words_so_far=total(col("size")),
        )
        .withColumn("width", lit(block_words))
        .withColumn(
            "reach",
            expr("(n_blocks * width div source_size + 1) * source_size + width"),
        )
        .withColumn(
            "last_repeat", expr(f"least(reach div source_size, {int(max_repeats) - 1})")
        )
        .withColumn("repeat", expr("explode(sequence(0, last_repeat))"))
        .withColumn("low", expr("repeat * source_size + words_so_far - size"))
        .filter("low < reach")
        .withColumn(
            "block",
            expr("explode(sequence(low div width, (low + size - 1) div width))"),
        )
        .withColumn("first_word", expr("int(greatest(block * width - low, 0))"))
        .withColumn(
            "taken", expr("int(least((block + 1) * width - low, size)) - first_word")
        )
        .withColumn("ahead", expr("int(low + first_word - block * width)"))
        .select("source_no", "block", *_DOCUMENT_KEY, "first_word", "taken", "ahead")
    )


def _choose_blocks(
    quotas: DataFrame, block_words: int, max_repeats: int, seed: int
) -> DataFrame:
    """Sample a ``block`` for each quota slot (``seat``).

    ``room`` is the block's capacity in words, capped by the source's remaining target.
    """
    slots = quotas.selectExpr(
        "shard",
        "source_no",
        "source_size",
        "wanted",
        f"xxhash64({int(seed)}, name) AS key",
        "explode(sequence(first_seat, first_seat + quota - 1)) AS seat",
    )
    capacity = least(lit(block_words), col("wanted") - col("seat") * block_words).cast(
        "int"
    )
    sampler = partial(_sample_blocks, block_words=block_words, max_repeats=max_repeats)
    schema = "shard bigint, source_no bigint, room int, block bigint"
    return slots.withColumn("room", capacity).mapInArrow(sampler, schema)


def _apportion(
    batches: Iterator[pa.RecordBatch],
    votes: np.ndarray,
    limits: np.ndarray,
    n_blocks: int,
    shard_blocks: int,
) -> Iterator[pa.RecordBatch]:
    """Compute each shard's quotas as the difference between consecutive cumulative allocations."""
    for batch in batches:
        for shard in batch["id"].to_pylist():
            before = sainte_lague(votes, shard * shard_blocks, limits)
            after = sainte_lague(
                votes, min((shard + 1) * shard_blocks, n_blocks), limits
            )
            source_indices = np.flatnonzero(after > before)
            yield pa.record_batch(
                {
                    "shard": np.full_like(source_indices, shard),
                    "source_no": source_indices,
                    "first_seat": before[source_indices],
                    "quota": (after - before)[source_indices],
                }
            )


def _sample_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int, max_repeats: int
) -> Iterator[pa.RecordBatch]:
    """Map a source's quota slots to blocks, one repeat at a time, permuting within each repeat.

    A block belongs to the repeat it starts in. The final repeat's partial block comes last.
    """
    for batch in batches:
        slot, size, key = (
            batch[name].to_numpy() for name in ("seat", "source_size", "key")
        )
        repeat, n_full_blocks = (
            slot * block_words // size,
            max_repeats * size // block_words,
        )
        start, end = (-(-(repeat + step) * size // block_words) for step in (0, 1))
        start = np.where(slot < n_full_blocks, start, slot)
        n_choices = np.maximum(np.minimum(end, n_full_blocks) - start, 1)
        block = start + permute_indices(slot - start, n_choices, key ^ repeat)
        yield batch.select(["shard", "source_no", "room"]).append_column(
            "block", pa.array(block)
        )
