"""Detect benchmark contamination with greedy string tiling, which also matches reordered passages.

A seed is an n-gram of ``min_words`` words, or the whole item if it is shorter. Every tile consists
of seeds shared by both sides, so a Bloom filter of the benchmark's seeds reduces each document to
a few relevant *hits* and no text is shuffled. Hits are joined to items, and each pair with enough
coverage is tiled using only its own hits, regardless of how many other items the document contains.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodmix.llm.batches import split_batches
from moodmix.llm.selection import exclude_documents
from moodmix.llm.staging import stage
from moodmix.llm.tiling import greedy_tiles
from moodmix.llm.words import split_words
from moodmix.operators.joins import join_lookup
from moodmix.scratch import save_and_reload

# The Bloom filter has one 64-bit cell per seed, clamped to these powers of two (32 MB at most).
_FILTER_BITS = (10, 22)
_BITS_PER_SEED = 4
_ITEMS_OF_A_RARE_SEED = 8
_PAIRS_AT_ONCE = 64

# ``variant`` and ``item`` distinguish different texts that share an id.
_DOCUMENT = ["doc_id", "variant"]
_ITEMS = "item_id bigint, tokens array<bigint>, seeds array<bigint>"
_HITS = (
    "doc_id bigint, variant bigint, seed bigint, word bigint, start bigint, stop bigint"
)
_TILE = pa.struct(dict.fromkeys(["start", "stop", "item_word", "n_words"], pa.int64()))
_MATCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE),
    }
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Flag whether each row of ``documents`` is ``contaminated`` and report its best match.

    Returns ``doc_id``, ``contaminated``, the count ``n_items`` of its ``benchmark_matches``, and
    the ``item_id``, ``coverage`` and ``tiles`` of the best match, with ties broken by the smaller
    item id. Clean documents have coverage 0 and null item and tiles. Rows with the same id get the
    same result, and rows with a null id are reported as clean.
    """
    matches = benchmark_matches(documents, benchmark, **options)
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        documents.select("doc_id")
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "best.tiles",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the documents that have no ``benchmark_matches``, preserving all columns."""
    return exclude_documents(
        documents, benchmark_matches(documents, benchmark, **options)
    )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find document-item pairs whose tiles cover at least ``min_coverage`` of the item's words.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, longest first. Each tile has its
    code point span in the document, its starting word index in the item, and its length. Words are
    case-insensitive runs of letters and digits, compared by 64-bit hash. Tiles have at least
    ``min_words`` words; a shorter item, even a single word, matches wherever it occurs in full.

    On either side, a text that is null or has no words matches nothing, and long texts are never
    truncated. Duplicate rows count once, documents with a null id are skipped, and other columns
    are ignored. If either table is empty, so is the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive and min_coverage above 0 and at most 1"
        )
    items = save_and_reload(
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .distinct()
        .mapInArrow(partial(_tokenize_items, min_words=min_words), _ITEMS)
        .withColumn("item", xxhash64("item_id", "tokens"))
    )
    seeds = save_and_reload(
        items.selectExpr(
            "item", "size(tokens) AS n_words", "posexplode(seeds) AS (place, seed)"
        )
        .groupBy("item", "n_words", "seed")
        .agg(collect_list("place").alias("places"), F.min("place").alias("item_word"))
    )
    (lengths,) = seeds.select(collect_set(least("n_words", lit(min_words)))).first()
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )
    hits = stage(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        .where("doc_id IS NOT NULL")
        .withColumn("variant", xxhash64("text"))
        .mapInArrow(partial(_find_hits, cells=bloom_filter, lengths=lengths), _HITS)
    )
    candidates = _candidates(hits, seeds, min_words, min_coverage)
    candidate_seeds = join_lookup(candidates, seeds.drop("places"), ["item"], "inner")
    pairs = (
        hits.join(candidate_seeds.hint("merge"), [*_DOCUMENT, "seed"])
        .groupBy(*_DOCUMENT, "item")
        .agg(
            expr(
                "sort_array(collect_set(struct(word, item_word, start, stop))) AS hits"
            )
        )
    )
    tile_pairs = partial(_tile_pairs, min_words=min_words, min_coverage=min_coverage)
    pairs = join_lookup(pairs, items.drop("seeds"), ["item"], "inner")
    return pairs.mapInArrow(tile_pairs, from_arrow_schema(_MATCHES)).distinct()


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter of the seeds. Saturation only adds false positives."""
    min_bits, max_bits = _FILTER_BITS
    n_bits = min(max(seeds.count().bit_length(), min_bits), max_bits)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _bit_shifts()
    )
    cell_masks = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - n_bits))
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    cells = np.zeros(1 << n_bits, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _bit_shifts() -> range:
    return range(16, 16 + 6 * _BITS_PER_SEED, 6)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that may be in the Bloom filter."""
    masks = cells[seeds.view(np.uint64) >> np.uint64(65 - len(cells).bit_length())]
    indices = np.flatnonzero(masks)
    for shift in _bit_shifts():
        indices = indices[masks[indices] >> (seeds[indices] >> shift & 63) & 1 != 0]
    return indices


def _candidates(
    hits: DataFrame, seeds: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Find candidate document-item pairs whose shared seeds cover ``min_coverage`` of the item.

    Boilerplate phrases would cause a many-to-many join explosion. To avoid this, each item's most
    frequent seeds are excluded from the join and assumed to match, as long as their combined
    coverage stays below ``min_coverage``.
    """
    seed_counts = seeds.groupBy("seed").agg(count("*").alias("spread"))
    ranges_sql = f"transform(places, at -> sequence(at, least(at + {int(min_words)}, n_words) - 1))"
    order = desc("spread"), "seed"
    item_window = Window.partitionBy("item")
    word_window = Window.partitionBy("item", "word")
    cumulative_words = count_if("is_first").over(item_window.orderBy(*order))
    is_below_threshold = cumulative_words / col("n_words") < min_coverage
    selective_seeds = (
        join_lookup(seeds, seed_counts, ["seed"], "inner")
        .repartition("item")
        .withColumn("word", expr(f"explode(array_distinct(flatten({ranges_sql})))"))
        .withColumn("is_first", row_number().over(word_window.orderBy(*order)) == 1)
        .withColumn(
            "is_stock", (col("spread") > _ITEMS_OF_A_RARE_SEED) & is_below_threshold
        )
        .withColumn(
            "n_stock", count_if(expr("is_first AND is_stock")).over(item_window)
        )
        .withColumn("is_covered", bool_or("is_stock").over(word_window))
        .where("NOT is_covered")
        .groupBy("item", "n_words", "n_stock", "seed")
        .agg(collect_list("word").alias("words"))
    )
    return (
        hits.select(*_DOCUMENT, "seed")
        .join(selective_seeds, "seed")
        .groupBy(*_DOCUMENT, "item", "n_words", "n_stock")
        .agg(expr("size(array_distinct(flatten(collect_set(words)))) AS n_shared"))
        .where(expr("(n_shared + n_stock) / n_words") >= min_coverage)
        .select(*_DOCUMENT, "item")
    )


def _group_by_row(values: np.ndarray, row_ids: np.ndarray, n_rows: int) -> pa.ListArray:
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        words = split_words(chunk["text"])
        seed_lengths = np.minimum(np.bincount(words.rows), min_words)[words.rows]
        seeds = np.zeros_like(words.tokens)
        is_seed_start = np.zeros(len(seed_lengths), bool)
        for length in np.unique(seed_lengths):
            positions, hashes = words.seeds(length)
            mask = seed_lengths[positions] == length
            seeds[positions[mask]], is_seed_start[positions[mask]] = hashes[mask], True
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "tokens": _group_by_row(words.tokens, words.rows, len(chunk)),
                "seeds": _group_by_row(
                    seeds[is_seed_start], words.rows[is_seed_start], len(chunk)
                ),
            }
        )


def _find_hits(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the Bloom filter, with their starting ``word`` index and span."""
    for chunk in split_batches(batches, "text", 1 << 18):
        words = split_words(chunk["text"])
        for length in lengths:
            positions, seeds = words.seeds(length)
            hit_indices = _probe_bloom_filter(seeds, cells.value)
            positions = positions[hit_indices]
            row_ids = words.rows[positions]
            yield (
                chunk.select(_DOCUMENT)
                .take(row_ids)
                .append_column("seed", pa.array(seeds[hit_indices]))
                .append_column(
                    "word", pa.array(positions - np.searchsorted(words.rows, row_ids))
                )
                .append_column("start", pa.array(words.starts[positions]))
                .append_column("stop", pa.array(words.stops[positions + length - 1]))
            )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_words: int, min_coverage: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAIRS_AT_ONCE):
            pairs = batch.slice(offset, _PAIRS_AT_ONCE).to_pylist()
            matches = (
                _tile_pair(pair, min(min_words, len(pair["tokens"]))) for pair in pairs
            )
            yield pa.RecordBatch.from_pylist(
                [match for match in matches if match["coverage"] >= min_coverage],
                _MATCHES,
            )


def _tile_pair(pair: dict, min_words: int) -> dict:
    """Reconstruct the document tokens covered by the hits, with 0 for each gap, and tile them."""
    item_tokens = pair["tokens"]
    doc_tokens = []
    hits_by_pos = {}
    prev_end = 0
    for hit in pair["hits"]:
        if hit["word"] > prev_end:
            doc_tokens.append(0)
        overlap = max(prev_end - hit["word"], 0)
        doc_tokens += item_tokens[
            hit["item_word"] + overlap : hit["item_word"] + min_words
        ]
        hits_by_pos[len(doc_tokens) - min_words] = hit
        prev_end = hit["word"] + min_words
    tiles = greedy_tiles(item_tokens, doc_tokens, min_words)
    return {
        "doc_id": pair["doc_id"],
        "item_id": pair["item_id"],
        "coverage": sum(tile.length for tile in tiles) / len(item_tokens),
        "tiles": [
            (
                hits_by_pos[pos]["start"],
                hits_by_pos[pos + length - min_words]["stop"],
                item_pos,
                length,
            )
            for item_pos, pos, length in tiles
        ],
    }
