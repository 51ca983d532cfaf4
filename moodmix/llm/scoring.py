"""Text scoring with an n-gram language model backed by log-frequency Bloom filters.

All training n-grams are counted without pruning, so the model grows with the corpus. A fixed-size
broadcast filter holds as many of the most frequent n-grams as its false positive rate allows: all
of them for a small corpus, and the most commonly queried for a large one. Rarer n-grams are stored
in a table of bounded-size filters, one per key shard, which serve lookups that miss the broadcast
filter.

Texts are processed in chunks and n-grams are deduplicated per chunk, so frequent words cause no skew.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, zeroifnull

from moodmix.llm.batches import split_batches, expand_counts
from moodmix.llm.hashing import GOLDEN_RATIO_64, mix64
from moodmix.llm.log_bloom import (
    LogBloomFilter,
    optimal_filter_bytes,
    dequantize_levels,
    build_filter_shard,
    quantize_counts,
    assign_shards,
)
from moodmix.llm.packing import unpack_rows, pack, pack_rows, unpack
from moodmix.llm.staging import stage
from moodmix.llm.tokens import split_tokens
from moodmix.sources.files import Folder

# End-of-text token, also the first word's context. Words have no whitespace, so it cannot collide.
_END_TOKEN = b"\n"
# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_WORD_FLAG = np.uint64(1)
_PSEUDOCOUNT = 0.5
# Heaps' law exponent: a context seen n times has about n to this power distinct continuations.
_FOLLOWER_GROWTH = 0.75
# With more shards than this, a task processes several shards sequentially.
_MAX_TASKS = 100_000
_LAYOUT_FILE = "settings/layout.json"

_COUNTS_SCHEMA = "shard bigint, keys binary, counts binary"
_SHARDS_SCHEMA = """shard bigint, floor bigint, frequent binary, rare binary, words binary, counts binary,
    n_tokens bigint, n_types bigint, n_ngrams bigint"""
_CHUNKS_SCHEMA = (
    "doc_ids array<bigint>, words binary, codes binary, sizes binary, levels binary"
)
_LOOKUP_REQUESTS_SCHEMA = "shard bigint, chunk bigint, words binary, ngrams binary"
_LOOKUP_RESULTS_SCHEMA = "shard bigint, chunk bigint, counts binary, levels binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class NgramModel(NamedTuple):
    """A broadcast filter of ``frequent`` n-grams and a ``shards`` table holding the rest.

    ``n_tokens`` is the training token count, ``n_types`` the vocabulary size and ``n_ngrams`` the
    number of distinct n-grams of up to ``order`` tokens. The shards also store exact unigram counts.
    """

    frequent: Broadcast
    shards: DataFrame
    order: int
    n_tokens: int
    n_types: int
    n_ngrams: int


def fit_ngram_model(
    documents: DataFrame,
    *,
    order: int = 2,
    n_hashes: int = 8,
    broadcast_bytes: int = 16 << 20,
    shard_ngrams: int = 1 << 23,
    chunk_bytes: int = 1 << 21,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in ``text`` and store them in Bloom filters.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are
    identified by a 64-bit hash. A null or blank text contributes only the end token. Long texts and
    duplicate rows are counted in full. Other columns are ignored, and empty input produces a model
    with an empty vocabulary.

    The false positive rate per probe is ``2 ** -n_hashes``. The broadcast filter takes
    ``broadcast_bytes`` plus two bytes per shard. The shard count targets ``shard_ngrams`` per shard
    in the worst case, where every word is a single letter and every n-gram is unique.
    """
    if min(order, n_hashes) < 1:
        raise ValueError("order and n_hashes must be positive")
    texts = documents.selectExpr("string(text) AS text")
    (max_tokens,) = texts.selectExpr(
        "nvl(sum(nvl(octet_length(text), 0) div 2 + 2), 1)"
    ).first()
    n_shards = ceil(max_tokens * order / shard_ngrams)
    bytes_per_shard = broadcast_bytes // n_shards + 1
    count = partial(
        _count_ngrams, order=order, n_shards=n_shards, chunk_bytes=chunk_bytes
    )
    build = partial(_build_shards, share=bytes_per_shard, n_hashes=n_hashes)
    shards = stage(
        _partition_by_shard(
            texts.mapInArrow(count, _COUNTS_SCHEMA), n_shards
        ).mapInArrow(build, _SHARDS_SCHEMA)
    )
    return _assemble_model(shards, order, n_hashes, n_shards, bytes_per_shard)


def save_ngram_model(model: NgramModel, folder: str) -> None:
    """Save a model to a new folder so that later applications can score without retraining.

    The layout file is written last, so a partially saved model cannot be loaded.
    """
    root, (bits, floors, n_hashes) = (
        Folder(model.shards.sparkSession, folder),
        model.frequent.value,
    )
    model.shards.write.parquet(root / "shards")
    shard_layout = {"n_shards": len(floors), "share": len(bits) // len(floors)}
    root.create_text(
        _LAYOUT_FILE,
        json.dumps({"order": model.order, "n_hashes": n_hashes} | shard_layout),
    )


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by ``save_ngram_model``. It scores identically to the original."""
    root = Folder(spark, folder)
    if not root.exists(_LAYOUT_FILE):
        raise FileNotFoundError(f"{root.path} holds no complete model")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(root / "shards")
    return _assemble_model(shards, **json.loads(root.read_text(_LAYOUT_FILE)))


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    *,
    smoothing: float = 8.0,
    chunk_bytes: int = 1 << 21,
) -> DataFrame:
    """Compute a ``score`` for each ``text``: the log10 probability of its tokens under the model.

    The unigram probability is ``(c + 0.5) / (N + 0.5 (V + 1))``. Each higher order is combined with
    the one below by Witten-Bell interpolation, using ``smoothing`` times the number of distinct
    continuations predicted by Heaps' law. All these counts come from the filters. An n-gram's count
    is capped at the counts of its sub-n-grams, which removes most false positives.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Each row also
    has ``n_tokens`` and two values based on exact counts: ``n_known`` (tokens seen in training) and
    ``base_score`` (the unigram score). A null or blank text has only the end token, and long texts
    are scored in full. Other columns are ignored, and empty input returns no rows. ``chunk_bytes``
    sets how much text is processed at a time and does not affect scores.
    """
    if smoothing <= 0:
        raise ValueError("Without smoothing, an unseen n-gram would be impossible")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    worker_model = model._replace(shards=None)
    chunks = texts.mapInArrow(
        partial(_probe_chunks, model=worker_model, chunk_bytes=chunk_bytes),
        _CHUNKS_SCHEMA,
    )
    # Stage the chunks to keep their ids stable, so retried tasks issue identical lookup requests.
    chunks = stage(chunks.withColumn("chunk", monotonically_increasing_id()))
    requests = chunks.mapInArrow(
        partial(_build_lookup_requests, model=worker_model), _LOOKUP_REQUESTS_SCHEMA
    )
    shard_data = model.shards.select("shard", "rare", "words", "counts")
    _, floors, n_hashes = model.frequent.value
    # A shard's data row has a null chunk id, so it sorts before that shard's lookup requests.
    combined = shard_data.unionByName(requests, allowMissingColumns=True)
    partitioned = _partition_by_shard(combined, len(floors), "chunk")
    lookup_results = stage(
        partitioned.mapInArrow(
            partial(_lookup_in_shards, n_hashes=n_hashes), _LOOKUP_RESULTS_SCHEMA
        )
    )
    cogrouped = chunks.groupBy("chunk").cogroup(lookup_results.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, results: _score_chunk(chunk, results, worker_model, smoothing),
        _SCORES_SCHEMA,
    )


class _Chunk(NamedTuple):
    """A dictionary-encoded batch of texts.

    ``words`` holds the sorted unigram keys, ``codes`` each token's index into ``words``, and
    ``sizes`` the number of tokens per text.
    """

    words: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Chunk":
        vocabulary, codes, sizes = split_tokens(pc.ascii_lower(texts))
        token_bytes = [
            *vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            _END_TOKEN,
        ]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )
        words, code_map = np.unique(hashes | _WORD_FLAG, return_inverse=True)
        return cls(
            words,
            code_map[np.insert(codes, np.cumsum(sizes), len(vocabulary))],
            sizes + 1,
        )

    @classmethod
    def unpacked(cls, row: dict) -> "_Chunk":
        codes = unpack(row["codes"], np.int32)
        sizes = unpack(row["sizes"], np.int64)
        return cls(unpack(row["words"], np.uint64), codes, sizes)

    def packed(self) -> dict[str, bytes]:
        return dict(zip(self._fields, map(pack, self, (np.uint64, np.int32, np.int64))))

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and keys of the n-grams of each length from 2 to ``order``."""
        tokens, (_, token_offsets) = self.words[self.codes], expand_counts(self.sizes)
        keys = tokens
        for length in range(2, order + 1):
            # Every text ends with the end token, so rolling makes it each first word's context.
            keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + tokens) & ~_WORD_FLAG
            positions = np.flatnonzero(token_offsets >= length - 2)
            yield positions, keys[positions]

    def distinct_keys(self, order: int) -> np.ndarray:
        keys = np.sort(
            np.concatenate([self.words, *(keys for _, keys in self.ngrams(order))])
        )
        return keys[np.append(keys[1:] != keys[:-1], True)]


def _assemble_model(
    shards: DataFrame, order: int, n_hashes: int, n_shards: int, share: int
) -> NgramModel:
    """Build the model and broadcast its frequent n-gram filter, with ``share`` bytes per shard."""
    shard_bits = [bytes(share)] * n_shards
    floors = [1] * n_shards
    collected = shards.select("shard", "frequent", "floor").toArrow().to_pydict()
    for shard, bits, floor in zip(*collected.values()):
        shard_bits[shard], floors[shard] = bits, floor
    totals = shards.select(
        *(zeroifnull(F.sum(name)) for name in NgramModel._fields[-3:])
    ).first()
    frequent_filter = tuple(LogBloomFilter.of(shard_bits, floors, n_hashes))
    return NgramModel(
        shards.sparkSession.sparkContext.broadcast(frequent_filter),
        shards,
        order,
        *totals,
    )


def _partition_by_shard(df: DataFrame, n_shards: int, *order: str) -> DataFrame:
    partitioned = df.repartitionById(
        min(n_shards, _MAX_TASKS), col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *order)


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator]]:
    """Lazily group batches sorted by shard into (shard id, batch iterator) pairs."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["shard"])) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(split_by_shard(), lambda batch: batch["shard"][0].as_py())


def _shard_offsets(shard_per_key: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Return the offsets that split sorted keys into one slice for each of ``shards``."""
    return np.append(np.searchsorted(shard_per_key, shards), len(shard_per_key))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", chunk_bytes):
        chunk = _Chunk.of(batch["text"])
        keys_by_order = [
            chunk.words[chunk.codes],
            *(keys for _, keys in chunk.ngrams(order)),
        ]
        keys, counts = np.unique(np.concatenate(keys_by_order), return_counts=True)
        shard_per_key = assign_shards(keys, n_shards)
        offsets = _shard_offsets(shard_per_key, shards := np.unique(shard_per_key))
        packed_columns = pack_rows(keys, offsets), pack_rows(
            counts.astype(np.int32), offsets
        )
        yield pa.record_batch([shards, *packed_columns], ["shard", "keys", "counts"])


def _merge_counts(
    partial_counts: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their total counts, compacting the buffer whenever its size doubles."""

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, np.bincount(inverse, counts).astype(np.int64)

    buffer, n_pending = [], 0
    for batch in partial_counts:
        buffer.append(
            (
                unpack_rows(batch["keys"], np.uint64)[0],
                unpack_rows(batch["counts"], np.int32)[0],
            )
        )
        if (n_pending := n_pending + len(buffer[-1][0])) > max(
            len(buffer[0][0]), 1 << 20
        ):
            buffer, n_pending = [merge_buffer()], 0
    return merge_buffer()


def _build_shards(
    batches: Iterator[pa.RecordBatch], share: int, n_hashes: int
) -> Iterator[pa.RecordBatch]:
    """Build each shard's frequent and rare n-gram filters.

    The threshold, ``floor``, is the lowest level at which the frequent filter fits in ``share`` bytes.
    """
    for shard, partial_counts in _iter_shards(batches):
        keys, counts = _merge_counts(partial_counts)
        levels, floor = quantize_counts(counts), 1
        while (
            optimal_filter_bytes(
                int((levels[levels >= floor] - (floor - 1)).sum()), n_hashes
            )
            > share
        ):
            floor += 1
        is_rare = levels < floor
        is_unigram = keys & _WORD_FLAG != 0
        rare_filter_bytes = optimal_filter_bytes(int(levels[is_rare].sum()), n_hashes)
        shard_row = {
            "shard": shard,
            "floor": floor,
            "frequent": build_filter_shard(keys, levels, floor, share, n_hashes),
            "rare": build_filter_shard(
                keys[is_rare], levels[is_rare], 1, rare_filter_bytes, n_hashes
            ),
            "words": pack(keys[is_unigram], np.uint64),
            "counts": pack(counts[is_unigram], np.int64),
            "n_tokens": int(counts[is_unigram].sum()),
            "n_types": int(is_unigram.sum()),
            "n_ngrams": len(keys),
        }
        yield pa.RecordBatch.from_pylist([shard_row])


def _probe_chunks(
    batches: Iterator[pa.RecordBatch], model: NgramModel, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk into one row, along with its keys' ``levels`` from the broadcast filter."""
    frequent_filter = LogBloomFilter(*model.frequent.value)
    for batch in split_batches(batches, "text", chunk_bytes):
        chunk = _Chunk.of(batch["text"])
        levels = pack(
            frequent_filter.levels(chunk.distinct_keys(model.order)), np.uint8
        )
        row = pa.RecordBatch.from_pylist([chunk.packed() | {"levels": levels}])
        yield row.add_column(
            0, "doc_ids", pa.ListArray.from_arrays([0, len(batch)], batch[0])
        )


def _needs_shard_lookup(
    keys: np.ndarray, levels: np.ndarray, model: NgramModel
) -> np.ndarray:
    """Flag keys that missed the broadcast filter and whose shard has rare n-grams."""
    _, floors, _ = model.frequent.value
    return (levels == 0) & (floors > 1)[assign_shards(keys, len(floors))]


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    _, floors, _ = model.frequent.value
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        chunk = _Chunk.unpacked(row)
        keys, levels = chunk.distinct_keys(model.order), unpack(row["levels"], np.uint8)
        lookup_keys = chunk.words, keys[_needs_shard_lookup(keys, levels, model)]
        shard_ids = [assign_shards(keys, len(floors)) for keys in lookup_keys]
        shards = np.union1d(*shard_ids)
        words, ngrams = (
            pack_rows(keys, _shard_offsets(ids, shards))
            for keys, ids in zip(lookup_keys, shard_ids)
        )
        chunk_ids = np.full_like(shards, row["chunk"])
        yield pa.record_batch(
            {"shard": shards, "chunk": chunk_ids, "words": words, "ngrams": ngrams}
        )


def _lookup_in_shards(
    batches: Iterator[pa.RecordBatch], n_hashes: int
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in _iter_shards(batches):
        # No word has key 0, so it serves as a sentinel that sorts first and has a zero count.
        words = np.zeros(1, np.uint64)
        counts = np.zeros(1, np.int64)
        rare_filter = LogBloomFilter.of([bytes(1)], [1], n_hashes)
        for batch in shard_batches:
            if batch["chunk"].null_count:
                (shard_row,), batch = batch[:1].to_pylist(), batch[1:]
                words = np.append(words, unpack(shard_row["words"], np.uint64))
                counts = np.append(counts, unpack(shard_row["counts"], np.int64))
                rare_filter = LogBloomFilter.of([shard_row["rare"]], [1], n_hashes)
            lookup_keys, offsets = unpack_rows(batch["words"], np.uint64)
            indices = np.searchsorted(words, lookup_keys, "right") - 1
            exact_counts = pack_rows(
                counts[indices] * (words[indices] == lookup_keys), offsets
            )
            lookup_keys, offsets = unpack_rows(batch["ngrams"], np.uint64)
            results = batch.select(["shard", "chunk"]).append_column(
                "counts", exact_counts
            )
            yield results.append_column(
                "levels", pack_rows(rare_filter.levels(lookup_keys), offsets)
            )


def _score_chunk(
    packed_chunk: pa.Table,
    lookup_results: pa.Table,
    model: NgramModel,
    smoothing: float,
) -> pa.Table:
    def unpack_results(column: str, dtype: type) -> np.ndarray:
        return unpack_rows(
            lookup_results.sort_by("shard")[column].combine_chunks(), dtype
        )[0]

    def estimate_unigram_probs(counts: np.ndarray) -> np.ndarray:
        return (counts + _PSEUDOCOUNT) / (
            model.n_tokens + _PSEUDOCOUNT * (model.n_types + 1)
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(chunk.sizes) - chunk.sizes)

    (row,) = packed_chunk.to_pylist()
    chunk = _Chunk.unpacked(row)
    ngrams = list(chunk.ngrams(model.order))
    keys_by_order = [chunk.words, *(keys for _, keys in ngrams)]
    keys, inverse = np.unique(np.concatenate(keys_by_order), return_inverse=True)
    levels = unpack(row["levels"], np.uint8).copy()
    levels[_needs_shard_lookup(keys, levels, model)] = unpack_results(
        "levels", np.uint8
    )
    estimated_counts = dequantize_levels(np.arange(levels.max() + 1))[levels[inverse]]
    unigram_counts, *higher_order_counts = np.split(
        estimated_counts, np.cumsum(list(map(len, keys_by_order)))[:-1]
    )
    exact_counts = unpack_results("counts", np.int64)

    counts = np.minimum(unigram_counts, model.n_tokens)[chunk.codes]
    probs = estimate_unigram_probs(counts)
    for (positions, _), ngram_counts in zip(ngrams, higher_order_counts):
        context_counts = counts[positions - 1]
        counts[positions] = np.minimum(
            ngram_counts, np.minimum(counts[positions], context_counts)
        )
        backoff_mass = smoothing * np.maximum(context_counts, 1) ** _FOLLOWER_GROWTH
        probs[positions] = (counts[positions] + backoff_mass * probs[positions]) / (
            context_counts + backoff_mass
        )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": chunk.sizes,
            "n_known": sum_per_text(np.sign(exact_counts)[chunk.codes]),
            "base_score": sum_per_text(
                np.log10(estimate_unigram_probs(exact_counts))[chunk.codes]
            ),
            "score": sum_per_text(np.log10(probs)),
        }
    )
