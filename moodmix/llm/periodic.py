"""Detect and collapse periodic runs, where a text repeats the same word sequence consecutively.

These runs come from looping text generators, menus and padding. They never span documents, so no
shuffle is needed, and duplicate groups or a skewed source cost no more than any other rows.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from moodmix.llm.batches import split_batches
from moodmix.llm.tandems import Runs, maximal_runs
from moodmix.llm.tokens import Tokens, split_tokens

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_dropped bigint,
    runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"""
# Matches a word with its leading whitespace, or a text's trailing whitespace.
_SPACED_WORD = re.compile(r"\s*\S+|\s+", re.ASCII)


def find_periodic_runs(
    documents: DataFrame, *, min_words: int = 6, min_repeats: float = 4
) -> DataFrame:
    """Return the ``runs`` in each ``text``, and the text ``collapsed`` to one period per run.

    A run is a maximal span of at least ``min_words`` words that repeats its smallest ``period`` at
    least ``min_repeats`` times. Words are split on ASCII whitespace, compared exactly and indexed
    from 0. Runs may overlap and are sorted by ``start``, then period. A word is dropped if it lies
    within any run after that run's first period; the remaining words are joined with spaces.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``, along with
    ``n_words`` and ``n_dropped``. A null or blank text has no runs and collapses to an empty
    string. Long texts are searched in full, for any period, using about 300 bytes per word. Other
    columns are ignored, and empty input gives an empty result.
    """
    find_runs = _make_run_finder(min_words, min_repeats)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.mapInArrow(find_runs, _RESULT_SCHEMA)


def collapse_runs(
    documents: DataFrame, *, min_words: int = 6, min_repeats: float = 4
) -> DataFrame:
    """Remove the words that ``find_periodic_runs`` drops from each ``text``, preserving its layout.

    Each word is removed with its leading whitespace, so null or blank texts and texts without runs
    stay byte-identical. Long texts are searched in full. All rows, including duplicates, and all
    other columns are preserved, and empty input gives an empty result.
    """
    find_runs = _make_run_finder(min_words, min_repeats)

    @arrow_udf("string")
    def collapse(texts: pa.Array) -> pa.Array:
        results = find_runs(
            [pa.record_batch({"doc_id": pa.nulls(len(texts)), "text": texts})]
        )
        runs_per_text = chain.from_iterable(
            batch["runs"].to_pylist() for batch in results
        )
        return pa.array(
            map(_collapse_text, texts.to_pylist(), runs_per_text), texts.type
        )

    return documents.withColumn("text", collapse(col("text").cast("string")))


def summarize_runs(doc_runs: DataFrame) -> DataFrame:
    """Return a flat summary of each row from ``find_periodic_runs``.

    Includes ``n_runs``; the ``start``, ``length``, ``period`` and ``exponent_milli`` of the run
    with the most repeats (the first on ties, null if there are no runs); and SHA-256 digests of the
    run list and the collapsed text.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    top_run = expr(
        f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
    )
    lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return doc_runs.withColumn("best", top_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_dropped",
    )


def _make_run_finder(min_words: int, min_repeats: float) -> Callable:
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")
    return partial(_find_runs_in_batches, min_words=min_words, min_repeats=min_repeats)


def _collapse_text(text: str | None, runs: list[dict]) -> str | None:
    if not runs:
        return text
    words = _SPACED_WORD.findall(text)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(words, keep_mask))


def _find_runs_in_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 1 << 19):
        tokens = split_tokens(batch["text"])
        runs = _runs_within_texts(tokens)
        is_long_enough = runs.lengths >= np.maximum(
            min_words, min_repeats * runs.periods
        )
        yield _build_result_batch(
            batch["doc_id"], tokens, Runs(*(field[is_long_enough] for field in runs))
        )


def _runs_within_texts(tokens: Tokens) -> Runs:
    """Search a whole batch at once, using disjoint token ids per text so no run spans two texts."""
    code_offsets = np.repeat(
        np.arange(len(tokens.sizes)) * len(tokens.vocabulary), tokens.sizes
    )
    runs = maximal_runs(np.concatenate([[-1], code_offsets + tokens.codes, [-2]]))
    return runs._replace(starts=runs.starts - 1)


def _build_result_batch(
    doc_ids: pa.Array, tokens: Tokens, runs: Runs
) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum(tokens.sizes)])
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(coverage_deltas, runs.starts + runs.periods, 1)
    np.add.at(coverage_deltas, runs.starts + runs.lengths, -1)
    keep_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    word_offsets = np.searchsorted(keep_indices, offsets)
    run_offsets = np.searchsorted(runs.starts, offsets)
    words = pa.ListArray.from_arrays(
        word_offsets, tokens.vocabulary.take(tokens.codes[keep_indices])
    )
    starts = runs.starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [starts, *runs[1:]], ["start", "length", "period"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": tokens.sizes,
            "n_dropped": tokens.sizes - np.diff(word_offsets),
            "runs": pa.ListArray.from_arrays(run_offsets, run_structs),
            "collapsed": pc.binary_join(words, pa.scalar(" ", tokens.vocabulary.type)),
        }
    )
