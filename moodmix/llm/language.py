"""Nearest-centroid language identification on TF-IDF vectors of character n-grams.

Spherical k-means fits several centroids per language, since its texts may use several scripts or
styles. A text is rejected if it is much further from its nearest centroid than the labelled texts
of the same language and length.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from moodmix.llm.batches import split_batches
from moodmix.llm.ngrams import (
    N_FEATURES,
    SparseVectors,
    count_ngrams,
    spherical_kmeans,
    tf_idf,
)
from moodmix.llm.staging import stage
from moodmix.operators.joins import join_lookup, materialize_for_joins

UNDETERMINED = "und"
MAX_CENTROIDS = 1024
HAS_LETTER = r"\p{L}"

_MAX_LENGTH_CLASS = N_FEATURES.bit_length()
# Pseudo-count of the language-wide prior in each length class. Closer classes get more weight.
_PRIOR_TEXTS = 10
_PRIOR_DECAY = 32


class LanguageModel(NamedTuple):
    """IDF weights per n-gram, and one column of ``centroids`` per entry of ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def identify_languages(
    documents: DataFrame,
    train_filter: Column | None = None,
    *,
    examples: DataFrame | None = None,
    n_stddevs: float = 4.0,
    tolerance: float = 0.35,
    **fit_kwargs: int,
) -> DataFrame:
    """Train on rows that have a ``lang`` and match ``train_filter``, then classify every ``text``.

    ``examples`` can supply extra training rows of ``text`` and ``lang``, e.g. for an unlabelled
    corpus. Returns one row per document, including duplicates: ``doc_id``, the predicted language
    ``lang_pred``, its cosine similarity ``score`` from 0 to 1, and a ``rejected`` flag. A text is
    rejected if it scores below the mean for training texts of that language and similar length by
    more than both ``n_stddevs`` standard deviations and the fraction ``tolerance`` of that mean.
    Every language has a threshold for every length; fewer training texts give lower thresholds.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every
    text if there is no training data. Long texts are not truncated. Ties go to the first language
    in code point order. Other columns are ignored, and empty input gives an empty result.
    ``fit_kwargs`` is passed to ``fit_languages``.
    """
    label = col("lang") if train_filter is None else when(train_filter, col("lang"))
    texts = documents.select(
        "doc_id",
        "text",
        label.cast("string").alias("lang"),
        lit(True).alias("is_document"),
    )
    if examples is not None:
        texts = texts.unionByName(
            examples.select("text", "lang"), allowMissingColumns=True
        )
    scored = stage(assign_nearest_centroids(texts, fit_languages(texts, **fit_kwargs)))
    # Small enough to broadcast: at most one row per centroid and length class.
    thresholds = broadcast(_score_thresholds(scored, n_stddevs, tolerance))
    return (
        scored.filter("is_document")
        .join(thresholds, ["lang_pred", "length_class"], "left")
        .selectExpr(
            "doc_id",
            "lang_pred",
            "score",
            "score <= greatest(lowest_score, 0) AS rejected",
        )
    )


def fit_languages(
    labelled: DataFrame, *, centroids: int = 4, sample_size: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per ``lang``, skipping rows with no label or no letters.

    Document frequencies use all training rows. Clustering uses at most ``sample_size`` full texts
    per language, sampled by a seeded hash of ``doc_id`` and ``text``. Raises ``ValueError`` if more
    than ``MAX_CENTROIDS`` are requested in total, which caps the model at 256 MB.
    """
    texts = labelled.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(HAS_LETTER)
    )
    lang_counts = materialize_for_joins(
        texts.groupBy("lang").agg(count("*").alias("n_texts"))
    )
    n_languages, n_texts = lang_counts.selectExpr(
        "count(*)", "coalesce(sum(n_texts), 0)"
    ).first()
    if n_languages * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages need more than {MAX_CENTROIDS} centroids"
        )
    idf = (1 + np.log((1 + n_texts) / (1 + _document_frequencies(texts)))).astype(
        np.float32
    )

    candidates = _oversample_texts(
        join_lookup(texts, lang_counts, ["lang"], "inner"), sample_size, seed
    )
    vectors = candidates.mapInArrow(
        partial(_vectorize, idf=idf),
        "lang string, lot bigint, features array<int>, weights array<float>",
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = vectors.withColumn("place", rank).filter(col("place") <= sample_size)
    fitted = sample.groupBy("lang").applyInArrow(
        lambda group: _cluster(group, centroids),
        "lang string, number int, centroid binary",
    )
    rows = sorted(fitted.collect())
    matrix = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    return LanguageModel(
        idf, matrix.reshape(-1, N_FEATURES).T.copy(), [row.lang for row in rows]
    )


def assign_nearest_centroids(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``lang_pred``, ``score`` and ``length_class``.

    Existing columns with those names are overwritten; all others are preserved. The length class is
    the bit length of the text's distinct n-gram count.
    """
    inputs = texts.drop("lang_pred", "score", "length_class").withColumn(
        "text", when(col("text").rlike(HAS_LETTER), col("text"))
    )
    prediction_cols = ["'' AS lang_pred", "0D AS score", "0 AS length_class"]
    broadcast_model = texts.sparkSession.sparkContext.broadcast(tuple(model))
    return inputs.mapInArrow(
        partial(_classify, model=broadcast_model),
        inputs.drop("text").selectExpr("*", *prediction_cols).schema,
    )


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    partial_counts = texts.select("text").mapInArrow(
        _count_documents, "feature bigint, n_texts bigint"
    )
    totals = stage(
        partial_counts.groupBy("feature").agg(F.sum("n_texts").alias("n_texts"))
    ).toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _oversample_texts(texts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample about ``2 * sample_size`` texts per language, with a random sort key ``lot``."""
    fraction = lit(2 * sample_size) / col("n_texts")
    sort_key = pmod(xxhash64("doc_id", "text", lit(seed)), lit(1 << 52))
    return (
        texts.withColumn("lot", sort_key)
        .filter(sort_key < fraction * (1 << 52))
        .select("lang", "lot", "text")
    )


def _score_thresholds(
    scored: DataFrame, n_stddevs: float, tolerance: float
) -> DataFrame:
    """Compute the rejection threshold ``lowest_score`` for each language and length class.

    Each class's moments are smoothed with a prior estimated from all classes. Halving the n-gram
    count is expected to divide the score by sqrt(2); longer texts are expected to score no lower.
    """
    class_stats = (
        scored.filter("lang = lang_pred AND score > 0")
        .groupBy("lang_pred", col("length_class").alias("seen_class"))
        .agg(
            expr("count(*) n"),
            expr("avg(score) mean"),
            expr("avg(score * score) square"),
        )
        .withColumn("length_class", expr(f"explode(sequence(0, {_MAX_LENGTH_CLASS}))"))
    )
    class_diff = expr("length_class - seen_class")
    n_texts = col("n")
    decayed_count = n_texts / F.pow(lit(_PRIOR_DECAY), F.abs(class_diff))
    prior = decayed_count / F.sum(decayed_count).over(
        Window.partitionBy("lang_pred", "length_class")
    )
    weighted_stats = class_stats.withColumns(
        {
            "weight": _PRIOR_TEXTS * prior
            + when(class_diff == 0, n_texts).otherwise(0),
            "scale": F.pow(lit(2), least(class_diff, lit(0)) / 2),
        }
    )
    mean, mean_square = (
        expr(f"sum(weight * {moment}) / sum(weight)")
        for moment in ("scale * mean", "scale * scale * square")
    )
    stddev = sqrt(greatest(mean_square - mean * mean, lit(0)))
    # Centroids overfit small training sets, so shrink the threshold to allow for unseen texts.
    shrinkage = F.sum(n_texts) / (F.sum(n_texts) + 2)
    threshold = shrinkage * (mean - greatest(n_stddevs * stddev, tolerance * mean))
    by_length = weighted_stats.groupBy("lang_pred", "length_class")
    return by_length.agg(F.round(threshold, 6).alias("lowest_score"))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(N_FEATURES, np.int64)
    for batch in split_batches(batches, "text"):
        totals += np.bincount(
            count_ngrams(batch["text"]).features, minlength=N_FEATURES
        )
    features = np.flatnonzero(totals)
    yield pa.record_batch({"feature": features, "n_texts": totals[features]})


def _vectorize(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        offsets, features, weights = tf_idf(count_ngrams(batch["text"]), idf)
        yield (
            batch.select(["lang", "lot"])
            .append_column(
                "features", pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            )
            .append_column("weights", pa.ListArray.from_arrays(offsets, weights))
        )


def _cluster(sample: pa.Table, n_centroids: int) -> pa.Table:
    batch = sample.sort_by("place").combine_chunks().to_batches()[0]
    features = batch["features"]
    weights = batch["weights"]
    vectors = SparseVectors(
        *map(np.asarray, (features.offsets, features.values, weights.values))
    )
    centroids = spherical_kmeans(vectors, n_centroids).T
    return pa.table(
        {
            "lang": pa.repeat(batch["lang"][0], len(centroids)),
            "number": pa.array(range(len(centroids)), pa.int32()),
            "centroid": [centroid.tobytes() for centroid in centroids],
        }
    )


def _classify(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    idf, centroids, languages = model.value
    labels = pa.array([*languages, UNDETERMINED])
    for batch in split_batches(batches, "text"):
        vectors = tf_idf(count_ngrams(batch["text"]), idf)
        n_ngrams = np.diff(vectors.offsets)
        # The padded last column is UNDETERMINED; argmax picks it only if there are no centroids.
        similarities = np.pad(vectors.times(centroids), [(0, 0), (0, 1)])
        nearest = np.where(n_ngrams > 0, similarities.argmax(axis=1), len(languages))
        scores = similarities.max(axis=1).astype(float).round(6).clip(0, 1)
        yield (
            batch.drop_columns("text")
            .append_column("lang_pred", labels.take(nearest))
            .append_column("score", pa.array(scores))
            .append_column("length_class", pa.array(np.frexp(n_ngrams)[1]))
        )
