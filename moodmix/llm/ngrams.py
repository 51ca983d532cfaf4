"""Sparse TF-IDF vectors of hashed character n-grams, computed one batch of texts at a time."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodmix.llm.characters import fold

_FEATURE_BITS = 16
N_FEATURES = 1 << _FEATURE_BITS

_MAX_NGRAM_LENGTH = 3
_KMEANS_STEPS = 10
# The 32-bit golden ratio constant, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseVectors(NamedTuple):
    """A CSR matrix: the ``features`` and ``weights`` of row ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this sparse matrix by a dense matrix."""
        row_slices = (
            slice(start, end) for start, end in pairwise(self.offsets.tolist())
        )
        return np.array(
            [
                self.weights[row] @ matrix.take(self.features[row], 0)
                for row in row_slices
            ]
        )


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the n-grams of one to three characters in each of up to 65,535 texts.

    Case is ignored. Each run of characters other than letters and combining marks is treated as a
    single word boundary.
    """
    codes, offsets = fold(texts, "LM")
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[offsets[:-1]] = True
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    codes = codes[keep_mask]
    row_prefixes = np.repeat(row_prefixes, np.diff(offsets))[keep_mask]

    # Two consecutive zeros now mark a boundary between texts, which no n-gram may cross.
    is_same_text = (codes[:-1] | codes[1:]) != 0
    hashes = (codes + 1) * _MULTIPLIER
    is_valid = codes != 0
    keys = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[length - 1 :]
            ) * _MULTIPLIER
            is_valid = (
                is_same_text
                if length == 2
                else is_valid[:-1] & is_same_text[length - 2 :]
            )
        keys.append(
            (row_prefixes[: len(hashes)] | (hashes >> (32 - _FEATURE_BITS)))[is_valid]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    return SparseVectors(
        offsets.astype(np.int32), (keys % N_FEATURES).astype(np.intp), counts
    )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors, using sublinear TF so repeated words do not dominate."""
    rows = counts.rows
    weights = (1 + np.log(counts.weights.astype(np.float32))) * idf[counts.features]
    norms = np.sqrt(np.bincount(rows, weights**2))
    return counts._replace(weights=(weights / norms[rows]).astype(np.float32))


def spherical_kmeans(vectors: SparseVectors, n_centroids: int) -> np.ndarray:
    """Return up to ``n_centroids`` unit-norm centroids as columns.

    The input rows must be unit vectors in random order.
    """
    rows = vectors.rows
    assignments = np.arange(len(vectors.offsets) - 1)
    for _ in range(_KMEANS_STEPS):
        # The first iteration uses only the leading rows, each initializing one centroid.
        is_assigned = assignments[rows] < n_centroids
        flat_indices = (vectors.features * n_centroids + assignments[rows])[is_assigned]
        sums = np.bincount(
            flat_indices, vectors.weights[is_assigned], N_FEATURES * n_centroids
        )
        sums = sums.reshape(N_FEATURES, n_centroids)
        centroids = (sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)).astype(
            np.float32
        )
        assignments = vectors.times(centroids).argmax(axis=1)
    return centroids[:, np.unique(assignments)]
