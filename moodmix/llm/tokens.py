"""Tokenize a batch of texts on ASCII whitespace, without normalization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: the vocabulary, each token's index, and token counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray


def split_tokens(texts: pa.Array) -> Tokens:
    """Return the tokens of all ``texts`` in order. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_nonempty = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_nonempty).dictionary_encode()
    row_indices = token_lists.value_parent_indices().filter(is_nonempty).to_numpy()
    token_counts = np.bincount(row_indices, minlength=len(texts))
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), token_counts)
