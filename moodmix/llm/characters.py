"""Convert texts to a flat array of lowercase code points for vectorised n-grams and tokenizing."""

import unicodedata

import numpy as np
import pyarrow as pa

_ASCII = 128


def fold(texts: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and the text offsets.

    A character maps to 0 unless the first letter of its Unicode category is in ``categories``.
    Each text is padded with a 0 at both ends. Nulls are treated as empty.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = [*range(_ASCII), *np.unique(codes[codes >= _ASCII]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, alphabet)
    ]
    return lookup.take(codes), np.cumsum([0, *map(len, padded)])
