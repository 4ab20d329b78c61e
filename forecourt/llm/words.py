"""Memory-efficient word tokenization. One Python object per word would take ten times the size of the text."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def iter_text_chunks(
    text: bytes, separator: re.Pattern = _WHITE_SPACE
) -> Iterator[bytes]:
    """Yield consecutive chunks of about 256 KiB, splitting right after a ``separator`` match."""
    start = 0
    while boundary := separator.search(text, start + _SLICE_BYTES):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def iter_words(text: bytes) -> Iterator[bytes]:
    """Iterate lazily over the same words as ``text.split()``, one chunk at a time."""
    return chain.from_iterable(map(bytes.split, iter_text_chunks(text)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts on whitespace and return a flat array of words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string()))
    # Replace empty strings with null, because Arrow would split them into one empty word.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        word_lists.flatten().view(pa.binary()),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )
