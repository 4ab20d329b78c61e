"""Turning Arrow batches of texts into token ids, held as little-endian 32-bit numbers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from forecourt.llm.batches import iter_row_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")

# A word that opens with Latin-1 letters and then ends, or goes on with an ASCII character that is no letter.
_LEADING_LETTERS_PATTERN = (
    r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@\[-`{-~].*|)$"
)
_WORDS_PER_CHUNK = 2048
_PROBE_TEXT = " It's  ÉTÉ,\tStraße\n42nd (a)... Ñandú́ ".encode()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes whole texts with any tokenizer, given its JSON definition."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of each binary text, for one range of rows after the other."""
        return (self._in_full(texts[rows]) for rows in iter_row_ranges(texts))

    def _in_full(self, texts: pa.Array) -> pa.Array:
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )


class WordEncoder(Encoder):
    """Encodes each distinct word of a batch once.

    It suits byte-level vocabularies with word ends whose tokenizer lower-cases, drops white space and splits
    letters from other characters. Most of such a tokenizer's time goes into those steps. The plain letters that
    open a word need none but the first, so they go straight to the tokenizer's merges, and only the rest of the
    word goes the whole way.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        model = self._tokenizer.model
        self._merges = Tokenizer(model)
        self._merges.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        mark = getattr(model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                number
                for token, number in vocabulary.items()
                if mark and token.endswith(mark)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        if not mark or next(self.encode(probe)) != self._in_full(probe):
            raise ValueError("This tokenizer cannot encode a text word by word")

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        strings = texts.cast(pa.binary()).view(pa.string())
        split = [
            pc.ascii_split_whitespace(strings[rows]) for rows in iter_row_ranges(texts)
        ]
        words = pa.chunked_array([part.flatten() for part in split]).dictionary_encode()
        offsets = [pa.array(part.offsets.to_numpy().copy()) for part in split]
        del split
        ids = self._words(words.chunks[-1].dictionary)
        for text_starts, part in zip(offsets, words.chunks, strict=True):
            yield pc.binary_join(
                pa.ListArray.from_arrays(text_starts, ids.take(part.indices)), b""
            )

    def _words(self, words: pa.Array) -> pa.Array:
        letters, rests = pc.extract_regex(words, _LEADING_LETTERS_PATTERN).flatten()
        opening = _encode_distinct(self._letters, pc.utf8_lower(letters)).fill_null(b"")
        return pc.binary_join_element_wise(
            opening, _encode_distinct(self._in_full, pc.coalesce(rests, words)), b""
        )

    def _letters(self, words: pa.Array) -> pa.Array:
        [encoding] = self._merges.encode_batch_fast(
            [" ".join(words.to_pylist())], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        offsets = (
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            * TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    """``encode(words)``, worked out for the distinct words only. Nulls stay."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    encoded = [
        encode(distinct[first : first + _WORDS_PER_CHUNK])
        for first in range(0, len(distinct), _WORDS_PER_CHUNK)
    ]
    return pa.chunked_array(encoded, pa.binary()).combine_chunks().take(coded.indices)
