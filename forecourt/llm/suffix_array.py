"""Exact substring deduplication using a suffix array built one bucket at a time.

The construction follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A difference
cover samples about one seventh of all positions, such that any two suffixes reach sampled positions after the same
shift of less than one period. Once the sampled suffixes are ranked, two suffixes that match for a full period can be
ordered by comparing two ranks, however long their common prefix is. Only those ranks and one bucket are held in
sorted order at a time.

See :mod:`forecourt.llm.passages` for how the corpus is partitioned across tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm import runs
from forecourt.llm.batches import apply_arrow_udf
from forecourt.llm.corpus import apply_annotations, text_bytes
from forecourt.llm.passages import (
    SPANS_TYPE,
    SuffixGroups,
    RepeatSearch,
    TextUnit,
    remove_spans,
    find_repeated_spans,
    group_spans_by_document,
)

# A minimum difference cover modulo 64: every remainder is the difference of two of these values.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_REMAINDERS = np.arange(COVER_PERIOD)
_IS_COVERED_AT_SHIFT = np.isin(
    (_REMAINDERS[:, None] + _REMAINDERS) % COVER_PERIOD, DIFFERENCE_COVER
)
# For each pair of remainders, the smallest shift that moves both into the cover.
_SHIFT_TABLE = (
    _IS_COVERED_AT_SHIFT[:, None, :] & _IS_COVERED_AT_SHIFT[None, :, :]
).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)
_KEY_BYTES = runs.KEY_BITS // 8


def _refine_ties(
    suffixes: np.ndarray,
    is_run_start: np.ndarray,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> bool:
    """Split runs of tied suffixes in place by the keys from ``key_fn``. Return False if there were no ties."""
    tied = np.flatnonzero(runs.non_singleton_mask(is_run_start))
    if len(tied):
        tied_suffixes = suffixes[tied]
        is_tie_start = is_run_start[tied]
        suffixes[tied], is_run_start[tied] = runs.split_runs(
            tied_suffixes, is_tie_start, key_fn(tied_suffixes, is_tie_start)
        )
    return len(tied) > 0


class SuffixSorter:
    """Sorts any subset of a text's suffixes, identified by their start offsets."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        padded = np.concatenate([text, np.zeros(COVER_PERIOD + 8, np.uint8)])
        self._eight_bytes = np.ndarray(
            len(text) + COVER_PERIOD, ">u8", padded, strides=(1,)
        )

        # Rank the sampled suffixes by prefix doubling: a sampled position shifted by whole periods stays in the cover.
        sample = (
            np.arange(0, len(text), COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        sample, is_run_start = self._sort_heads(sample[sample < len(text)])
        prefix_length, has_ties = COVER_PERIOD, True
        while has_ties:
            self._ranks[self._slot(sample)] = np.cumsum(is_run_start)
            has_ties = _refine_ties(
                sample, is_run_start, partial(self._rank_keys, prefix_length)
            )
            prefix_length *= 2

    def buckets(self, suffixes: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive buckets of at most ``max_size`` entries."""
        if len(suffixes) <= max_size:
            yield self.sort(suffixes)
            return
        sample = self.sort(suffixes[:: max(1, len(suffixes) // 32)])
        is_before = self._precede(suffixes, sample[len(sample) // 2])
        yield from self.buckets(suffixes[is_before], max_size)
        yield from self.buckets(suffixes[~is_before], max_size)

    def sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``COVER_PERIOD`` bytes, then quicksort all remaining ties at once by the sample ranks."""
        suffixes, is_run_start = self._sort_heads(suffixes)
        while _refine_ties(suffixes, is_run_start, self._pivot_keys):
            pass
        return suffixes

    def _sort_heads(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffixes, is_run_start = suffixes.copy(), runs.single_run_mask(len(suffixes))
        for offset in range(0, COVER_PERIOD, _KEY_BYTES):
            if not _refine_ties(
                suffixes, is_run_start, partial(self._byte_keys, offset)
            ):
                break
        return suffixes, is_run_start

    def _precede(self, suffixes: np.ndarray, pivot: np.integer) -> np.ndarray:
        is_before = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for offset in range(0, COVER_PERIOD, _KEY_BYTES):
            diff = self._bytes_at(suffixes[tied] + offset) - self._bytes_at(
                pivot + offset
            )
            is_before[tied] = diff < 0
            tied = tied[diff == 0]
        is_before[tied] = self._break_tie(suffixes[tied], pivot) < 0
        return is_before

    def _byte_keys(
        self, offset: int, suffixes: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return self._bytes_at(suffixes + offset)

    def _rank_keys(
        self, prefix_length: int, suffixes: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return self._rank(suffixes + prefix_length) + prefix_length

    def _pivot_keys(self, suffixes: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        starts, lengths = runs.run_bounds(is_run_start)
        return (
            self._break_tie(
                suffixes, np.repeat(suffixes[starts + lengths // 2], lengths)
            )
            + 1
        )

    def _break_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 if ``left`` sorts before, equal to or after ``right``. They must match for a full period."""
        shift = _SHIFT_TABLE[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return (self._eight_bytes[positions] >> (64 - runs.KEY_BITS)).view(np.int64)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes. Ranks past the end are negative, so shorter suffixes sort first."""
        ranks = self._ranks.take(self._slot(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - 1 - positions)

    @staticmethod
    def _slot(positions: np.ndarray) -> np.ndarray:
        return (
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % COVER_PERIOD]
        )


def equal_windows(
    text: np.ndarray, suffixes: np.ndarray, window: int, bucket_size: int = 1 << 15
) -> Iterator[SuffixGroups]:
    """Yield runs of adjacent suffix array entries that share their first ``window`` bytes."""
    windows = np.ndarray(len(text) - window + 1, f"S{window}", text, strides=(1,))
    last_run = suffixes[:0]
    for bucket in SuffixSorter(text).buckets(suffixes, bucket_size):
        # A bucket's last run may continue in the next bucket, so carry it over.
        is_run_start = runs.run_start_mask(windows[bucket])
        is_run_start[0] = (
            not len(last_run) or windows[last_run[0]] != windows[bucket[0]]
        )
        bucket = np.append(last_run, bucket)
        is_run_start = np.append(runs.single_run_mask(len(last_run)), is_run_start)
        last_run_start = np.flatnonzero(is_run_start)[-1]
        is_repeated = runs.non_singleton_mask(is_run_start[:last_run_start])
        yield SuffixGroups(
            bucket[:last_run_start][is_repeated],
            is_run_start[:last_run_start][is_repeated],
            window,
        )
        last_run = bucket[last_run_start:]
    if len(last_run) > 1:
        yield SuffixGroups(last_run, runs.single_run_mask(len(last_run)), window)


def _byte_hashes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64)


def _byte_symbols(passages: pa.Array) -> np.ndarray:
    return np.frombuffer(b"\0".join([*passages.to_pylist(), b""]), np.uint8)


BYTE_UNIT = TextUnit(bytes, bytes, _byte_hashes, _byte_symbols)


def _remove_byte_spans(text: bytes, spans: list[int] | None) -> tuple:
    kept_segments, removed_spans = remove_spans(text, spans)
    return len(text), b"".join(kept_segments), removed_spans


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, **sizes: int
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes`` (the UTF-8 length), ``removed`` (the maximal removed spans as byte offsets) and ``kept`` (the
    remaining bytes). ``kept`` is binary because a span boundary may split a multi-byte character. All occurrences are
    removed, including the first and any that overlap, and duplicate rows count as repeats. Matches never cross
    document boundaries, so nothing is removed from shorter or null texts. ``sizes`` is passed to :class:`RepeatSearch`.
    """
    spans = group_spans_by_document(
        find_repeated_spans(
            RepeatSearch(BYTE_UNIT, min_bytes, equal_windows, **sizes), documents
        )
    )
    return_type = f"n_bytes long, kept binary, removed {SPANS_TYPE}"
    return apply_annotations(
        documents,
        spans,
        lambda annotation: apply_arrow_udf(
            _remove_byte_spans, return_type, text_bytes(), annotation["spans"]
        ),
    )
