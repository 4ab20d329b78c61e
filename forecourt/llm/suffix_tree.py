"""Remove passages that already occur in an earlier document, using word-level suffix trees.

The full tree is never materialized. Following Mansour et al., "ERA: efficient serial and parallel suffix tree
construction for very long strings" (2011), prefixes are extended one word at a time until the suffixes under each
fit a memory budget, and each prefix's subtree is then built independently. An internal node at least one window deep
represents a right-maximal repeat, and its leaves are the occurrences of that repeat.

:mod:`forecourt.llm.passages` describes how the corpus is partitioned across tasks, and extends repeats to the left.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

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

# Total number of words to read ahead per step, divided among the active leaves.
_READ_AHEAD = 1 << 17


def partition_by_prefix(
    words: np.ndarray, suffixes: np.ndarray, group_size: int, max_prefix_length: int
) -> Iterator[SuffixGroups]:
    """Partition suffixes by the shortest prefixes that leave at most ``group_size`` suffixes per prefix.

    Each group contains one run per prefix. Rare prefixes are packed together into groups of about ``group_size``
    suffixes. Prefixes are capped at ``max_prefix_length`` words.
    """
    is_run_start = runs.single_run_mask(len(suffixes))
    prefix_length = 0
    while len(suffixes):
        suffixes, is_run_start = runs.split_runs(
            suffixes, is_run_start, words[suffixes + prefix_length]
        )
        prefix_length += 1
        _, counts = runs.run_bounds(is_run_start)
        fits = np.repeat(
            (counts <= group_size) | (prefix_length == max_prefix_length), counts
        )
        starts = np.flatnonzero(is_run_start[fits])
        split_points = starts[runs.run_start_mask(starts // group_size)][1:]
        for group_suffixes, is_prefix_start in zip(
            np.split(suffixes[fits], split_points),
            np.split(is_run_start[fits], split_points),
        ):
            yield SuffixGroups(group_suffixes, is_prefix_start, prefix_length)
        suffixes = suffixes[~fits]
        is_run_start = is_run_start[~fits]


def find_deep_nodes(
    words: np.ndarray, group: SuffixGroups, min_depth: int
) -> Iterator[SuffixGroups]:
    """Build a group's subtrees top-down and yield the shallowest internal nodes at least ``min_depth`` deep.

    Each run of leaves belongs to one open edge. Each step extends all edges while their leaves match. A mismatch
    marks an internal node, whose children become the next open edges. Nodes that reach ``min_depth`` are not
    expanded, because their descendants only cover text already covered by the node and its successors.
    """
    leaves = group.suffixes
    is_run_start = group.opens
    depths = np.full(len(group.suffixes), group.lengths)
    while (is_active := runs.non_singleton_mask(is_run_start)).any():
        leaves = leaves[is_active]
        is_run_start = is_run_start[is_active]
        depths = depths[is_active]
        lookahead = min(min_depth, max(1, _READ_AHEAD // len(leaves)))
        next_words = sliding_window_view(words, lookahead)[leaves + depths]
        mismatches = next_words != np.roll(next_words, 1, axis=0)
        match_lengths = np.where(
            mismatches.any(axis=1) & ~is_run_start, mismatches.argmax(axis=1), lookahead
        )
        edge_lengths = runs.reduce_over_runs(np.minimum, match_lengths, is_run_start)
        depths = depths + edge_lengths

        at_node = edge_lengths < lookahead
        is_deep = at_node & (depths >= min_depth)
        if is_deep.any():
            yield SuffixGroups(leaves[is_deep], is_run_start[is_deep], depths[is_deep])
        branch_keys = np.where(at_node, words[leaves + depths], 0)
        leaves, is_run_start = runs.split_runs(
            leaves[~is_deep], is_run_start[~is_deep], branch_keys[~is_deep]
        )
        depths = depths[~is_deep]


def long_repeats(
    words: np.ndarray, suffixes: np.ndarray, window: int, group_size: int = 1 << 14
) -> Iterator[SuffixGroups]:
    """Yield repeats of at least ``window`` words. ``words`` must end with a unique terminator symbol."""
    padded = np.append(words, np.zeros(window, words.dtype))
    for group in partition_by_prefix(padded, suffixes, group_size, window):
        yield from find_deep_nodes(padded, group, window)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _word_symbols(passages: pa.Array) -> np.ndarray:
    """Dictionary-encode the words and append a unique terminator to each passage."""
    words = pc.split_pattern(passages, " ")
    encoded = words.flatten().dictionary_encode()
    terminators = len(encoded.dictionary) + np.arange(len(passages))
    return np.insert(
        encoded.indices.to_numpy(), words.offsets.to_numpy()[1:], terminators
    )


WORD_UNIT = TextUnit(bytes.split, b" ".join, _word_hashes, _word_symbols)


def _remove_word_spans(text: bytes, spans: list[int] | None) -> tuple:
    words = text.split()
    kept_segments, removed_spans = remove_spans(words, spans)
    return len(words), b" ".join(chain.from_iterable(kept_segments)), removed_spans


def remove_copied_words(
    documents: DataFrame, min_words: int = 50, **sizes: int
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``removed`` (the maximal removed spans as word offsets) and ``kept`` (the remaining words joined
    by single spaces). Words must match exactly. Repeats within a document or between rows with the same id are
    kept, so duplicate rows get the same result. ``sizes`` is passed to :class:`RepeatSearch`.
    """
    repeated_spans = find_repeated_spans(
        RepeatSearch(WORD_UNIT, min_words, long_repeats, **sizes), documents
    )
    copied_spans = group_spans_by_document(repeated_spans.filter("first_doc < doc_key"))
    return_type = f"n_words long, kept binary, removed {SPANS_TYPE}"
    result = apply_annotations(
        documents,
        copied_spans,
        lambda annotation: apply_arrow_udf(
            _remove_word_spans, return_type, text_bytes(), annotation["spans"]
        ),
    )
    return result.withColumn("kept", result["kept"].cast("string"))
