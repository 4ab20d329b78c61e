"""Distributed search for repeated windows, shared by the suffix array and suffix tree implementations.

No single task can index a whole corpus, and shuffling every suffix would move hundreds of times the corpus size.
Instead, each window is keyed by an *anchor* (a minimizer): the smallest hash of its fixed-length substrings. Equal
windows have equal anchors, as do most adjacent windows, which are therefore shuffled together as one *passage*.

1. An anchor that occurs only once rules out a repeat, so its passage is never extracted.
2. Identical passages are deduplicated, keeping their copy count and first document.
3. If an anchor is skewed, with too many distinct passages, they are re-anchored on progressively longer substrings.
   Steps 1 and 2 are reapplied to the resulting pieces, and text is extracted only for the distinct pieces that remain.
4. Each task indexes the suffixes of its passages, one block at a time, and emits the repeats that it finds.

Hashes only determine how windows are partitioned. The index checks window equality on the text itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from forecourt.llm import runs
from forecourt.llm.batches import apply_arrow_udf, iter_column_chunks
from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    join_annotations,
    stored,
    text_bytes,
)
from forecourt.operators.joins import lookup_join

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_SEGMENT_SCHEMA = (
    "doc_key long, text_key int, anchor long, start int, windows int, places int"
)
_PASSAGES_TYPE = (
    "array<struct<anchor: long, start: int, windows: int, passage: binary>>"
)
_PIECES_TYPE = (
    "array<struct<anchor: long, start: int, windows: int, places: int, digest: long>>"
)
_PASSAGE_KEY = ["anchor", "digest"]
_PARENT_KEY = ["parent_anchor", "parent_digest"]
_MATCH_SCHEMA = "anchor long, digest long, begin long, end long, first_doc long"
# Long texts are anchored in chunks of this many windows. Positions within a chunk must fit in the position mask.
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 22) - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_XORSHIFT_BITS = np.uint64(29)


class TextUnit(NamedTuple):
    """The unit in which windows are measured, such as bytes or words."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    # Returns an unsigned 64-bit hash of each unit. Must be deterministic across tasks.
    hashes: Callable[[Sequence], np.ndarray]
    # Encodes the units of several passages as collision-free symbols, with one separator after each passage.
    symbols: Callable[[pa.Array], np.ndarray]


class SuffixGroups(NamedTuple):
    """Runs of suffixes, where the suffixes in each run share a common prefix of ``lengths`` symbols."""

    suffixes: np.ndarray
    opens: np.ndarray
    lengths: np.ndarray | int


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> _XORSHIFT_BITS) * _ODD_MULTIPLIER + right


def _find_anchor_segments(
    hashes: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Group adjacent windows by anchor into rows of (anchor, first window, window count, anchor occurrences)."""
    substring_hashes = (
        _sliding_reduce(hashes, anchor_length, _combine_hashes) * _ODD_MULTIPLIER
    )
    # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
    packed = substring_hashes & ~_POSITION_MASK | np.arange(
        len(substring_hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(packed, window - anchor_length + 1, np.minimum)
    change_points = np.flatnonzero(runs.run_start_mask(minimizers))
    anchors = substring_hashes[minimizers[change_points] & _POSITION_MASK].view(
        np.int64
    )
    # In periodic text the anchor changes position but not value. Merge such segments, up to about one window's length.
    run_starts, occurrences = runs.run_bounds(
        runs.run_start_mask(anchors, change_points // window)
    )
    starts = change_points[run_starts]
    return np.array(
        [
            anchors[run_starts],
            starts,
            np.append(starts[1:], len(minimizers)) - starts,
            occurrences,
        ]
    ).T


@dataclass(frozen=True)
class RepeatSearch:
    """Executor-side logic for finding repeated windows. The two size limits bound memory and never affect results."""

    unit: TextUnit
    window: int
    # Takes the symbols, the suffixes to index and the window length, and groups suffixes sharing at least one window.
    index: Callable[[np.ndarray, np.ndarray, int], Iterable[SuffixGroups]]
    block_bytes: int = 1 << 20
    passages_per_anchor: int = 1 << 12

    def __post_init__(self):
        if not 0 < self.window <= int(_POSITION_MASK) - _WINDOWS_PER_CHUNK:
            raise ValueError(f"A window of {self.window} is out of range")

    def _anchor(self, units: Sequence, anchor_length: int) -> np.ndarray:
        segments = [np.empty((0, 4), np.int64)]
        for offset in range(0, len(units) - self.window + 1, _WINDOWS_PER_CHUNK):
            hashes = self.unit.hashes(
                units[offset : offset + _WINDOWS_PER_CHUNK + self.window - 1]
            )
            segments.append(
                _find_anchor_segments(hashes, self.window, anchor_length)
                + (0, offset, 0, 0)
            )
        return np.concatenate(segments)

    def anchor_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_keys, text_keys, texts in iter_column_chunks(batch.columns):
                segments = [
                    self._anchor(self.unit.split(text), max(1, self.window // 4))
                    for text in texts
                ]
                segment_counts = list(map(len, segments))
                anchors, starts, window_counts, occurrences = np.concatenate(segments).T
                yield pa.record_batch(
                    {
                        "doc_key": np.repeat(doc_keys, segment_counts),
                        "text_key": np.repeat(text_keys, segment_counts).astype(
                            np.int32
                        ),
                        "anchor": anchors,
                        "start": starts.astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "places": occurrences.astype(np.int32),
                    }
                )

    def cut(self, text: bytes, segments: Sequence[int]) -> list[tuple]:
        """Extract passages from a text, given flattened (anchor, first window, window count) triples."""
        units = self.unit.split(text)
        return [
            (
                anchor,
                start,
                num_windows,
                self.unit.join(units[start : start + num_windows + self.window - 1]),
            )
            for anchor, start, num_windows in zip(
                segments[::3], segments[1::3], segments[2::3]
            )
        ]

    def anchor_anew(
        self, anchor_length: int, passage: bytes, segments: Sequence[int]
    ) -> list[tuple]:
        """Split segments of a passage into pieces using longer anchors, and return each with a hash of its text."""
        units, pieces = self.unit.split(passage), []
        for offset, count in zip(segments[1::3], segments[2::3]):
            segment_units = units[offset : offset + count + self.window - 1]
            for anchor, start, num_windows, occurrences in self._anchor(
                segment_units, anchor_length
            ).tolist():
                text = self.unit.join(
                    segment_units[start : start + num_windows + self.window - 1]
                )
                pieces.append(
                    (
                        anchor,
                        offset + start,
                        num_windows,
                        occurrences,
                        xxh3_64_intdigest(text) >> 1,
                    )
                )
        return pieces

    def index_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Rebatch passages sorted by anchor into blocks that never split an anchor, and index each block."""
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            anchor_starts = np.flatnonzero(
                runs.run_start_mask(buffer["anchor"].to_numpy())
            )
            cumulative_bytes = np.cumsum(pc.binary_length(buffer["passage"]).to_numpy())
            boundaries = anchor_starts[
                runs.run_start_mask(cumulative_bytes[anchor_starts] // self.block_bytes)
            ]
            for begin, end in pairwise(boundaries):
                yield self._search_block(buffer[begin:end])
            buffer = buffer[boundaries[-1] :]
        if buffer is not None:
            yield self._search_block(buffer)

    def _search_block(self, block: pa.RecordBatch) -> pa.RecordBatch:
        window_counts = block["windows"].to_numpy().astype(np.int64)
        sizes = window_counts + self.window
        offsets = np.cumsum(sizes) - sizes
        # Skip the last ``window`` symbols of each passage, separator included, since no window starts there.
        suffixes = np.arange(window_counts.sum()) + np.repeat(
            np.arange(len(block)) * self.window, window_counts
        )

        copies = np.repeat(block["copies"].to_numpy(), sizes)
        first_doc = np.repeat(block["first_doc"].to_numpy(), sizes)
        lengths = np.full(sizes.sum(), self.window, np.int32)
        for members, is_group_start, prefix_lengths in self.index(
            self.unit.symbols(block["passage"]), suffixes, self.window
        ):
            copies[members] = runs.reduce_over_runs(
                np.add, copies[members], is_group_start
            )
            first_doc[members] = runs.reduce_over_runs(
                np.minimum, first_doc[members], is_group_start
            )
            lengths[members] = prefix_lengths

        # Merge repeats at consecutive positions with the same first document, leaving only maximal matches.
        repeated = suffixes[copies[suffixes] > 1]
        run_starts = np.flatnonzero(
            runs.run_start_mask(
                repeated - np.arange(len(repeated)), first_doc[repeated]
            )
        )
        starts = repeated[run_starts]
        passage_indices = np.searchsorted(offsets, starts, side="right") - 1
        return pa.record_batch(
            {
                "anchor": block["anchor"].take(passage_indices),
                "digest": block["digest"].take(passage_indices),
                "begin": starts - offsets[passage_indices],
                "end": np.maximum.reduceat(repeated + lengths[repeated], run_starts)
                - offsets[passage_indices],
                "first_doc": first_doc[starts],
            }
        )


def find_repeated_spans(search: RepeatSearch, documents: DataFrame) -> DataFrame:
    """Return the half-open spans from ``start`` to ``stop`` that consist of repeated windows, by document identity.

    Every window in a span also occurs in ``first_doc``, and every repeated window lies in a span whose ``first_doc``
    is the smallest id of any document containing it. Spans may overlap.
    """
    occurrences = _candidates(search, documents.select("doc_id", "text"))
    passages = occurrences.groupBy(*_PASSAGE_KEY, "windows", "passage").agg(
        F.count("*").alias("copies"), F.min("doc_key").alias("first_doc")
    )
    passage_counts = occurrences.groupBy("anchor").agg(
        count_distinct("digest").alias("passages")
    )
    skewed_anchors = stored(
        passage_counts.filter(col("passages") > search.passages_per_anchor).select(
            "anchor"
        )
    )
    if skewed_anchors.isEmpty():
        matches = _index(search, passages)
    else:
        skewed_matches = _search_skewed_anchors(
            search,
            stored(lookup_join(passages, skewed_anchors, ["anchor"], "left_semi")),
        )
        matches = _index(
            search, lookup_join(passages, skewed_anchors, ["anchor"], "left_anti")
        ).union(skewed_matches)
    return lookup_join(occurrences.drop("passage"), matches, _PASSAGE_KEY).select(
        *IDENTITY_COLUMNS,
        (col("start") + col("begin")).cast("int").alias("start"),
        (col("start") + col("end")).cast("int").alias("stop"),
        "first_doc",
    )


def _candidates(search: RepeatSearch, documents: DataFrame) -> DataFrame:
    """Return every occurrence of a passage whose anchor appears more than once, with the passage text."""
    segments = stored(
        documents.select(*identity_columns(), text_bytes()).mapInArrow(
            search.anchor_texts, _SEGMENT_SCHEMA
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .filter("places > 1")
    )
    candidate_segments = (
        lookup_join(
            segments, repeated_anchors.select("anchor").hint("shuffle_hash"), ["anchor"]
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            flatten(collect_set(array("anchor", "start", "windows"))).alias("stretches")
        )
    )
    texts = join_annotations(documents, stored(candidate_segments), "wanted", "inner")
    extracted = apply_arrow_udf(
        search.cut, _PASSAGES_TYPE, text_bytes(), col("wanted.stretches")
    )
    occurrences = texts.select(
        "wanted.doc_key", "wanted.text_key", extracted.alias("cut")
    ).select(*IDENTITY_COLUMNS, inline("cut"))
    return stored(occurrences.withColumn("digest", xxhash64("passage")))


def _index(search: RepeatSearch, passages: DataFrame) -> DataFrame:
    return (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search.index_passages, _MATCH_SCHEMA)
    )


def _with_segments(parents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Inner-join parent passages to their pieces, flattened into (anchor, first window, window count) triples."""
    segments = flatten(collect_list(array("anchor", "start", "windows"))).alias(
        "stretches"
    )
    return parents.join(pieces.groupBy(*_PARENT_KEY).agg(segments), _PARENT_KEY)


def _reanchor_skewed_passages(search: RepeatSearch, parents: DataFrame) -> DataFrame:
    """Re-anchor passages on longer substrings until no anchor is skewed, returning pieces that may contain a repeat.

    An anchor as long as the window identifies a single text, so the last iteration resolves any remaining skew.
    """
    pending = parents.withColumn("stretches", array("parent_anchor", lit(0), "windows"))
    resolved = []
    for slack in sorted({search.window // 4, search.window // 16, 0}, reverse=True):
        reanchor = partial(search.anchor_anew, search.window - slack)
        reanchored = apply_arrow_udf(
            reanchor, _PIECES_TYPE, col("passage"), col("stretches")
        )
        pieces = stored(
            pending.select(*_PARENT_KEY, reanchored.alias("cut")).select(
                *_PARENT_KEY, inline("cut")
            )
        )
        is_skewed = (count_distinct("digest") > search.passages_per_anchor) & lit(
            slack > 0
        )
        anchor_stats = pieces.groupBy("anchor").agg(
            F.sum("places").alias("in_all"), is_skewed.alias("crowded")
        )
        repeated_anchors = stored(anchor_stats.filter("in_all > 1").drop("in_all"))
        resolved.append(
            lookup_join(pieces, repeated_anchors.filter("NOT crowded"), ["anchor"])
        )
        if repeated_anchors.filter("crowded").isEmpty():
            break
        pending = _with_segments(
            parents, lookup_join(pieces, repeated_anchors.filter("crowded"), ["anchor"])
        )
    return reduce(DataFrame.union, resolved)


def _search_skewed_anchors(search: RepeatSearch, passages: DataFrame) -> DataFrame:
    """Find the same repeats as :func:`_index` in distinct passages whose anchors are too skewed for a single task."""
    parents = passages.withColumnsRenamed(dict(zip(_PASSAGE_KEY, _PARENT_KEY)))
    pieces = stored(
        _reanchor_skewed_passages(search, parents).join(
            parents.select(*_PARENT_KEY, "copies", "first_doc"), _PARENT_KEY
        )
    )
    distinct_pieces = pieces.groupBy(*_PASSAGE_KEY, "windows").agg(
        F.sum("copies").alias("copies"),
        F.min("first_doc").alias("first_doc"),
        F.min(struct(*_PARENT_KEY, "start")).alias("source"),
    )
    distinct_pieces = stored(distinct_pieces.select("*", "source.*").drop("source"))
    extracted = apply_arrow_udf(
        search.cut, _PASSAGES_TYPE, col("passage"), col("stretches")
    )
    texts = (
        _with_segments(parents, distinct_pieces)
        .select(*_PARENT_KEY, extracted.alias("cut"))
        .select(*_PARENT_KEY, inline("cut"))
    )
    matches = _index(
        search,
        distinct_pieces.join(
            texts.select(*_PARENT_KEY, "start", "passage"), [*_PARENT_KEY, "start"]
        ),
    )

    # A duplicated passage already matches in full, so its pieces matter only if they occur in an earlier document.
    full_matches = passages.filter("copies > 1").select(
        *_PASSAGE_KEY, lit(0), col("windows") + search.window - 1, "first_doc"
    )
    piece_matches = lookup_join(
        pieces.withColumnRenamed("first_doc", "own_first"), matches, _PASSAGE_KEY
    )
    new_matches = piece_matches.filter("copies = 1 OR first_doc < own_first")
    parent_matches = new_matches.selectExpr(
        *_PARENT_KEY, "start + begin", "start + end", "first_doc"
    )
    return stored(full_matches.union(parent_matches).toDF(*matches.columns))


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per document, with ``spans`` as a flattened array of (start, stop) pairs sorted by start."""
    flat_spans = flatten(sort_array(collect_set(array("start", "stop"))))
    return stored(spans.groupBy(*IDENTITY_COLUMNS).agg(flat_spans.alias("spans")))


def remove_spans(
    units: Sequence, spans: Sequence[int] | None
) -> tuple[list[Sequence], list[tuple[int, int]]]:
    """Remove spans from :func:`group_spans_by_document`, returning the remaining slices and merged removed ranges."""
    remaining, removed, cursor = [], [], 0
    for start, stop in zip(spans[::2], spans[1::2]) if spans else ():
        if removed and start <= cursor:
            start = removed.pop()[0]
        else:
            remaining.append(units[cursor:start])
        cursor = max(cursor, stop)
        removed.append((start, cursor))
    return [*remaining, units[cursor:]], removed
