"""Detect tandem repeats in text, such as degenerate model output and keyword spam.

A *run* is a maximal span of words with a minimal period ``q``, meaning that words ``q`` positions apart are equal. It
is at least two periods long. Runs of all periods are detected, one *octave* (period range ``[P, 2P)``) at a time:

1. Place a *boundary* every ``P`` words, so that every run in the octave has a boundary among its repeated words.
2. Explode long texts into tiles, whose size and overlap grow with the octave, and rebalance the tiles across tasks.
   Small octaves share one tiling. A short text is a single tile and is processed without a shuffle.
3. At each boundary, use two Z-functions to compute the forward and backward match lengths for all periods in the
   octave at once. This produces run *fragments*, each at least as long as the boundary spacing.
4. Shuffle fragments by document and period, and merge those that overlap or are adjacent.

Words are compared by exact dictionary codes rather than hashes. Worst-case complexity is O(n log n) for n words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    lit,
    sort_array,
)

from forecourt.llm.batches import apply_arrow_udf, iter_row_ranges
from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    apply_annotations,
    identity_columns,
    stored,
    text_bytes,
)
from forecourt.llm.words import split_words, iter_text_chunks

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"

# A tile contains the word codes starting at offset. It covers the boundaries in [first, last) and the periods in
# [shortest, longest).
_TILE_SCHEMA = "doc_key long, text_key int, offset long, first long, last long, shortest long, longest long, codes array<int>"
# Every word in [start, stop) equals the word one period later.
_FRAGMENT_SCHEMA = "doc_key long, text_key int, period long, start long, stop long"
# Ratio of tile width to longest period. This limits a tile's overlap to half its width.
_PERIODS_PER_TILE = 4
_PADDING_CODE = -1


def z_function(symbols: Sequence[int], num_shifts: int) -> list[int]:
    """Return the common prefix length of ``symbols`` and its suffix at each shift below ``num_shifts`` (0 at shift 0)."""
    size = len(symbols)
    z_values, left, right = [0] * num_shifts, 0, 0
    for shift in range(1, min(num_shifts, size)):
        length = min(right - shift, z_values[shift - left]) if shift < right else 0
        while shift + length < size and symbols[length] == symbols[shift + length]:
            length += 1
        if shift + length > right:
            left, right = shift, shift + length
        z_values[shift] = length
    return z_values


def find_boundary_fragments(
    codes: np.ndarray, boundary: int, octave: int, spacing: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, stop) for the octave's fragments that cover ``boundary`` and at least ``spacing`` words."""
    forward_z = z_function(
        codes[boundary : boundary + 2 * octave + spacing].tolist(), 2 * octave
    )
    # If the words after the boundary repeat with a shorter period, its multiples cannot be minimal periods.
    multiples = set()
    for period in range(1, octave):
        if forward_z[period] >= period and period not in multiples:
            multiples.update(range(2 * period, period + forward_z[period] + 1, period))
    periods = [
        period
        for period in range(octave, 2 * octave)
        if forward_z[period] and period not in multiples
    ]
    if not periods:
        return

    reversed_codes = codes[max(0, boundary - spacing) : boundary + periods[-1]][
        ::-1
    ].tolist()
    pattern = reversed_codes[periods[-1] :]
    origin = len(pattern) + 1 + periods[-1]
    backward_z = z_function(
        [*pattern, _PADDING_CODE, *reversed_codes], origin - periods[0] + 1
    )
    for period in periods:
        if backward_z[origin - period] + forward_z[period] >= spacing:
            yield period, boundary - backward_z[origin - period], boundary + forward_z[
                period
            ]


def _candidate_boundary_mask(
    codes: np.ndarray, boundaries: np.ndarray, octave: int, spacing: int
) -> np.ndarray:
    """Return the indices of the boundaries that may lie in a fragment, so the rest can skip the Z-functions.

    The prefilter relies on every fragment extending half the spacing in at least one direction.
    """
    windows = sliding_window_view(
        np.append(codes, np.full(2 * octave, _PADDING_CODE, codes.dtype)), octave
    )
    boundary_indices, period_offsets = np.nonzero(
        windows[boundaries + octave] == codes[boundaries, None]
    )
    left = boundaries[boundary_indices]
    right = boundaries[boundary_indices] + octave + period_offsets
    is_candidate = np.zeros(len(boundary_indices), bool)
    for direction in (1, -1):
        steps = direction * np.unique(np.linspace(0, (spacing - 1) // 2, 4, dtype=int))
        matches = [
            codes.take(left + step, mode="clip")
            == codes.take(right + step, mode="clip")
            for step in steps
        ]
        is_candidate |= np.all(matches, axis=0)
    return np.unique(boundary_indices[is_candidate])


@dataclass(frozen=True)
class PeriodicRunSearch:
    """Search for runs of at least ``min_words``. The minimum tile size, ``tile_words``, does not affect results."""

    min_words: int = 12
    tile_words: int = 1 << 13

    def spacing(self, octave: int) -> int:
        """Return the boundary spacing, which is the minimum number of repeated words in any run of the octave."""
        return max(octave, (self.min_words + 1) // 2)

    def tiling(self, n_words: int) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Yield (end, offset, first, last, shortest, longest) for each tile, whose words span ``[offset, end)``."""
        min_period, max_period = 1, 2
        while 2 * min_period <= n_words:
            while 2 * max_period * _PERIODS_PER_TILE <= self.tile_words:
                max_period *= 2
            width = max(self.tile_words, max_period * _PERIODS_PER_TILE)
            if width >= n_words:
                yield n_words, 0, 0, n_words, min_period, n_words // 2 + 1
                return
            margin = self.spacing(max_period // 2)
            for start in range(0, n_words, width):
                end = min(n_words, start + width + max_period + margin)
                yield end, max(0, start - margin), start, min(
                    n_words, start + width
                ), min_period, max_period
            min_period = max_period
            max_period = 2 * max_period

    def explode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode texts into tiles. Tiles duplicate a long text many times, so they are emitted in multiple batches."""
        for texts in (
            batch[rows]
            for batch in batches
            for rows in iter_row_ranges(batch["content"])
        ):
            words, lengths = split_words(texts["content"])
            codes, text_starts = (
                words.dictionary_encode().indices.to_numpy(),
                np.cumsum(lengths) - lengths,
            )
            eligible_rows = np.flatnonzero(lengths >= self.min_words)
            tiles = (
                (row, *tile)
                for row in eligible_rows
                for tile in self.tiling(int(lengths[row]))
            )
            while tile_batch := list(islice(tiles, len(texts))):
                rows, ends, offsets, *bounds = np.array(tile_batch).T
                tile_codes = np.concatenate(
                    [
                        codes[a:b]
                        for a, b in zip(
                            text_starts[rows] + offsets, text_starts[rows] + ends
                        )
                    ]
                )
                code_lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(ends - offsets)), tile_codes
                )
                columns = [
                    *texts.select(IDENTITY_COLUMNS).take(rows).columns,
                    offsets,
                    *bounds,
                    code_lists,
                ]
                yield pa.record_batch(
                    columns,
                    [
                        *IDENTITY_COLUMNS,
                        "offset",
                        "first",
                        "last",
                        "shortest",
                        "longest",
                        "codes",
                    ],
                )

    def solve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the run fragments in each tile. Tiles are processed independently."""
        for tiles in (
            batch[rows] for batch in batches for rows in iter_row_ranges(batch["codes"])
        ):
            if fragments := list(self._fragments(tiles)):
                rows, *fragment_columns = np.array(fragments).T
                columns = [
                    *tiles.select(IDENTITY_COLUMNS).take(rows).columns,
                    *fragment_columns,
                ]
                yield pa.record_batch(
                    columns, [*IDENTITY_COLUMNS, "period", "start", "stop"]
                )

    def _fragments(self, tiles: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        codes = tiles["codes"].flatten().to_numpy()
        ends = np.cumsum(tiles["codes"].value_lengths().to_numpy())
        starts = np.append(0, ends[:-1])
        offset, first, last, min_period, max_period = (
            column.to_numpy() for column in tiles.columns[2:7]
        )
        for octave in (
            1 << power for power in range(int(max_period.max() - 1).bit_length())
        ):
            spacing = self.spacing(octave)
            start_index = -(-first // spacing)
            stop_index = -(-last // spacing)
            counts = np.where(
                (min_period <= octave) & (octave < max_period),
                stop_index - start_index,
                0,
            )
            tile_rows = np.repeat(np.arange(len(tiles)), counts)
            boundaries = (
                np.arange(len(tile_rows)) + (stop_index - np.cumsum(counts))[tile_rows]
            ) * spacing - offset[tile_rows]

            # Merge overlapping or adjacent fragments within a tile before emitting them.
            pending_spans = {}
            for index in _candidate_boundary_mask(
                codes, starts[tile_rows] + boundaries, octave, spacing
            ):
                row = tile_rows[index]
                for period, *span in find_boundary_fragments(
                    codes[starts[row] : ends[row]], boundaries[index], octave, spacing
                ):
                    start = span[0] + offset[row]
                    stop = span[1] + offset[row]
                    previous_span = pending_spans.get((row, period), (start, stop))
                    if previous_span[1] < start:
                        yield row, period, *previous_span
                        previous_span = start, stop
                    pending_spans[row, period] = min(start, previous_span[0]), max(
                        stop, previous_span[1]
                    )
            yield from ((*key, *span) for key, span in pending_spans.items())


def merge_fragments(fragments: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping or adjacent fragments per document and period, keeping those long enough to be runs."""
    keys = [*IDENTITY_COLUMNS, "period"]
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Duplicate rows produce identical fragments. Deduplicate before the window to avoid skewing a single task.
    flagged = fragments.distinct().withColumn("opens", col("start") > previous_max_stop)
    with_run_ids = flagged.withColumn("run", count_if("opens").over(window))
    length = (F.max("stop") - F.min("start") + col("period")).alias("length")
    runs = (
        with_run_ids.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), length)
        .drop("run")
    )
    return runs.filter(col("length") >= greatest(lit(min_words), 2 * col("period")))


def find_runs(
    documents: DataFrame, search: PeriodicRunSearch = PeriodicRunSearch()
) -> DataFrame:
    """Return the ``start``, ``length`` and ``period`` of every run, in words, keyed by document identity."""
    texts = documents.select(*identity_columns(), text_bytes())
    # Assume about eight bytes per word, including the space. Both paths give the same runs, so an estimate is enough.
    is_long = F.length("content") > 8 * search.tile_words
    short_text_fragments = texts.filter(~is_long).mapInArrow(
        lambda batches: search.solve(search.explode(batches)), _FRAGMENT_SCHEMA
    )
    tiles = texts.filter(is_long).mapInArrow(search.explode, _TILE_SCHEMA)
    long_text_fragments = tiles.hint("rebalance").mapInArrow(
        search.solve, _FRAGMENT_SCHEMA
    )
    return merge_fragments(
        short_text_fragments.union(long_text_fragments), search.min_words
    )


def _collapse_text(text: bytes, flat_runs: list[int] | None) -> tuple:
    starts, periods, lengths = np.array(flat_runs or [], np.int64).reshape(-1, 3).T
    drop_starts = np.sort(starts + periods)
    drop_stops = np.sort(starts + lengths)
    kept_chunks, n_words = [], 0
    for words in map(bytes.split, iter_text_chunks(text)):
        positions = np.arange(n_words, n_words + len(words))
        n_words += len(words)
        if flat_runs:
            keep_mask = np.searchsorted(
                drop_starts, positions, "right"
            ) == np.searchsorted(drop_stops, positions, "right")
            words = [words[index] for index in np.flatnonzero(keep_mask).tolist()]
        kept_chunks.append(b" ".join(words))
    return (
        n_words,
        list(zip(starts.tolist(), lengths.tolist(), periods.tolist())),
        b" ".join(filter(None, kept_chunks)),
    )


def collapse_runs(
    documents: DataFrame, search: PeriodicRunSearch = PeriodicRunSearch()
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start and period) and ``kept``, the text with each run collapsed to one period.

    Words are compared exactly, and the remaining words are joined with single spaces. Runs may overlap; a word is
    removed if it falls after the first period of any run. Null or empty texts have no runs and an empty ``kept``. Rows
    are processed independently, so null ids and duplicate rows need no special handling. Exploding a long text uses
    about ten times its size in task memory.
    """
    flat_runs = flatten(sort_array(collect_list(array("start", "period", "length"))))
    runs = stored(
        find_runs(documents, search)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(flat_runs.alias("runs"))
    )
    return_schema = f"n_words long, runs {RUNS_TYPE}, kept binary"
    collapsed = apply_annotations(
        documents,
        runs,
        lambda annotation: apply_arrow_udf(
            _collapse_text, return_schema, text_bytes(), annotation["runs"]
        ),
    )
    return collapsed.withColumn("kept", collapsed["kept"].cast("string"))
