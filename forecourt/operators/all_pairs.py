"""Top-N set similarity search by exhaustive all-pairs comparison.

Sets are sorted by size and partitioned into tiles. Each pair of tiles is compared once, in a single task, unless their
set sizes differ too much for any pair to reach the similarity threshold. A set's global top ``n`` is contained in its
top ``n`` per tile pair, so each task emits only those. Total work is quadratic in the number of similarly sized sets,
but the work per task is bounded.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from forecourt.operators.ballots import unpack_ranks
from forecourt.operators.ranking import with_running_totals
from forecourt.sources.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of (id, item) rows per tile. Large sets are spread over more tiles to stay within it.
_MEMBERS_PER_TILE = 1_000_000
# Number of items processed at a time when counting shared items.
_ITEMS_PER_CHUNK = 256


def candidate_tile_ranges(
    size_bounds: Sequence[tuple[int, int]], threshold: Fraction
) -> list[list[int]]:
    """Return the first and last candidate tile for each tile, given their (min, max) set sizes in ascending order.

    The Jaccard similarity of two sets is at most the ratio of the smaller size to the larger.
    """
    min_sizes, max_sizes = zip(*size_bounds)
    return [
        [
            bisect_left(max_sizes, low * threshold),
            bisect_right(min_sizes, high / threshold) - 1,
        ]
        for low, high in size_bounds
    ]


def find_top_pairs(
    sets: DataFrame, n: int, sets_per_tile: int, threshold: Fraction
) -> DataFrame:
    """Given packed sets (id, size, items), return pairs that include each ``id``'s ``n`` most similar ``other`` sets.

    Each pair has its intersection size (``shared``) and the sum of both set sizes (``sizes``). Ties are broken by the
    smaller id. Pairs with a similarity below ``threshold`` may be omitted.
    """
    sets = sets.select("id", col("size").cast("bigint"), "items")
    empty_df = sets.selectExpr(
        "id", "id AS other", "size AS shared", "size AS sizes"
    ).limit(0)
    if sets.count() < 2:
        return empty_df

    # Cap each set's load at one tile so that tile numbers are contiguous.
    load = least(
        greatest("size", lit(_MEMBERS_PER_TILE // sets_per_tile)),
        lit(_MEMBERS_PER_TILE),
    )
    tile = (
        call_function("div", col("running_load") - 1, lit(_MEMBERS_PER_TILE))
        .cast("int")
        .alias("tile")
    )
    sets = materialize(
        with_running_totals(sets, [], ["size", "id"], load=load).select(
            *sets.columns, tile
        )
    )
    # Safe to collect two values per tile: the comparison becomes infeasible long before they could exhaust driver memory.
    size_bounds = (
        sets.groupBy("tile")
        .agg(F.min("size"), F.max("size"))
        .sort("tile")
        .drop("tile")
        .collect()
    )
    tile_range = lit(candidate_tile_ranges(size_bounds, threshold))[col("tile")]
    tile_pairs = sets.withColumn(
        "met", explode(sequence(tile_range[0], tile_range[1]))
    ).withColumns({"low": least("tile", "met"), "high": greatest("tile", "met")})

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, n)

    return tile_pairs.groupBy("low", "high").applyInArrow(
        compare_tile_pair, empty_df.schema
    )


def _unpack_sets(sets: pa.Table) -> pa.ListArray:
    return pa.array(
        [unpack_ranks(items) for items in sets["items"].to_pylist()],
        pa.list_(pa.int64()),
    )


def _compare_tiles(tile_pair: pa.Table, n: int) -> pa.Table:
    """Return the top ``n`` matches in the opposite tile for each set in either tile. A tile may be paired with itself."""
    tile_pair = tile_pair.sort_by("id")
    low, high = (
        tile_pair.filter(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("low", "high")
    )
    shared_counts = count_shared_items(_unpack_sets(low), _unpack_sets(high))
    if tile_pair["low"][0] == tile_pair["high"][0]:
        np.fill_diagonal(shared_counts, 0)
        return _select_top_matches(low, high, shared_counts, n)
    return pa.concat_tables(
        [
            _select_top_matches(low, high, shared_counts, n),
            _select_top_matches(high, low, shared_counts.T.copy(), n),
        ]
    )


def count_shared_items(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and the sets in ``right``."""
    item_counts = pa.concat_arrays([left.flatten(), right.flatten()]).value_counts()
    items_by_frequency = item_counts.field("values").take(
        pc.array_sort_indices(item_counts.field("counts"), order="descending")
    )
    shared_counts = np.zeros((len(left), len(right)), np.int64)
    for (rows, left_items), (columns, right_items) in zip(
        _iter_item_chunks(left, items_by_frequency),
        _iter_item_chunks(right, items_by_frequency),
    ):
        right_counts = np.bincount(right_items, minlength=_ITEMS_PER_CHUNK)
        match_counts = right_counts[left_items]
        # Matrix multiplication is cheaper for frequent items, and enumerating matches for rare ones. Both are exact.
        if match_counts.sum() * 4 > shared_counts.size:
            left_matrix, right_matrix = (
                np.zeros((num_sets, _ITEMS_PER_CHUNK), np.float32)
                for num_sets in shared_counts.shape
            )
            left_matrix[rows, left_items] = right_matrix[columns, right_items] = 1
            shared_counts += (left_matrix @ right_matrix.T).astype(np.int64)
        else:
            match_indices = np.repeat(
                right_counts.cumsum()[left_items] - match_counts.cumsum(), match_counts
            ) + np.arange(match_counts.sum())
            np.add.at(
                shared_counts,
                (np.repeat(rows, match_counts), columns[match_indices]),
                1,
            )
    return shared_counts


def _iter_item_chunks(
    sets: pa.ListArray, items: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of ``items``, yield the set index and in-chunk offset of every occurrence, sorted by offset."""
    codes = pc.index_in(sets.flatten(), items).to_numpy()
    order = np.argsort(codes)
    codes = codes[order]
    set_indices = sets.value_parent_indices().to_numpy()[order]
    chunk_ends = np.searchsorted(
        codes, np.arange(_ITEMS_PER_CHUNK, len(items), _ITEMS_PER_CHUNK)
    )
    return zip(
        np.split(set_indices, chunk_ends),
        np.split(codes % _ITEMS_PER_CHUNK, chunk_ends),
    )


def _select_top_matches(
    queries: pa.Table, candidates: pa.Table, shared_counts: np.ndarray, n: int
) -> pa.Table:
    """Return each query set's top ``n`` overlapping candidates. Candidates are sorted, so ties go to the smaller id."""
    size_sums = queries["size"].to_numpy()[:, None] + candidates["size"].to_numpy()
    similarity = shared_counts / (size_sums - shared_counts)
    for _ in range(min(n, len(candidates))):
        similarity[np.arange(len(queries)), similarity.argmax(axis=1)] = -1
    rows, columns = np.nonzero((similarity < 0) & (shared_counts > 0))
    arrays = [
        queries["id"].take(rows),
        candidates["id"].take(columns),
        shared_counts[rows, columns],
        size_sums[rows, columns],
    ]
    return pa.table(arrays, ["id", "other", "shared", "sizes"])
