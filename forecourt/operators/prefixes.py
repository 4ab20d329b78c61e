"""Find candidate pairs for a Jaccard similarity join, using a prefix filter that avoids a row per pair and item.

For each pair, the smaller set skips its most frequent items, and the rest of the required overlap must come from its
other items. Each of those that the pair shares adds a vote, weighted by its fraction of that remaining overlap. Nearly
all pairs co-occur by chance and stay far below one full vote, so votes are summed in NumPy and shuffled in compressed
form, at one or two bytes each.

High-frequency (``crowded``) items add no votes. This bounds the pairs per item, so the total number of votes is linear
in the number of sets.
"""

import math
import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from forecourt.operators.ballots import pack_ints, unpack_ranks_column, unpack_ints

# Serialize the helpers with their tasks, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A candidate pair must have this fraction of its required overlap among its rarer items.
_EVIDENCE_FRACTION = Fraction(1, 3)
# Votes are quantized to this many levels, rounding up, so that they fit in a byte.
_FULL_VOTE_WEIGHT = 256
# Items are partitioned into groups of about this many (set, item) rows, processed in batches of about this many pairs.
_GROUP_MEMBERS = 200_000
_STEP_PAIRS = 2_000_000
# Number of sets whose votes are aggregated together in one block.
_BLOCK_SETS = 512


def _round_down_threshold(threshold: Fraction) -> Fraction:
    """Round the threshold down so that its numerator or denominator times a set's size fits in 64 bits."""
    return Fraction(max(1, math.floor(threshold * 10**9)), 10**9)


def is_dense(threshold: Fraction) -> Column:
    """Return whether a set could reach the threshold on its high-frequency (``crowded``) items alone."""
    threshold = _round_down_threshold(threshold)
    return (
        col("crowded").cast("bigint") * threshold.denominator
        >= col("size").cast("bigint") * threshold.numerator
    )


def find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``small`` and ``large`` set numbers of all pairs that reach the threshold, with few false positives.

    ``sets`` has rows (number, size, crowded, items), numbered in order of size. The first ``crowded`` of the packed
    ``items`` are the high-frequency ones. Pairs of two dense sets are excluded.
    """
    max_number, num_postings = sets.agg(
        F.max("number"), F.sum(col("size") - col("crowded"))
    ).first()
    stride = (max_number or 0) + 1
    num_groups = (num_postings or 0) // _GROUP_MEMBERS + 1
    rounded_threshold = _round_down_threshold(threshold)
    postings = sets.select(
        "number",
        "size",
        "crowded",
        posexplode(unpack_ranks_column("items")).alias("before", "rank"),
    )
    postings = postings.filter("before >= crowded").withColumn(
        "group", col("rank") % num_groups
    )

    def compute_votes(group_postings: pa.Table) -> pa.Table:
        records = [
            record
            for pairs, votes in _iter_pair_votes(
                group_postings, rounded_threshold, stride
            )
            for record in _pack_vote_blocks(pairs, votes, stride)
        ]
        return pa.Table.from_pylist(
            records, pa.schema({"block": pa.int64(), "votes": pa.binary()})
        )

    def filter_pairs(block_votes: pa.Table) -> pa.Table:
        return _filter_voted_pairs(block_votes, stride)

    packed_votes = postings.groupBy("group").applyInArrow(
        compute_votes, "block bigint, votes binary"
    )
    return packed_votes.groupBy("block").applyInArrow(
        filter_pairs, "small bigint, large bigint"
    )


def _ceil_multiply(counts: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-counts * share.numerator // share.denominator)


def _iter_pair_votes(
    postings: pa.Table, threshold: Fraction, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the pairs that share one of these items, encoded as ``small * stride + large``, and their votes."""
    postings = postings.sort_by([("rank", "ascending"), ("number", "ascending")])
    rank, number, size, num_frequent, position = (
        postings[name].to_numpy().astype(np.int64)
        for name in ("rank", "number", "size", "crowded", "before")
    )
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = _ceil_multiply(size, threshold)
    dense = num_frequent >= min_overlap

    # The larger its partner, the more overlap a set needs and the more items it skips. So a set's partners for an item
    # are the sets that follow it in that item's posting list, up to a maximum size.
    max_required_overlap = np.minimum(
        size, _ceil_multiply(position + 1, 1 / (1 - _EVIDENCE_FRACTION)) - 1
    )
    max_partner_size = np.clip(
        max_required_overlap * overlap_ratio.denominator // overlap_ratio.numerator
        - size,
        0,
        size.max(),
    )
    item_offset = rank * (size.max() + 1)
    partner_counts = np.maximum(
        np.searchsorted(item_offset + size, item_offset + max_partner_size, "right")
        - np.arange(1, len(size) + 1),
        0,
    )

    split_points = np.searchsorted(
        partner_counts.cumsum(),
        np.arange(_STEP_PAIRS, partner_counts.sum(), _STEP_PAIRS),
    )
    for batch in np.split(np.arange(len(size)), split_points):
        counts = partner_counts[batch]
        small = np.repeat(batch, counts)
        large = np.repeat(batch + 1 + counts - counts.cumsum(), counts) + np.arange(
            len(small)
        )
        is_eligible = ~(dense[small] & dense[large])
        small = small[is_eligible]
        large = large[is_eligible]

        required_overlap = _ceil_multiply(size[small] + size[large], overlap_ratio)
        skipped = required_overlap - _ceil_multiply(
            required_overlap, _EVIDENCE_FRACTION
        )
        # At least one set is not dense, so they share fewer high-frequency items than the larger set's minimum overlap.
        skipped = np.where(
            skipped >= num_frequent[small],
            skipped,
            np.minimum(num_frequent[small], min_overlap[large] - 1),
        )
        yield number[small] * stride + number[large], -(
            -_FULL_VOTE_WEIGHT // (required_overlap - skipped)
        )


def _sum_votes_by_pair(
    pairs: np.ndarray, votes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order and their summed votes, capped at one full vote."""
    pairs, inverse = np.unique(pairs, return_inverse=True)
    return pairs, np.minimum(np.bincount(inverse, votes), _FULL_VOTE_WEIGHT).astype(
        np.int64
    )


def _pack_vote_blocks(
    pairs: np.ndarray, votes: np.ndarray, stride: int
) -> Iterator[dict]:
    """Yield one record per block of small sets, with its ``votes`` packed together with the delta-encoded pairs."""
    pairs, votes = _sum_votes_by_pair(pairs, votes)
    blocks, pairs = np.divmod(pairs, _BLOCK_SETS * stride)
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    deltas = np.diff(pairs, prepend=0)
    deltas[starts] = pairs[starts]
    for block, entries in zip(
        blocks[starts].tolist(),
        np.split(deltas * _FULL_VOTE_WEIGHT + votes - 1, starts[1:]),
    ):
        yield {"block": block, "votes": pack_ints(entries, 8)}


def _filter_voted_pairs(block_votes: pa.Table, stride: int) -> pa.Table:
    """Return the pairs in one block whose votes sum to at least one full vote."""
    entries = [
        np.divmod(unpack_ints(packed, 8).astype(np.int64), _FULL_VOTE_WEIGHT)
        for packed in block_votes["votes"].to_pylist()
    ]
    pairs = np.concatenate([deltas.cumsum() for deltas, _ in entries])
    pairs, votes = _sum_votes_by_pair(
        pairs, np.concatenate([votes + 1 for _, votes in entries])
    )
    small, large = np.divmod(pairs[votes == _FULL_VOTE_WEIGHT], stride)
    return pa.table(
        {"small": small + block_votes["block"][0].as_py() * _BLOCK_SETS, "large": large}
    )
