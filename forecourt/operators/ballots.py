"""Compact single-row encodings for sets and for weighted votes on many items.

Shuffling a set as (id, item) rows costs one row per item per destination. Instead, items are ranked by descending
frequency, and each set is stored as a delta-encoded, compressed list of ranks, at about two bytes per item.
A *ballot* is a row (id, items, holders, weight). Its vote for each of its ``items`` is ``weight`` times that item's
count in ``holders``, or just ``weight`` if ``holders`` is null.
"""

import sys
import zlib
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, inline, size, struct, udf

from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n_rows, with_row_number
from forecourt.sources.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORE_DECIMALS = 9


class PackedSets(NamedTuple):
    # Columns: (item, holders, rank). Ranked from 1 by descending holders (item frequency), then by item.
    ranks: DataFrame
    # Columns: (id, rank, holders).
    members: DataFrame
    # Columns: (id, size, items).
    sets: DataFrame


def pack_ints(values: np.ndarray, width: int = 4) -> bytes:
    """Compress small unsigned integers. Bytes are grouped by significance first, as most high-order bytes are zero."""
    return zlib.compress(
        values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes(), 1
    )


def unpack_ints(packed: bytes, width: int = 4) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(width, -1)
        .T.copy()
        .view(f"<u{width}")
        .ravel()
    )


def pack_ranks(sorted_ranks: np.ndarray) -> bytes:
    return pack_ints(np.diff(sorted_ranks, prepend=0))


def unpack_ranks(packed: bytes) -> np.ndarray:
    return unpack_ints(packed).cumsum(dtype=np.int64)


def unpack_ranks_column(items_col: str) -> Column:
    """Decode a column of packed items into an array of ranks."""
    return udf(lambda packed: unpack_ranks(packed).tolist(), "array<bigint>")(items_col)


def build_packed_sets(members: DataFrame) -> PackedSets:
    """Rank items by frequency and pack each set into one row. ``members`` must contain distinct (id, item) rows."""
    item_counts = materialize(members.groupBy("item").agg(count("*").alias("holders")))
    ranks = materialize(
        with_row_number(item_counts, [], [desc("holders"), "item"], "rank")
    )
    ranked_members = materialize(
        lookup_join(members, ranks, ["item"]).select("id", "rank", "holders")
    )
    rank_lists = (
        ranked_members.repartition("id")
        .groupBy("id")
        .agg(collect_list("rank").alias("ranks"))
    )
    packed_items = udf(lambda item_ranks: pack_ranks(np.sort(item_ranks)), "binary")(
        "ranks"
    )
    sets = materialize(
        rank_lists.select(
            "id", size("ranks").alias("size"), packed_items.alias("items")
        )
    )
    return PackedSets(ranks, ranked_members, sets)


def _unpack_votes(ballot) -> tuple[np.ndarray, np.ndarray]:
    ranks = unpack_ranks(ballot.items)
    return ranks, ballot.weight * (
        np.ones(len(ranks)) if ballot.holders is None else unpack_ints(ballot.holders)
    )


def explode_votes(ballots: DataFrame, packed: PackedSets) -> DataFrame:
    """Explode ballots into (id, item, vote) rows."""
    unpack_udf = udf(
        lambda ballot: list(
            zip(*(column.tolist() for column in _unpack_votes(ballot)))
        ),
        _rank_pairs_type("vote"),
    )
    votes = ballots.select(
        "id", inline(unpack_udf(struct("items", "holders", "weight")))
    )
    return lookup_join(votes, packed.ranks, ["rank"]).select("id", "item", "vote")


def _rank_pairs_type(value_field: str) -> str:
    return f"array<struct<rank: bigint, {value_field}: double>>"


def recommend_top_items(
    ballots: DataFrame, packed: PackedSets, top_n: int, popularity_weight: float
) -> DataFrame:
    """Return (id, place, item, score) rows for the ``top_n`` highest-scoring items not already in each set.

    The score is the sum of the set's votes for the item, plus ``popularity_weight`` divided by the square root of the
    item's rank, so the most popular items are candidates even without votes. Each set's ballots are aggregated in a
    single task, so the number of ballots per set should be small.
    """
    num_items = packed.ranks.count()

    def select_top_candidates(
        items: bytes, set_ballots: list | None
    ) -> list[tuple[int, float]]:
        existing_ranks = unpack_ranks(items)
        popular_ranks = np.arange(1, min(len(existing_ranks) + top_n, num_items) + 1)
        ranks, votes = map(
            np.concatenate,
            zip(
                (popular_ranks, np.zeros(len(popular_ranks))),
                *map(_unpack_votes, set_ballots or []),
            ),
        )
        ranks, inverse = np.unique(ranks, return_inverse=True)
        scores = np.bincount(inverse, votes) + popularity_weight / np.sqrt(ranks)
        is_new = ~np.isin(ranks, existing_ranks)
        ranks, scores = ranks[is_new], scores[is_new]
        # Also keep scores that could tie with the top-N cutoff after rounding.
        is_candidate = (
            scores
            >= np.sort(scores)[-top_n:].min(initial=np.inf) - 2 * 10.0**-_SCORE_DECIMALS
        )
        return list(zip(ranks[is_candidate].tolist(), scores[is_candidate].tolist()))

    ballots_by_set = (
        ballots.repartition("id")
        .groupBy("id")
        .agg(collect_list(struct("items", "holders", "weight")))
    )
    sets_with_ballots = packed.sets.join(
        ballots_by_set.toDF("id", "cast"), "id", "left"
    )
    candidates_df = sets_with_ballots.select(
        "id",
        inline(
            udf(select_top_candidates, _rank_pairs_type("score"), useArrow=False)(
                "items", "cast"
            )
        ),
    )
    rounded_df = candidates_df.withColumn("score", F.round("score", _SCORE_DECIMALS))
    top_items_df = get_top_n_rows(rounded_df, ["id"], [desc("score"), "rank"], top_n)
    return lookup_join(top_items_df, packed.ranks, ["rank"]).select(
        "id", "place", "item", "score"
    )
