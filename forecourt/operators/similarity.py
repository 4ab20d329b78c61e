"""Nearest-neighbour search over sets by Jaccard similarity.

Identical sets are deduplicated before the search, and the exact similarity is computed for every candidate pair.
The default search has no false negatives:

- Most pairs go through a prefix filter (Bayardo, Ma and Srikant, 2007; Wang, Li and Feng, 2012). With each set's items
  sorted by ascending frequency, two sets that must share ``k`` items have a match before their last ``k - 1`` items.
  :mod:`forecourt.operators.prefixes` can therefore skip each set's most frequent items without missing a pair.
- A set is *dense* if its high-frequency items alone could meet the threshold. The filter would prune almost no pairs of
  dense sets, so :mod:`forecourt.operators.all_pairs` compares those by brute force. That cost is quadratic in the
  number of dense sets.

Both paths shuffle each set as a single packed row.

With ``exact=False`` the candidates come from :mod:`forecourt.operators.minhash` instead. The candidate count is linear
in the number of sets, but recall drops as more sets are similar to each other.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    udf,
    xxhash64,
)

from forecourt.operators.all_pairs import find_top_pairs
from forecourt.operators.ballots import build_packed_sets, unpack_ranks
from forecourt.operators.duplicates import copied_groups
from forecourt.operators.joins import lookup_join
from forecourt.operators.minhash import find_lsh_candidate_pairs
from forecourt.operators.prefixes import find_candidate_pairs, is_dense
from forecourt.operators.ranking import get_top_n_rows, with_row_number
from forecourt.sources.workspace import materialize

# Approximate tile size for comparing dense sets. An item in more sets than this counts as high-frequency.
_TILE_SETS = 1000
# Approximate number of items per block when joining a set's items to other rows.
_ITEMS_PER_BLOCK = 1000


def find_most_similar(
    members: DataFrame, threshold: float, n: int, min_items: int = 1, exact: bool = True
) -> DataFrame:
    """Return the ``n`` most similar other sets, as ``peer``, for each ``id`` in the distinct (id, item) rows.

    Only sets with at least ``min_items`` items and pairs with a ``similarity`` of at least ``threshold`` are included.
    Ties are broken by ascending ``peer``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(str(threshold))
    if exact:
        packed = build_packed_sets(members)
        sets = packed.sets.filter(col("id").isNotNull() & (col("size") >= min_items))
        duplicates = copied_groups(sets, [], "id", ["items"]).select("id", "original")
        pairs = _find_exact_pairs(
            lookup_join(sets, duplicates, ["id"], "left_anti"),
            packed.ranks,
            min_similarity,
            n,
        )
    else:
        sets = materialize(
            members.groupBy("id")
            .agg(count("*").alias("size"))
            .filter(col("size") >= min_items)
        )
        members = lookup_join(members, sets, ["id"])
        duplicates = copied_groups(members, [], "id", ["item"]).select("id", "original")
        members = materialize(lookup_join(members, duplicates, ["id"], "left_anti"))
        pairs = _count_shared_items(
            find_lsh_candidate_pairs(members, float(min_similarity)), members
        )

    id_map = lookup_join(sets, duplicates, ["id"], "left").select(
        "id", coalesce("original", "id").alias("original")
    )
    self_pairs = id_map.filter(col("id") == col("original")).select(
        "original", "original", lit(1.0)
    )
    edges = (
        _filter_similar_pairs(pairs, min_similarity)
        .withColumnRenamed("id", "original")
        .union(self_pairs)
    )

    # Only the first n + 1 IDs of each distinct set can appear in any top n; the extra one allows for the self-match.
    peer_ids = get_top_n_rows(id_map, ["original"], ["id"], n + 1).selectExpr(
        "original AS other", "id AS peer"
    )
    order_by = [desc("similarity"), "peer"]
    nearest = get_top_n_rows(
        lookup_join(edges, peer_ids, ["other"]), ["original"], order_by, n + 1
    )
    peers = lookup_join(
        id_map, nearest.select("original", "peer", "similarity"), ["original"]
    ).filter("id != peer")
    return get_top_n_rows(peers, ["id"], order_by, n).select("id", "peer", "similarity")


def explode_set_items(
    rows: DataFrame, members: DataFrame, key: str, item: str
) -> DataFrame:
    """Explode each row into one row per ``item`` of the set identified by its ``key``.

    The join is salted by block so that the fan-out of a very large set is spread across tasks.
    """
    block_counts = members.groupBy(key).agg(
        ceil(count("*") / _ITEMS_PER_BLOCK).alias("blocks")
    )
    items = lookup_join(members, block_counts, [key]).select(
        key, item, pmod(xxhash64(item), "blocks").alias("block")
    )
    rows = lookup_join(rows, block_counts, [key]).withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return lookup_join(rows, items, [key, "block"]).drop("block", "blocks")


def _find_exact_pairs(
    sets: DataFrame, ranks: DataFrame, threshold: Fraction, n: int
) -> DataFrame:
    """Return every (``id``, ``other``) pair of packed sets that meets the threshold and is in the top ``n`` for ``id``.

    The result may include extra pairs. ``shared`` is the intersection size and ``sizes`` is the sum of both set sizes.
    """
    max_frequent_rank = ranks.filter(col("holders") > _TILE_SETS).count()
    frequent_count = udf(
        lambda items: int((unpack_ranks(items) <= max_frequent_rank).sum()), "int"
    )("items")
    sets = materialize(
        with_row_number(sets, [], ["size", "id"], "number").withColumn(
            "crowded", frequent_count
        )
    )

    pairs = materialize(find_candidate_pairs(sets, threshold))
    for side in ("small", "large"):
        pairs = lookup_join(
            pairs,
            sets.select(col("number").alias(side), struct("*").alias(f"{side}_set")),
            [side],
        )
    count_shared = udf(
        lambda *pair: len(np.intersect1d(*map(unpack_ranks, pair), assume_unique=True)),
        "bigint",
    )
    sparse_pairs = pairs.select(
        stack(
            lit(2), "small_set.id", "large_set.id", "large_set.id", "small_set.id"
        ).alias("id", "other"),
        count_shared("small_set.items", "large_set.items").alias("shared"),
        (col("small_set.size").cast("bigint") + col("large_set.size")).alias("sizes"),
    )
    return sparse_pairs.unionByName(
        find_top_pairs(sets.filter(is_dense(threshold)), n, _TILE_SETS, threshold)
    )


def _filter_similar_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``id``, ``other``) pairs that meet the threshold, with their Jaccard ``similarity``."""
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    similar_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "id", "other", (intersection_size / union_size).alias("similarity")
    )


def _count_shared_items(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``shared`` items per (``small``, ``large``) pair and emit both directions as (``id``, ``other``)."""
    small_items = explode_set_items(
        materialize(candidates),
        members.selectExpr("id AS small", "item"),
        "small",
        "item",
    )
    shared_items = small_items.join(
        members.selectExpr("id AS large", "item"), ["large", "item"], "left_semi"
    )
    pair_ids = stack(lit(2), "small", "large", "large", "small").alias("id", "other")
    return (
        shared_items.groupBy("small", "large", "sizes")
        .count()
        .select(pair_ids, col("count").alias("shared"), "sizes")
    )
