"""Neighborhood-based item recommendations for sets, without pairwise set comparisons.

Each set is assigned to the *neighborhoods* (column ``circle``) of its rarest items, and each neighborhood counts how
many of its sets contain each item. Those counts alone give its *cohesion*: the total intersection size over all its
pairs of sets, divided by their total union size. A cohesive neighborhood then recommends its *common* items, those
that appear in at least a quarter of its sets.

The cost is linear in the number of rows, however much the sets overlap. A set is counted once per assigned
neighborhood, and a neighborhood has at most four times as many common items as its average set size. Sets and
common items are both shuffled in the packed format of :mod:`forecourt.operators.ballots`.
"""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    size,
    sort_array,
    struct,
    try_divide,
    udf,
)

from forecourt.operators.ballots import (
    PackedSets,
    pack_ints,
    pack_ranks,
    build_packed_sets,
    unpack_ranks_column,
    explode_votes,
    unpack_ranks,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n_rows
from forecourt.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMMON_ITEM_SHARE = 0.25
# A neighborhood whose sets contain more than this many items in total is aggregated across multiple tasks.
_MAX_ITEMS_PER_TASK = 4_000_000


def assign_neighborhoods(members: DataFrame, num_neighborhoods: int) -> DataFrame:
    """Assign each set to the neighborhoods of its ``num_neighborhoods`` rarest items that also occur in another set.

    Takes rows (id, rank, holders) and returns rows (id, circle). Ties are broken by the smaller item, so that similar
    sets get the same assignment.
    """
    rarest = get_top_n_rows(
        members.filter(col("holders") > 1),
        ["id"],
        ["holders", "rank"],
        num_neighborhoods,
    )
    return rarest.select("id", col("rank").alias("circle"))


def compute_cohesion(item_counts: DataFrame) -> DataFrame:
    """Return the number of ``sets`` and the ``cohesion`` of each neighborhood with at least two sets.

    Takes rows (circle, item, holders). Every set in a neighborhood contains its defining item, and an item that
    occurs in ``h`` sets is in ``h (h - 1) / 2`` pairwise intersections.
    """
    frequency = col("holders").cast("double")
    totals = item_counts.groupBy("circle").agg(
        F.max("holders").alias("sets"),
        F.sum(frequency).alias("held"),
        F.sum(frequency * (frequency - 1) / 2).alias("shared"),
    )
    union_size = (col("sets") - 1) * col("held") - col("shared")
    return totals.filter(col("sets") > 1).select(
        "circle", "sets", try_divide("shared", union_size).alias("cohesion")
    )


def _summarize_neighborhood(sets: list[bytes]) -> tuple[float, bytes, bytes]:
    """Return one neighborhood's cohesion (see :func:`compute_cohesion`), common items and their frequencies."""
    ranks, counts = np.unique(
        np.concatenate([unpack_ranks(items) for items in sets]), return_counts=True
    )
    overlap = int((counts * (counts - 1)).sum()) // 2
    is_common = counts >= len(sets) * _COMMON_ITEM_SHARE
    return (
        overlap / ((len(sets) - 1) * int(counts.sum()) - overlap),
        pack_ranks(ranks[is_common]),
        pack_ints(counts[is_common]),
    )


def _summarize_small_neighborhoods(member_sets: DataFrame) -> DataFrame:
    """Aggregate rows (circle, items) into each neighborhood's ``sets``, ``cohesion``, common ``items`` and ``holders``."""
    grouped = (
        member_sets.repartition("circle")
        .groupBy("circle")
        .agg(collect_list("items").alias("held"))
    )
    summary = udf(
        _summarize_neighborhood,
        "cohesion double, items binary, holders binary",
        useArrow=False,
    )("held").alias("tally")
    return grouped.select("circle", size("held").alias("sets"), summary).select(
        "circle", "sets", "tally.*"
    )


def _summarize_large_neighborhoods(member_sets: DataFrame) -> DataFrame:
    """Compute the same summary as :func:`_summarize_small_neighborhoods` for neighborhoods too large for one task."""
    exploded = member_sets.repartition("circle", "id").select(
        "circle", explode(unpack_ranks_column("items")).alias("item")
    )
    item_counts = materialize(
        exploded.groupBy("circle", "item").agg(count("*").alias("holders"))
    )
    common_items = lookup_join(
        item_counts, compute_cohesion(item_counts), ["circle"]
    ).filter(col("holders") >= col("sets") * _COMMON_ITEM_SHARE)
    grouped = common_items.groupBy("circle", "sets", "cohesion").agg(
        sort_array(collect_list(struct("item", "holders")))
    )
    return grouped.toDF("circle", "sets", "cohesion", "usual").select(
        "circle",
        "sets",
        "cohesion",
        udf(lambda ranks: pack_ranks(np.array(ranks)), "binary")("usual.item").alias(
            "items"
        ),
        udf(lambda counts: pack_ints(np.array(counts)), "binary")(
            "usual.holders"
        ).alias("holders"),
    )


def compute_neighborhood_votes(
    members: DataFrame | PackedSets, num_neighborhoods: int, top_n: int
) -> DataFrame:
    """Return the votes (id, item, vote) from each set's selected neighborhoods, given distinct rows (id, item).

    Each set is assigned to ``num_neighborhoods`` neighborhoods and receives votes from the ``top_n`` most cohesive.
    A vote is the squared cohesion times the fraction of the neighborhood's other sets that contain the item. Votes for
    a set's own items are also returned, but are not meaningful. A set that is the only member of all its neighborhoods
    gets no votes. If the input is packed, the votes are returned packed too.
    """
    if not 0 < top_n <= num_neighborhoods:
        raise ValueError(
            "a set must hear at least one circle, and no more than it joins"
        )
    if not isinstance(members, PackedSets):
        packed = build_packed_sets(members)
        return explode_votes(
            compute_neighborhood_votes(packed, num_neighborhoods, top_n), packed
        )

    assignments = materialize(
        assign_neighborhoods(members.members, num_neighborhoods).join(
            members.sets.select("id", "size"), "id"
        )
    )
    sizes = assignments.groupBy("circle").agg(
        count("*").alias("sets"), (F.sum("size") > _MAX_ITEMS_PER_TASK).alias("large")
    )
    sizes = materialize(sizes.filter(col("sets") > 1))

    def get_member_sets(neighborhoods: DataFrame) -> DataFrame:
        return (
            lookup_join(assignments, neighborhoods, ["circle"], "left_semi")
            .join(members.sets, "id")
            .select("circle", "id", "items")
        )

    summaries = _summarize_small_neighborhoods(
        get_member_sets(sizes.filter("NOT large"))
    )
    if not sizes.filter("large").isEmpty():
        summaries = summaries.unionByName(
            _summarize_large_neighborhoods(get_member_sets(sizes.filter("large")))
        )
    summaries = materialize(summaries)

    cohesion_by_item = summaries.select("circle", "cohesion").join(
        members.ranks.selectExpr("rank AS circle", "item"), "circle"
    )
    top_assignments = get_top_n_rows(
        lookup_join(assignments, cohesion_by_item, ["circle"]),
        ["id"],
        [desc("cohesion"), "item"],
        top_n,
    )
    weight = (col("cohesion") ** 2 / (col("sets") - 1)).alias("weight")
    return lookup_join(
        top_assignments.select("id", "circle"), summaries, ["circle"]
    ).select("id", "items", "holders", weight)
