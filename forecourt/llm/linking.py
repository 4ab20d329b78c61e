"""Cluster nodes within groups by a pairwise predicate, without materializing all pairs or collecting a large group.

A group that fits in one task is compared there, and only a spanning forest of its edges is emitted. A larger group is
split into blocks, and each block is first compared with itself and with the group's *hub*, its most central node. For
a cluster of near-duplicates, this connects almost all nodes in linear time. Two nodes that are both connected to the
hub need no comparison, so a second pass compares only the remaining nodes with the rest of their group, block by
block. The components are exact, and only the second pass is superlinear: its cost is the number of unconnected nodes
times the size of their group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import iter_sorted_groups
from forecourt.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from forecourt.llm.corpus import stored
from forecourt.operators.joins import lookup_join

# Returns the adjacency matrix for two batches of nodes. Both are the same object when a block is compared with itself.
PairPredicate = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

_BLOCK_PAIR_KEY = ("group", "low", "high")
_BLOCK_PAIRS_PER_BATCH = 256


def _block_id(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("group", "node"), num_blocks)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _find_edges(
    assignments: DataFrame, nodes: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Compare the nodes assigned to each ``(low, high)`` block pair and return edges that connect the matches."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_tables = []
        for block_pair in iter_sorted_groups(batches, _BLOCK_PAIR_KEY):
            left = right = block_pair
            if block_pair["low"][0] != block_pair["high"][0]:
                in_low_block = (
                    block_pair["part"].to_numpy() == block_pair["low"].to_numpy()
                )
                left = block_pair.filter(in_low_block)
                right = block_pair.filter(~in_low_block)
            if len(left) and len(right):
                left_idx, right_idx = np.nonzero(predicate(left, right))
                edge_tables.append(
                    contract_to_stars(
                        left["node"].to_numpy()[left_idx],
                        right["node"].to_numpy()[right_idx],
                    )
                )
            if len(edge_tables) == _BLOCK_PAIRS_PER_BATCH:
                yield from pa.concat_tables(edge_tables).combine_chunks().to_batches()
                edge_tables = []
        if edge_tables:
            yield from pa.concat_tables(edge_tables).combine_chunks().to_batches()

    joined_df = lookup_join(
        assignments.select(*_BLOCK_PAIR_KEY, "part", "node"), nodes, ["node"]
    )
    return (
        joined_df.repartition(*_BLOCK_PAIR_KEY)
        .sortWithinPartitions(*_BLOCK_PAIR_KEY)
        .mapInArrow(compare_blocks, EDGE_SCHEMA)
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add each node's component root as ``root_col``, defaulting to the node itself if it is not in ``roots``."""
    return lookup_join(
        df, roots.toDF(node_col, root_col), [node_col], "left"
    ).withColumn(root_col, coalesce(root_col, node_col))


def connected_components_within_groups(
    members: DataFrame, nodes: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Return the :func:`connected_components` of all within-group pairs that satisfy a symmetric ``predicate``.

    ``members`` has one row per distinct ``(group, node)`` pair, with the node's ``load`` (the fraction of a block it
    occupies) and ``centrality`` (used to select hubs). Neither affects the result. ``nodes`` has one row per
    ``node``, with the columns that ``predicate`` reads.
    """
    hub = F.max(struct("centrality", "node"))["node"].alias("hub")
    group_stats = members.groupBy("group").agg(ceil(F.sum("load")).alias("parts"), hub)
    large_groups = stored(group_stats.filter("parts > 1"))

    non_hub_members = lookup_join(members, large_groups, ["group"], "left").filter(
        "hub IS NULL OR node != hub"
    )
    assignments = non_hub_members.select(
        "group", "node", _block_id(coalesce("parts", lit(1))).alias("part")
    )
    assignments = assignments.union(
        large_groups.select("group", "hub", _explode_range(col("parts")))
    )
    roots = connected_components(
        _find_edges(
            assignments.withColumns({"low": col("part"), "high": col("part")}),
            nodes,
            predicate,
        )
    )
    if large_groups.isEmpty():
        return roots

    labeled_members = with_root(
        with_root(lookup_join(members, large_groups, ["group"]), roots),
        roots,
        "hub",
        "hub_root",
    )
    labeled_members = stored(
        labeled_members.select(
            "group", "node", "load", (col("root") != col("hub_root")).alias("apart")
        )
    )
    is_unconnected = col("apart")
    unresolved_groups = labeled_members.groupBy("group").agg(
        ceil(F.sum(when(is_unconnected, col("load")))).alias("apart_parts"),
        ceil(F.sum(when(~is_unconnected, col("load")))).alias("hub_parts"),
    )
    unresolved_groups = stored(unresolved_groups.filter("apart_parts > 0"))
    if unresolved_groups.isEmpty():
        return roots

    # Blocks of unconnected nodes get the lowest ids and pair with every block. Hub blocks never pair with each other.
    block_id = when(is_unconnected, _block_id("apart_parts")).otherwise(
        col("apart_parts") + _block_id("hub_parts")
    )
    other_block_id = _explode_range(
        col("apart_parts") + when(is_unconnected, col("hub_parts")).otherwise(0)
    )
    assignments = lookup_join(labeled_members, unresolved_groups, ["group"]).select(
        "group", "node", block_id.alias("part"), other_block_id.alias("met")
    )
    assignments = assignments.withColumns(
        {"low": least("part", "met"), "high": greatest("part", "met")}
    )
    return connected_components(
        roots.union(_find_edges(stored(assignments), nodes, predicate))
    )
