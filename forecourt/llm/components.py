"""Distributed connected components for graphs too large for a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from forecourt.llm.corpus import stored
from forecourt.operators.joins import lookup_join

EDGE_SCHEMA = "node long, root long"


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract edges to a star forest (:data:`EDGE_SCHEMA`) linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        src, dst = root[src], root[dst]
    is_non_root = nodes[root] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[root][is_non_root]})


def contract(links: pa.Table) -> pa.Table:
    return contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest member) of its component. Roots have no row of their own.

    Each iteration hash-partitions the edges by their larger endpoint, contracts each partition to stars, and then
    applies pointer jumping to move each edge to its root's root. After an iteration a node has at most one edge from
    each task, so even the hub of a very large component never has all its members shuffled to one task.
    """
    endpoint_cols = ("node", "root")
    links = stored(
        links.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        ).distinct()
    )
    num_edges = links.count()
    while num_edges:
        bucket = pmod(xxhash64("node"), lit(math.ceil(num_edges / links_per_task)))
        contracted_df = stored(
            links.withColumn("share", bucket)
            .groupBy("share")
            .applyInArrow(contract, EDGE_SCHEMA)
        )
        parents_df = (
            contracted_df.groupBy("node")
            .agg(F.min("root").alias("onward"))
            .withColumnRenamed("node", "root")
        )
        joined_df = stored(lookup_join(contracted_df, parents_df, ["root"], "left"))
        links = joined_df.select("node", coalesce("onward", "root").alias("root"))
        num_edges, num_nodes, num_jumps = joined_df.agg(
            count("*"), count_distinct("node"), count("onward")
        ).first()
        if num_edges == num_nodes and not num_jumps:
            break
    return links
