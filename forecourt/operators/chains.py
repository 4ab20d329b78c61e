"""Resolve chains of key-to-key links to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize_and_count


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Return the terminal ``chain_end`` and the number of ``hops`` for every ``node`` in ``links`` (node, target).

    Each node has one outgoing link. A path that enters a cycle resolves to the cycle's smallest node, with null hops.

    Uses pointer jumping: each iteration extends a node's pointer by its target's pointer, doubling the distance
    covered, so a chain of a million links takes twenty iterations.
    """
    # `least` is the smallest node that the pointer starts from or skips over.
    pointers = links.select(
        "node",
        "target",
        lit(1).cast("bigint").alias("hops"),
        col("node").alias("least"),
        lit(True).alias("open"),
    )
    pointers, open_count = materialize_and_count(pointers, col("open"))
    max_hops = 1
    # On an acyclic chain, the open node nearest the end is resolved in the next iteration. So once an iteration
    # resolves nothing, only paths into cycles remain, and as many hops as there are open nodes are enough
    # to reach any cycle and to traverse it completely.
    made_progress = True
    while open_count and (made_progress or max_hops < open_count):
        pointers, remaining = materialize_and_count(
            _double_pointers(pointers), col("open")
        )
        made_progress = remaining < open_count
        open_count = remaining
        max_hops = max_hops * 2

    cycles = pointers.filter("open").select(
        col("node").alias("target"), col("least").alias("least_on_loop")
    )
    return lookup_join(pointers, cycles, ["target"], "left").select(
        "node",
        coalesce("least_on_loop", "target").alias("chain_end"),
        when(~col("open"), col("hops")).alias("hops"),
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Extend each open pointer by its target's pointer, or mark it resolved if the target has no outgoing link."""
    successors = pointers.select(
        col("node").alias("target"),
        struct("target", "hops", "least", "open").alias("next"),
    )
    extended = lookup_join(
        pointers.filter("open"), successors, ["target"], "left"
    ).select(
        "node",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        least("least", "next.least").alias("least"),
        coalesce("next.open", lit(False)).alias("open"),
    )
    return pointers.filter(~col("open")).unionByName(extended)
