"""Find candidate pairs of similar sets with MinHash LSH. The number of pairs is linear in the number of sets.

This is an LSH forest (Bawa, Condie and Ganesan, 2005). In each tree, a set's first MinHash value selects its bucket
and further values subdivide the bucket. Sorting a bucket by those values makes its smallest sub-buckets adjacent,
and each set is paired with the next few. Recall therefore drops as a bucket grows.
"""

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    size,
    xxhash64,
)

from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_row_number
from forecourt.sources.workspace import materialize

_NUM_HASHES = 256
# Number of bits that each additional MinHash value contributes to a set's 60-bit path within its bucket.
_PATH_BITS = (12, 8, *[4] * 10)
# A pair is dropped if its estimated similarity is more than this many standard errors below the threshold.
_ERROR_MARGIN_SIGMAS = 3


def _tree_keys(signatures: DataFrame, num_trees: int) -> DataFrame:
    """Compute each set's ``bucket`` and ``path`` in every tree.

    The trees are exploded into rows that share one expression. One expression per tree would be too large to compile.
    """
    hash_indices = [
        tuple(random.Random(tree).sample(range(_NUM_HASHES), len(_PATH_BITS)))
        for tree in range(num_trees)
    ]
    index_arrays = ", ".join(f"array{indices}" for indices in hash_indices)
    path_terms = [
        f"(signature[further[{level}]] & {2**bits - 1}) * {2 ** sum(_PATH_BITS[level + 1 :])}L"
        for level, bits in enumerate(_PATH_BITS)
    ]
    return signatures.selectExpr(
        "*", f"posexplode(array({index_arrays})) AS (tree, further)"
    ).selectExpr(
        "struct(size, id) AS own",
        f"xxhash64(tree, signature[tree % {_NUM_HASHES}]) AS bucket",
        f"{' + '.join(path_terms)} AS path",
    )


def find_lsh_candidate_pairs(
    members: DataFrame, threshold: float, num_trees: int = 100, num_neighbors: int = 2
) -> DataFrame:
    """Return candidate pairs of a ``small`` and a ``large`` set and their summed ``sizes``, from distinct rows (id, item).

    Increasing ``num_trees`` or ``num_neighbors`` improves recall at a proportional cost.
    """
    minhash_exprs = ", ".join(f"min(hash(code, {seed}))" for seed in range(_NUM_HASHES))
    signatures = materialize(
        members.select("id", xxhash64("item").alias("code"))
        .groupBy("id")
        .agg(
            count("*").alias("size"), expr(f"array({minhash_exprs})").alias("signature")
        )
    )
    keys = materialize(_tree_keys(signatures, num_trees))
    ranked = materialize(
        with_row_number(keys, ["bucket"], ["path", "own"]).drop("path")
    )
    probes = ranked.withColumn(
        "place", explode(sequence(col("place") + 1, col("place") + num_neighbors))
    )
    pairs = (
        probes.join(ranked.withColumnRenamed("own", "other"), ["bucket", "place"])
        .select(least("own", "other").alias("a"), greatest("own", "other").alias("b"))
        .filter(col("a.size") >= floor(col("b.size") * threshold))
        .selectExpr("a.id AS small", "b.id AS large", "a.size + b.size AS sizes")
        .distinct()
    )
    for side in ("small", "large"):
        pairs = lookup_join(
            pairs,
            signatures.selectExpr(f"id AS {side}", f"signature AS of_{side}"),
            [side],
        )
    min_matches = _NUM_HASHES * threshold - _ERROR_MARGIN_SIGMAS * math.sqrt(
        _NUM_HASHES * threshold * (1 - threshold)
    )
    num_matches = _NUM_HASHES - size(array_except("of_small", "of_large"))
    return pairs.filter(num_matches >= min_matches).select("small", "large", "sizes")
