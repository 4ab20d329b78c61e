"""Helpers for joining large DataFrames to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StringType

_HASH_SLOTS = 1 << 24
_COPIES_PER_BLOCK = 10_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one or a few rows per key.

    There is no broadcast hint: Spark broadcasts the table if its size is under the threshold and
    shuffles it otherwise. Adaptive query execution then splits skewed partitions, but only if both sides come directly
    from a shuffle, and a table that was just aggregated by the same key does not. The join conditions used here
    partition by expressions other than the bare key, which forces the required shuffle on both sides.
    """
    aliases = {key: f"_table_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if not nulls_match:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in on))
        if [side.schema[key].dataType for side in (rows, table) for key in on] == [
            StringType()
        ] * 2:
            condition = [
                _hashed_text_equals(col(key), col(alias))
                for key, alias in aliases.items()
            ]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _hashed_text_equals(left: Column, right: Column) -> Column:
    """Build a string equality condition that makes Spark join on a 64-bit hash, which is up to twice as fast.

    ``between`` rules out hash collisions; a plain equality would become part of the join key again.
    """
    return (xxhash64(left) == xxhash64(right)) & left.between(right, right)


def with_shared_exchange(rows: DataFrame) -> DataFrame:
    """Add a shuffle exchange that all branches of a plan reuse, so that the upstream plan runs only once.

    Shuffling by all columns keeps Spark from pruning different columns in each branch. A filter on just one branch
    would still be pushed below the shuffle and prevent that branch from reusing the exchange.
    """
    return rows.hint("rebalance", *rows.columns)


def replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, or once if that column is null. Large counts are split across tasks."""
    num_copies = coalesce(count_col, lit(1))
    block_start = col("_first")
    blocks = rows.withColumn(
        "_first", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_BLOCK)))
    )
    copy_index = explode(
        sequence(block_start, least(block_start + _COPIES_PER_BLOCK - 1, num_copies))
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("_copy", copy_index)
        .drop("_first", "_copy")
    )


def prefilter_by_key_hash(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` before a join to those whose key may be in ``table``, without shuffling them.

    Like a Bloom filter with one hash function, this broadcasts only which of a fixed number of hash slots the table's
    keys occupy, which bounds its size. Many millions of keys cause more false positives, but never false negatives.
    """
    slot = pmod(F.hash(key), lit(_HASH_SLOTS))
    return rows.join(
        broadcast(table.select(slot.alias("_slot")).distinct()),
        slot == col("_slot"),
        "left_semi",
    )


def with_membership_flag(
    rows: DataFrame,
    flag_col: str,
    members: DataFrame,
    on: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's key occurs in ``members``, which may contain duplicates."""
    flags = members.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, flags, on, "left", nulls_match).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def with_group_totals(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group.

    A window would move each group into a single task. This aggregates in parallel and joins the totals
    back, so it scans ``rows`` twice: materialize them first if they are expensive to compute.
    """
    group_totals = rows.groupBy(*group_cols).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return lookup_join(rows, group_totals, group_cols, "left", nulls_match=True)
