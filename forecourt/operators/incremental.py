"""Merge a batch into a stored table. For tables partitioned by month, only the batch's months are rewritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.store import Months, Table, Transaction


def sum_by_month(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by ``keys``, in one shuffle that also clusters each month into a few balanced partitions.

    Intended for keys with few rows each, where map-side aggregation would only consume task memory.
    """
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    partition_cols = sorted(keys, key=lambda key: key != "month_start")
    return rows.repartitionByRange(*partition_cols).groupBy(*keys).agg(*sums)


def merge_totals(
    transaction: Transaction,
    table: Table,
    totals: DataFrame,
    keys: Sequence[str],
    months: Months | None = None,
) -> None:
    """Add a batch's totals to the stored totals with the same keys. All non-key columns must be additive.

    ``months`` must include every month in the batch. A total stays null until a non-null value is added to it. If
    ``table.comes_arranged`` is set, the batch may contain duplicate keys.
    """
    if table.comes_arranged:
        totals = sum_by_month(transaction.read(table, months).unionByName(totals), keys)
    elif transaction.has(table):
        stored = transaction.read(table, months)
        sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
        totals = stored.union(totals.select(*stored.columns)).groupBy(*keys).agg(*sums)
    transaction.replace(table, totals, months)


def upsert(
    transaction: Transaction,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    months: Months | None = None,
) -> None:
    """Insert a batch's rows, replacing any stored rows with the same keys. Key comparison is null-safe."""
    unchanged = lookup_join(
        transaction.read(table, months),
        updates.select(*keys),
        keys,
        "left_anti",
        nulls_match=True,
    )
    transaction.replace(table, unchanged.unionByName(updates), months)
