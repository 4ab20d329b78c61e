"""Top-n, ranks and running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
)

from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def get_top_n_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rank_col``.

    For ``n`` up to 1,000 Spark applies the limit within each input partition before the shuffle, so a
    group's task receives at most ``n`` rows per partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= n
    )


def get_top_n_values(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the ``n`` highest distinct values of each group, treating null as the highest.

    Joining these back finds all top rows, including ties, without moving them into one task as a dense rank would.
    For ``n`` up to 1,000, only rows with one of their input partition's ``n`` highest values are shuffled.
    """
    order_by = [desc_nulls_first(value_col)]
    local_rank = dense_rank().over(
        Window.partitionBy(*group_cols, "_origin").orderBy(*order_by)
    )
    ranked = rows.select(
        *group_cols, value_col, spark_partition_id().alias("_origin")
    ).withColumn("_rank", local_rank)
    distinct_values = (
        ranked.filter(col("_rank") <= n).select(*group_cols, value_col).distinct()
    )
    return get_top_n_rows(distinct_values, group_cols, order_by, n).drop("place")


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    /,
    **amounts: Column,
) -> DataFrame:
    """For each non-null amount, add its cumulative sum ``running_<name>`` and its group total ``group_<name>``.

    The rows are range-partitioned evenly, and each partition is summed independently. A group that
    spans several partitions is then offset by its totals from the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = ["_slice", *group_cols]

    # These windows process only one row per group and partition.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()])
        .select(
            *partition_keys,
            count("*").over(group_window).alias("_slices"),
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_earlier_{name}")
                for name in amounts
            ],
            *[
                F.sum(f"_{name}").over(group_window).alias(f"_group_{name}")
                for name in amounts
            ],
        )
        .filter(col("_slices") > 1)
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, amount in amounts.items():
        running = F.sum(amount).over(running_window) + coalesce(
            f"_earlier_{name}", lit(0)
        )
        total = coalesce(f"_group_{name}", F.sum(amount).over(full_window))
        totals += [running.alias(f"running_{name}"), total.alias(f"group_{name}")]
    # Only a partition's first and last groups can cross its boundaries, so this broadcasts at most two rows per partition.
    joined = lookup_join(
        partitioned, broadcast(offsets), partition_keys, "left", nulls_match=True
    )
    return joined.select(*rows.columns, *totals)


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "place",
) -> DataFrame:
    """Number all rows of each group from 1, like ``row_number``."""
    numbered = with_running_totals(rows, group_cols, order_by, place=lit(1))
    return numbered.withColumnRenamed("running_place", rank_col).drop("group_place")


def with_dense_rank(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank all rows of each group by ``value_col``, descending with nulls first, like ``dense_rank``."""
    ranks = with_row_number(
        rows.select(*group_cols, value_col).distinct(),
        group_cols,
        [desc_nulls_first(value_col)],
        rank_col,
    )
    return lookup_join(rows, ranks, [*group_cols, value_col], "left", nulls_match=True)


def compute_lower_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact lower ``median`` of a non-null column, and its row count ``group_rows``.

    Spark's exact percentile keeps all values of a group in one buffer; this uses a cumulative histogram instead.
    """
    histogram = rows.groupBy(*group_cols, value_col).count()
    cumulative = with_running_totals(
        histogram, group_cols, [value_col], rows=col("count")
    )
    running_count = col("running_rows")
    group_size = col("group_rows")
    contains_median = (running_count * 2 >= group_size) & (
        (running_count - col("count")) * 2 < group_size
    )
    return cumulative.filter(contains_median).select(
        *group_cols, col(value_col).alias("median"), "group_rows"
    )
