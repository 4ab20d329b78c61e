"""Allocate integer amounts in proportion to weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number

from forecourt.functions.money import whole_quotient
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import SortOrder, with_running_totals
from forecourt.sources.workspace import materialize

# Groups with more rows than this are treated as skewed and processed across multiple tasks.
_TASK_ROWS = 100_000


def apportion(
    rows: DataFrame,
    amounts: DataFrame,
    by: Sequence[str],
    weight: Column,
    ties: SortOrder,
) -> DataFrame:
    """Allocate to each row an integer ``share`` of its group's integer ``amount``, by the largest remainder method.

    ``weight`` must be a positive integer. Each row gets its proportional share, rounded down. The leftover
    units go to the rows with the largest remainders, using ``ties`` as the tie-breaker. The shares in a
    group sum to its amount. Groups missing from ``amounts`` are dropped.
    """
    is_large = (count("*") > _TASK_ROWS).alias("_large")
    totals = materialize(
        rows.groupBy(*by).agg(F.sum(weight).alias("_weights"), is_large)
    )
    groups = materialize(totals.join(amounts, list(by)))
    weighted_amount = col("amount") * weight
    remainder_order = [desc("_lost"), *ties]
    quota_cols = {
        "_floor": whole_quotient(weighted_amount, col("_weights")),
        "_lost": weighted_amount % col("_weights"),
    }

    def compute_shares(df: DataFrame, rank: Column, allocated: Column) -> DataFrame:
        gets_extra = rank <= col("amount") - allocated
        return df.select(
            *rows.columns, (col("_floor") + gets_extra.cast("int")).alias("share")
        )

    # For small groups, the join and the windows share one shuffle. The few large groups are excluded from it.
    large_keys = broadcast(totals.filter("_large").select(*by))
    small_df = (
        rows.join(large_keys, list(by), "left_anti")
        .join(groups, list(by))
        .withColumns(quota_cols)
    )
    window = Window.partitionBy(*by).orderBy(*remainder_order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result = compute_shares(
        small_df, row_number().over(window), F.sum("_floor").over(full_window)
    )
    if groups.filter("_large").isEmpty():
        return result

    large_df = lookup_join(rows, broadcast(groups.filter("_large")), by).withColumns(
        quota_cols
    )
    ranked_df = with_running_totals(
        large_df, by, remainder_order, place=lit(1), given=col("_floor")
    )
    return result.union(
        compute_shares(ranked_df, col("running_place"), col("group_given"))
    )
