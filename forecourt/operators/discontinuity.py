"""Regression discontinuity: estimate the jump in an outcome at the score cutoff that determines treatment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sqrt, try_divide, when

from forecourt.operators.joins import with_group_totals


def estimate_discontinuity(
    observations: DataFrame, group_cols: Sequence[str], cluster: str
) -> DataFrame:
    """Estimate each group's ``effect`` of being ``treated`` on ``outcome`` at the cutoff, where ``distance`` is 0.

    Fits a local linear regression on each side, with a triangular kernel that reaches zero at ``bandwidth``. The
    effect is the difference between the two intercepts (Imbens and Lemieux, 2008), and ``standard_error`` is
    clustered by ``cluster``. Both are null if either side has too few distinct distances to fit a line.
    ``baseline`` is the intercept on the untreated side. The observations are scanned twice.
    """
    x = col("distance")
    y = col("outcome")
    weight = col("weight")
    within_bandwidth = observations.withColumn(
        "weight", 1 - F.abs(x) / col("bandwidth")
    ).filter(weight > 0)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    with_moments = with_group_totals(
        within_bandwidth,
        [*group_cols, "treated"],
        weights=F.sum(weight),
        mean_x=weighted_mean(x),
        mean_y=weighted_mean(y),
        variance=when(
            F.max(x) > F.min(x),
            weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
        ),
        covariance=weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
    )
    scaled_x = try_divide(x - col("mean_x"), "variance")
    residual = y - col("mean_y") - col("covariance") * scaled_x
    # Each side's intercept is a weighted sum of its outcomes, with these weights.
    intercept_weight = weight / col("weights") * (1 - col("mean_x") * scaled_x)
    signed_weight = when(col("treated"), intercept_weight).otherwise(-intercept_weight)

    cluster_totals = with_moments.groupBy(*group_cols, cluster).agg(
        count_if(col("treated") & scaled_x.isNotNull()).alias("treated_rows"),
        count_if(~col("treated") & scaled_x.isNotNull()).alias("untreated_rows"),
        F.sum(signed_weight * y).alias("effect"),
        F.sum(when(~col("treated"), intercept_weight * y)).alias("baseline"),
        F.sum(signed_weight * residual).alias("influence"),
    )
    has_both_sides = (F.sum("treated_rows") > 0) & (F.sum("untreated_rows") > 0)
    return cluster_totals.groupBy(*group_cols).agg(
        F.sum("treated_rows").alias("treated_rows"),
        F.sum("untreated_rows").alias("untreated_rows"),
        when(has_both_sides, F.sum("effect")).alias("effect"),
        F.sum("baseline").alias("baseline"),
        when(has_both_sides, sqrt(F.sum(col("influence") ** 2))).alias(
            "standard_error"
        ),
    )
