"""Regression discontinuity estimate of the programme's effect on sales.

Dealers just above and just below the eligibility threshold differ mostly by chance, but only those above it
can earn incentives. A discontinuity in sales at the threshold can therefore be attributed to the programme.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from forecourt.functions.money import coalesce_zero, ratio
from forecourt.operators.discontinuity import estimate_discontinuity
from forecourt.plans.base.dealers import aggregate_active_regions
from forecourt.plans.base.eligibility import exceeds_peer_threshold, build_peer_scores
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, split_sales
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

# Critical value for a two-sided 95% confidence interval.
_CONFIDENCE_Z_SCORE = 1.96


def compute_distance_from_threshold(
    penetration: DataFrame, register: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Return each dealer-month's eligibility (``treated``) and its best score's relative ``distance`` from the threshold."""
    threshold = ratio(col("peer_total"), col("peer_count")) * float(
        programme.eligibility_ratio
    )
    return (
        build_peer_scores(penetration, aggregate_active_regions(register))
        .dropna(subset=["month_start", "score"])
        .filter(col("peer_total") > 0)
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            F.max(col("score").cast("double") / threshold - 1).alias("distance"),
            bool_or(exceeds_peer_threshold(programme.eligibility_ratio)).alias(
                "treated"
            ),
        )
    )


def estimate_sales_lift(
    distances: DataFrame,
    monthly_sales: DataFrame,
    objectives: DataFrame,
    months_after: Sequence[int] = (-1, 0, 1),
    bandwidths: Sequence[float] = (0.05, 0.1, 0.2),
    max_attainment: float = 5.0,
) -> DataFrame:
    """Estimate the relative ``lift`` in non-tire sales caused by eligibility, per lag and bandwidth.

    Sales are normalised by the month's objective to control for dealer size and seasonality. A negative
    ``months_after`` is a placebo test: eligibility cannot raise earlier sales, so a significant lift there means that
    the treated and control groups are not comparable. ``extra_sales`` is the lift in dollars per eligible dealer-month.

    Every month with an objective is included, with missing sales as zero, so the lift captures any effect on whether
    a dealer sells at all. The main estimate is uncapped. To show its sensitivity to outliers such as misplaced decimal
    points, ``capped_lift`` and ``capped_extra_sales`` repeat it with sales and returns clipped to ``max_attainment``
    times the objective. ``capped_months`` is the number of clipped dealer-months.
    """
    outcomes = get_sales_targets(objectives).join(
        monthly_sales, DEALER_MONTH_KEYS, "left"
    )
    outcome = ratio(coalesce_zero("non_tire_sales"), col("objective")).alias("outcome")
    observations = materialize(
        distances.withColumn(
            "bandwidth", explode(lit([float(bandwidth) for bandwidth in bandwidths]))
        )
        .filter(F.abs("distance") < col("bandwidth"))
        .withColumn("months_after", explode(lit(list(months_after))))
        .withColumn("month_start", add_months("month_start", "months_after"))
        .join(
            outcomes.select(*DEALER_MONTH_KEYS, "objective", outcome), DEALER_MONTH_KEYS
        )
    )
    group_keys = ["months_after", "bandwidth"]
    group_stats = observations.groupBy(*group_keys).agg(
        avg(when(col("treated"), col("objective"))).alias("mean_objective"),
        count_if(F.abs("outcome") > max_attainment).alias("capped_months"),
    )
    capped_outcome = greatest(
        lit(-max_attainment), least("outcome", lit(max_attainment))
    )
    capped_estimates = estimate_discontinuity(
        observations.withColumn("outcome", capped_outcome), group_keys, cluster="dealer"
    )
    capped_estimates = capped_estimates.selectExpr(
        *group_keys, "effect AS capped_effect", "baseline AS capped_baseline"
    )
    effect = col("effect")
    margin = col("standard_error") * _CONFIDENCE_Z_SCORE
    return (
        estimate_discontinuity(observations, group_keys, cluster="dealer")
        .join(group_stats, group_keys)
        .join(capped_estimates, group_keys)
        .select(
            *group_keys,
            col("treated_rows").alias("eligible_months"),
            col("untreated_rows").alias("ineligible_months"),
            F.round(try_divide(effect, "baseline"), 6).alias("lift"),
            F.round(try_divide(effect - margin, "baseline"), 6).alias("lift_low"),
            F.round(try_divide(effect + margin, "baseline"), 6).alias("lift_high"),
            F.round(effect * col("mean_objective"), 2).alias("extra_sales"),
            "capped_months",
            F.round(try_divide("capped_effect", "capped_baseline"), 6).alias(
                "capped_lift"
            ),
            F.round(col("capped_effect") * col("mean_objective"), 2).alias(
                "capped_extra_sales"
            ),
        )
    )


def incentive_sales_effect(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Estimate the programme's incremental sales by comparing dealers just above and below the eligibility threshold."""
    inputs = Inputs(spark, input_dir)
    distances = compute_distance_from_threshold(
        inputs.penetration, inputs.register, programme
    )
    return estimate_sales_lift(
        distances,
        split_sales(inputs.ledger, inputs.catalog, programme),
        inputs.objectives,
    )
