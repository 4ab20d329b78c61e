"""What-if cost scenarios and budget caps for the programme."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    least,
    lit,
    struct,
)

from forecourt.functions import rules
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_running_totals
from forecourt.plans.base.dealers import aggregate_active_regions
from forecourt.plans.base.eligibility import (
    exceeds_peer_threshold,
    count_eligible,
    build_peer_scores,
)
from forecourt.plans.base.payout import compute_payout_from_inputs, payout_rows
from forecourt.plans.base.sales import split_sales
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

ParameterValues = Sequence[Decimal | str]


def compute_eligibility_by_ratio(
    penetration: DataFrame, register: DataFrame, ratios: ParameterValues
) -> DataFrame:
    """Return the ``compute_monthly_eligibility`` result for each ``eligibility_ratio``, computing peer scores once."""
    threshold_checks = [
        struct(
            lit(ratio).alias("eligibility_ratio"),
            exceeds_peer_threshold(ratio).alias("clears"),
        )
        for ratio in (Decimal(str(ratio)) for ratio in ratios)
    ]
    scores = build_peer_scores(penetration, aggregate_active_regions(register)).select(
        "*", inline(array(*threshold_checks))
    )
    return count_eligible(scores, col("clears"), "eligibility_ratio")


def compute_commission_scenario_costs(
    payout: DataFrame, scenarios: Sequence[Programme]
) -> DataFrame:
    """Compute the monthly payout cost per ``eligibility_ratio``, recalculating commission for each scenario.

    Commission parameters affect neither eligibility nor bonus winners, so each scenario adds only one aggregate.
    """
    fixed_components = [
        col(name) for name in ("tires_incentive", "top_dealer_bonus", "top_tire_bonus")
    ]
    costs = []
    for scenario in scenarios:
        commission = rules.commission(col("non_tire_sales"), col("objective"), scenario)
        costs.append(
            struct(
                lit(scenario.entry_threshold).alias("entry_threshold"),
                lit(scenario.base_rate).alias("base_rate"),
                F.sum(rules.total_payout(commission, *fixed_components)).alias(
                    "total_incentive"
                ),
            )
        )
    return (
        payout.groupBy("eligibility_ratio", "month_start")
        .agg(count("*").alias("payout_rows"), array(*costs).alias("costs"))
        .select("*", inline("costs"))
        .select(
            "eligibility_ratio",
            "entry_threshold",
            "base_rate",
            "month_start",
            "payout_rows",
            "total_incentive",
        )
    )


def cap_earnings_to_budget(payout: DataFrame, budget_share: float) -> DataFrame:
    """Limit each dealer-month's positive earnings to the uniform cap that exactly spends the month's budget.

    Each dealer gives a candidate cap: pay all lower earners in full, and divide the remaining budget evenly
    among that dealer and all higher earners. No candidate exceeds the true cap and at least one equals it,
    so the cap is the maximum candidate and no iterative search is needed.
    """
    if not 0 < budget_share <= 1:
        raise ValueError("budget_share must be above 0 and at most 1")
    earnings = materialize(
        payout.groupBy(col("dealer").alias("dealer_number"), "month_start")
        .agg(F.sum("total_incentive").alias("earned"))
        .filter(col("earned") > 0)
    )
    earned = col("earned").cast("double")
    running_totals = with_running_totals(
        earnings,
        ["month_start"],
        ["earned", "dealer_number"],
        cost=earned,
        dealers=lit(1),
    )
    remaining_budget = budget_share * col("group_cost") - (col("running_cost") - earned)
    num_capped_dealers = col("group_dealers") - col("running_dealers") + 1
    caps = running_totals.groupBy("month_start").agg(
        F.max(remaining_budget / num_capped_dealers).alias("payout_cap")
    )
    # One row per month is safe to broadcast. A shuffle join on month would skew all earnings into a few tasks.
    return lookup_join(earnings, broadcast(caps), ["month_start"]).withColumn(
        "capped", least(earned, "payout_cap")
    )


def program_cost_scenarios(
    spark: SparkSession,
    input_dir: str,
    *,
    programme: Programme = STANDARD,
    eligibility_ratios: ParameterValues = ("0.80", "0.90", "1.00"),
    entry_thresholds: ParameterValues = ("0.85", "0.90", "0.95"),
    base_rates: ParameterValues = ("0.04", "0.05", "0.06"),
) -> DataFrame:
    """Compute the cost on actual sales for every combination of eligibility ratio, entry threshold and base rate."""
    inputs = Inputs(spark, input_dir)
    sales_split = split_sales(inputs.ledger, inputs.catalog, programme)
    eligibility = compute_eligibility_by_ratio(
        inputs.penetration, inputs.register, eligibility_ratios
    )
    payout = payout_rows(
        sales_split,
        eligibility,
        inputs.objectives,
        programme,
        variants=["eligibility_ratio"],
    )
    scenarios = [
        replace(programme, entry_threshold=threshold, base_rate=rate)
        for threshold, rate in product(entry_thresholds, base_rates)
    ]
    costs = compute_commission_scenario_costs(payout, scenarios)
    # Cast each parameter column to a decimal with one integer digit and its input scale (minimum 2).
    scales = {
        name: max(2, costs.schema[name].dataType.scale) for name in costs.columns[:3]
    }
    return costs.withColumns(
        {name: col(name).cast(f"decimal({n + 1},{n})") for name, n in scales.items()}
    )


def budget_capped_payout(
    spark: SparkSession,
    input_dir: str,
    *,
    programme: Programme = STANDARD,
    budget_share: float = 0.8,
) -> DataFrame:
    """Limit each month's total payout to ``budget_share`` of earnings, applying the same cap to all dealers."""
    return cap_earnings_to_budget(
        compute_payout_from_inputs(Inputs(spark, input_dir), programme), budget_share
    )
