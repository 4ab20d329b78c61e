"""Payout cost rollups, the qualification funnel and reconciliation against the published rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    grouping_id,
    isnull,
    lit,
    when,
)

from forecourt.functions.money import sum_value
from forecourt.operators.joins import lookup_join, with_membership_flag
from forecourt.plans.base.dealers import get_termination_dates
from forecourt.plans.base.eligibility import compute_monthly_eligibility
from forecourt.plans.base.objectives import with_month_start
from forecourt.plans.base.payout import REGION_MONTH_KEYS, compute_payout_from_inputs
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    prepare_sale_lines,
    split_sales,
    sum_columns,
)
from forecourt.plans.reports.rankings import published_winners
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize


def rollup(payout: DataFrame) -> DataFrame:
    """Aggregate rows, dealers and cost at each ``level``: ``region_month``, ``region``, ``month`` and ``nation``."""
    levels = lit(["region_month", "region", "month", "nation"])
    summary = payout.rollup(*REGION_MONTH_KEYS).agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        count("*").alias("payout_rows"),
        count_if(col("total_incentive").isNull()).alias("null_payouts"),
        count_distinct("dealer").alias("dealers"),
        F.sum("total_incentive").alias("total_incentive"),
    )
    # A dealer is paid in only one region per month, so monthly totals can be summed from the regional ones,
    # which avoids shuffling dealers for a separate distinct count.
    level = col("level")
    target_levels = when(
        level == "region_month", lit(["region_month", "month"])
    ).otherwise(array(level))
    return (
        summary.withColumn("level", explode(target_levels))
        .withColumn("dealer_region", when(level != "month", col("dealer_region")))
        .groupBy("level", *REGION_MONTH_KEYS)
        .agg(*sum_columns("payout_rows", "null_payouts", "dealers", "total_incentive"))
    )


def build_payout_funnel(
    ledger: DataFrame,
    catalog: DataFrame,
    register: DataFrame,
    objectives: DataFrame,
    eligibility: DataFrame,
) -> DataFrame:
    """Label each dealer-month with sales with an ``outcome``: the first payout check it fails, or ``in_payout``."""
    dealer_months = (
        with_membership_flag(
            prepare_sale_lines(ledger), "catalogued", catalog, ["part_number"]
        )
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            sum_value().alias("total_sales"), bool_or("catalogued").alias("catalogued")
        )
    )
    dealer_status = get_termination_dates(register).select(
        "dealer", isnull("terminationdate").alias("active")
    )
    dealer_months = lookup_join(dealer_months, dealer_status, ["dealer"], "left")
    dealer_months = lookup_join(
        dealer_months,
        eligibility.select(*DEALER_MONTH_KEYS, "eligible_rows"),
        DEALER_MONTH_KEYS,
        "left",
    )
    dealer_months = with_membership_flag(
        dealer_months, "has_objective", with_month_start(objectives), DEALER_MONTH_KEYS
    )
    outcome = (
        when(col("dealer").isNull() | col("month_start").isNull(), "missing_key")
        .when(col("active").isNull(), "unknown_dealer")
        .when(~col("active"), "terminated")
        .when(col("eligible_rows").isNull(), "no_penetration")
        .when(col("eligible_rows") == 0, "not_eligible")
        .when(~col("catalogued"), "no_catalog_match")
        .when(~col("has_objective"), "no_objective")
        .otherwise("in_payout")
    )
    return dealer_months.select(
        *DEALER_MONTH_KEYS, "total_sales", outcome.alias("outcome")
    )


def find_winner_mismatches(published: DataFrame, payout: DataFrame) -> DataFrame:
    """Return the dealer-months that win a ``bonus`` in either ``published_winners`` or the payout, but not both."""
    bonus_flags = create_map(
        lit("top_dealer"), "wins_top_dealer", lit("top_tire"), "wins_top_tire"
    )
    report_winners = materialize(published.dropna(subset=DEALER_MONTH_KEYS)).withColumn(
        "won_report", lit(True)
    )
    # Nearly all payout rows win in neither source, so filter them out before the shuffle.
    winner_keys = materialize(
        report_winners.select(*DEALER_MONTH_KEYS, "won_report").distinct()
    )
    candidates = lookup_join(payout, winner_keys, DEALER_MONTH_KEYS, "left").filter(
        "won_report OR wins_top_dealer OR wins_top_tire"
    )
    payout_bonuses = candidates.select(
        *DEALER_MONTH_KEYS, explode(bonus_flags).alias("bonus", "won_payout")
    )
    return (
        payout_bonuses.unionByName(report_winners, allowMissingColumns=True)
        .groupBy("bonus", *DEALER_MONTH_KEYS)
        .agg(
            (count_if("won_report") > 0).alias("won_report"),
            (count_if("won_payout") > 0).alias("won_payout"),
            (count("won_payout") > 0).alias("in_payout"),
        )
        .filter(col("won_report") != col("won_payout"))
        .withColumn(
            "won_in", when(col("won_report"), "report_only").otherwise("payout_only")
        )
        .select("bonus", *DEALER_MONTH_KEYS, "won_in", "in_payout")
    )


def payout_rollup(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Compute the programme's cost per region and month, with subtotals for each and a national total."""
    return rollup(compute_payout_from_inputs(Inputs(spark, input_dir), programme))


def payout_funnel(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Report why each dealer-month with sales is included in or excluded from the payout."""
    inputs = Inputs(spark, input_dir)
    eligibility = compute_monthly_eligibility(
        inputs.penetration, inputs.register, programme
    )
    return build_payout_funnel(
        inputs.ledger, inputs.catalog, inputs.register, inputs.objectives, eligibility
    )


def bonus_winner_differences(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Reconcile the published rankings (all dealers) with the payout rankings (eligible dealers only)."""
    inputs = Inputs(spark, input_dir)
    sales_split = materialize(split_sales(inputs.ledger, inputs.catalog, programme))
    published = published_winners(sales_split, inputs.register, programme)
    return find_winner_mismatches(
        published, compute_payout_from_inputs(inputs, programme, sales_split)
    )
