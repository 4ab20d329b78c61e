"""Audits for sales that earned incentives improperly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    dayofmonth,
    last_day,
    least,
    when,
)

from forecourt.functions.money import (
    MONEY_TYPE,
    coalesce_zero,
    sum_value,
    sum_value_where,
)
from forecourt.functions.rules import attainment_tier
from forecourt.operators.joins import (
    lookup_join,
    prefilter_by_key_hash,
    with_membership_flag,
)
from forecourt.plans.base.dealers import get_termination_dates
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    get_non_tire_lines,
    prepare_sale_lines,
    split_sales,
)
from forecourt.plans.reports.rankings import published_winners
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize


def find_post_termination_sales(
    ledger: DataFrame, register: DataFrame, winners: DataFrame
) -> DataFrame:
    """Aggregate sales dated after a dealer's termination by dealer-month, and flag those in ``winners``."""
    terminated = get_termination_dates(register).filter(
        col("terminationdate").isNotNull()
    )
    # Few dealers are terminated, so the prefilter drops most lines before any shuffle.
    monthly_sales = (
        lookup_join(
            prefilter_by_key_hash(prepare_sale_lines(ledger), terminated, "dealer"),
            terminated,
            ["dealer"],
        )
        .filter(col("calendardate") > col("terminationdate"))
        .groupBy(*DEALER_MONTH_KEYS, "terminationdate")
        .agg(
            count("*").alias("lines"),
            sum_value().alias("total_sales"),
            F.max("calendardate").alias("last_sale"),
        )
    )
    return with_membership_flag(monthly_sales, "won_bonus", winners, DEALER_MONTH_KEYS)


def find_reversed_month_end_sales(
    ledger: DataFrame,
    catalog: DataFrame,
    programme: Programme = STANDARD,
    closing_days: int = 3,
    return_days: int = 10,
) -> DataFrame:
    """Sum each dealer-month's month-end non-tire sales that were returned early in the following month.

    Sales and returns are matched per product.
    """
    day, value = col("calendardate"), col("value")
    is_month_end_sale = (value > 0) & (datediff(last_day(day), day) < closing_days)
    is_early_return = (value < 0) & (dayofmonth(day) <= return_days)
    reversed_amount = least(sum_value_where(value > 0), -sum_value_where(value < 0))
    return (
        get_non_tire_lines(
            ledger.filter(is_month_end_sale | is_early_return), catalog, programme
        )
        .withColumn(
            "month_start", add_months("month_start", when(value < 0, -1).otherwise(0))
        )
        .groupBy(*DEALER_MONTH_KEYS, "part_number", "non_tire_weight")
        .agg(reversed_amount.alias("came_back"))
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            F.sum(col("came_back") * col("non_tire_weight"))
            .cast(MONEY_TYPE)
            .alias("reversed_sales")
        )
        .filter(col("reversed_sales") > 0)
    )


def find_inflated_tiers(
    sales_split: DataFrame,
    reversals: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Return the dealer-months that would be in a lower tier without their ``reversed_sales``."""
    sales = coalesce_zero("non_tire_sales")
    objective = col("objective")
    joined = sales_split.join(reversals, DEALER_MONTH_KEYS).join(
        get_sales_targets(objectives), DEALER_MONTH_KEYS
    )
    return joined.select(
        *DEALER_MONTH_KEYS,
        sales.alias("non_tire_sales"),
        "reversed_sales",
        attainment_tier(sales, objective, programme).alias("tier_level"),
        attainment_tier(sales - col("reversed_sales"), objective, programme).alias(
            "tier_without"
        ),
    ).filter(col("tier_level") != col("tier_without"))


def sales_after_termination(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Find sales booked after a dealer's termination and flag the months in which it won a published bonus."""
    inputs = Inputs(spark, input_dir)
    sales_split = materialize(split_sales(inputs.ledger, inputs.catalog, programme))
    winners = published_winners(sales_split, inputs.register, programme)
    return find_post_termination_sales(inputs.ledger, inputs.register, winners)


def month_end_loading_audit(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Find dealers who reached a higher tier through month-end sales that were returned days later."""
    inputs = Inputs(spark, input_dir)
    sales_split = split_sales(inputs.ledger, inputs.catalog, programme)
    reversals = find_reversed_month_end_sales(inputs.ledger, inputs.catalog, programme)
    return find_inflated_tiers(sales_split, reversals, inputs.objectives, programme)
