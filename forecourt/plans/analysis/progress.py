"""Dealer progress towards objectives, tier transitions and eligibility streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    collect_list,
    count,
    dayofmonth,
    explode,
    floor,
    get,
    last_day,
    lit,
    map_from_entries,
    sequence,
    stack,
    struct,
    try_element_at,
)

from forecourt.functions.money import (
    MONEY_TYPE,
    PAYOUT_TYPE,
    from_cents,
    coalesce_zero,
    ratio,
)
from forecourt.functions.rules import attainment_tier, commission, tier_number
from forecourt.operators.timeline import with_run
from forecourt.plans.base.eligibility import (
    eligibility_label,
    compute_monthly_eligibility,
)
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    aggregate_monthly_totals,
    get_non_tire_lines,
    split_sales,
    sum_non_tire_value,
)
from forecourt.plans.reports.attainment import parts_attainment
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize


def compute_daily_progress(
    ledger: DataFrame,
    catalog: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Compute daily month-to-date non-tire sales, tier and projected attainment for dealer-months with an objective."""
    # Collect daily sales into a map (at most 31 entries) to join at dealer-month grain, then explode to days.
    sales_by_day = (
        get_non_tire_lines(ledger, catalog, programme)
        .filter(col("calendardate").isNotNull())
        .groupBy(*DEALER_MONTH_KEYS, "calendardate")
        .agg(sum_non_tire_value().alias("sales"))
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            map_from_entries(collect_list(struct("calendardate", "sales"))).alias(
                "sales_by_day"
            )
        )
    )
    day = col("calendardate")
    mtd_sales = col("month_to_date")
    mtd_window = (
        Window.partitionBy(*DEALER_MONTH_KEYS)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    projection = (
        ratio(mtd_sales, col("objective")) * dayofmonth(last_day(day)) / dayofmonth(day)
    )
    return (
        get_sales_targets(objectives)
        .join(sales_by_day, DEALER_MONTH_KEYS, "left")
        .withColumn(
            "calendardate", explode(sequence("month_start", last_day("month_start")))
        )
        .withColumn("day_sales", coalesce_zero(try_element_at("sales_by_day", day)))
        .withColumn(
            "month_to_date", F.sum("day_sales").over(mtd_window).cast(MONEY_TYPE)
        )
        .select(
            "dealer",
            day,
            "day_sales",
            mtd_sales,
            attainment_tier(mtd_sales, col("objective"), programme).alias("tier_level"),
            projection.alias("projected_attainment"),
        )
    )


def compute_gaps_to_next_tier(
    sales_split: DataFrame, objectives: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Compute the sales gap to the next tier, and the extra commission, for each dealer-month below tier 4."""
    sales = col("non_tire_sales")
    sales_needed = col("sales_needed")
    objective = col("objective")
    entry, stretch = (
        objective * lit(share)
        for share in (programme.entry_threshold, programme.stretch_threshold)
    )
    # Minimum sales, in whole cents, for tiers 2, 3 and 4. The tier 4 threshold is exclusive.
    tier_minimums = [
        ceil(entry, 2),
        ceil(objective, 2),
        floor(stretch, 2) + from_cents(lit(1)),
    ]
    extra_commission = commission(sales_needed, objective, programme) - commission(
        sales, objective, programme
    )
    return (
        get_sales_targets(objectives)
        .join(sales_split, DEALER_MONTH_KEYS, "left")
        .withColumn("non_tire_sales", coalesce_zero(sales))
        .withColumn(
            "sales_needed",
            get(array(*tier_minimums), tier_number(sales, objective, programme) - 1),
        )
        .filter(sales_needed.isNotNull())
        .select(
            *DEALER_MONTH_KEYS,
            sales,
            attainment_tier(sales, objective, programme).alias("tier_level"),
            attainment_tier(sales_needed, objective, programme).alias("next_tier"),
            (sales_needed - sales).cast(MONEY_TYPE).alias("sales_gap"),
            extra_commission.cast(PAYOUT_TYPE).alias("extra_incentive"),
        )
    )


def count_tier_transitions(tiers: DataFrame) -> DataFrame:
    """Count dealers per month and (``from_tier``, ``to_tier``) pair; the string ``"None"`` means no tier.

    If a dealer has several rows in a month, the highest tier is used.
    """
    # Emit each tier twice: as this month's to_tier and as the next month's from_tier.
    tier = col("tier_level")
    null_tier = lit(None).cast("string")
    endpoints = stack(
        lit(2),
        "month_start",
        null_tier,
        tier,
        add_months("month_start", 1),
        tier,
        null_tier,
    )
    transitions = materialize(
        tiers.select("dealer", endpoints.alias("month_start", "from_tier", "to_tier"))
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
        .fillna("None", ["from_tier", "to_tier"])
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(count("*").alias("dealers"))
    )
    # Drop the boundary transitions: there is no data before the first month or after the last.
    month = col("month_start")
    is_observed = (month > transitions.agg(F.min(month)).scalar()) & (
        month < transitions.agg(F.max(month)).scalar()
    )
    from_tier_window = Window.partitionBy("month_start", "from_tier")
    return transitions.filter(is_observed).withColumn(
        "share", col("dealers") / F.sum("dealers").over(from_tier_window)
    )


def find_eligibility_streaks(eligibility: DataFrame, totals: DataFrame) -> DataFrame:
    """Group each dealer's consecutive months with the same eligibility into streaks and sum their sales."""
    dealer_months = eligibility.join(totals, DEALER_MONTH_KEYS, "left").select(
        *DEALER_MONTH_KEYS,
        eligibility_label(col("eligible_rows") > 0).alias("eligibility"),
        "total_sales",
    )
    return (
        with_run(dealer_months, ["dealer", "eligibility"])
        .groupBy("dealer", "eligibility", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("months"),
            coalesce_zero(F.sum("total_sales")).cast(MONEY_TYPE).alias("total_sales"),
        )
        .select(
            "dealer",
            "first_month",
            "last_month",
            "eligibility",
            "months",
            "total_sales",
        )
    )


def daily_objective_pace(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Report each dealer's daily progress towards its monthly objective and its projected month-end attainment."""
    inputs = Inputs(spark, input_dir)
    return compute_daily_progress(
        inputs.ledger, inputs.catalog, inputs.objectives, programme
    )


def next_tier_gaps(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Report each dealer's sales gap to its next tier and the extra commission for reaching it."""
    inputs = Inputs(spark, input_dir)
    sales_split = split_sales(inputs.ledger, inputs.catalog, programme)
    return compute_gaps_to_next_tier(sales_split, inputs.objectives, programme)


def tier_transitions(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Count month-over-month dealer transitions between attainment tiers."""
    inputs = Inputs(spark, input_dir)
    sales_split = split_sales(inputs.ledger, inputs.catalog, programme)
    return count_tier_transitions(
        parts_attainment(sales_split, inputs.objectives, programme)
    )


def eligibility_streaks(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Find each dealer's streaks of consecutive eligible or ineligible months, with total sales per streak."""
    inputs = Inputs(spark, input_dir)
    eligibility = compute_monthly_eligibility(
        inputs.penetration, inputs.register, programme
    )
    return find_eligibility_streaks(
        eligibility, aggregate_monthly_totals(inputs.ledger)
    )
