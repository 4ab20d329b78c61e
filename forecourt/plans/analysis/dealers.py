"""Dealer sales trends and breakdowns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, trunc, when, year

from forecourt.functions.money import (
    MONEY_TYPE,
    from_cents,
    coalesce_zero,
    ratio,
    rounded_quotient,
    sum_value,
    to_cents,
)
from forecourt.operators.ranking import get_top_n_rows
from forecourt.operators.timeline import fill_months, with_prior_year
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    aggregate_monthly_totals,
    prepare_sale_lines,
)
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import conform_to_schema
from forecourt.sources.workspace import materialize

_PRICE_VOLUME_SCHEMA = (
    "dealer string, sales_year int, prior_sales decimal(28,2), total_sales decimal(28,2), "
    "volume_effect decimal(28,2), price_effect decimal(28,2), new_effect decimal(28,2), "
    "dropped_effect decimal(28,2)"
)


def compute_rolling_sales(totals: DataFrame) -> DataFrame:
    """Compute year-to-date and trailing sums of each dealer's monthly ``total_sales``, zero-filling missing months."""
    months = fill_months(
        totals.select(*DEALER_MONTH_KEYS, "total_sales").dropna(
            subset=DEALER_MONTH_KEYS
        ),
        ["dealer"],
    )
    dealer_window = Window.partitionBy("dealer").orderBy("month_start")
    windows = {
        "year_to_date": Window.partitionBy("dealer", year("month_start")).orderBy(
            "month_start"
        ),
        "trailing_3": dealer_window.rowsBetween(-2, 0),
        "trailing_12": dealer_window.rowsBetween(-11, 0),
    }
    return (
        months.select(
            *DEALER_MONTH_KEYS, coalesce_zero("total_sales").alias("month_sales")
        )
        .withColumns(
            {
                name: F.sum("month_sales").over(window).cast(MONEY_TYPE)
                for name, window in windows.items()
            }
        )
        .withColumn("prior_year_to_date", lag("year_to_date", 12).over(dealer_window))
    )


def get_best_sellers(ledger: DataFrame, places: int = 10) -> DataFrame:
    """Return the top products by sales per dealer and year, with their share of the total.

    Only products with positive sales are ranked or counted in the total.
    """
    group_keys = ["dealer", "sales_year"]
    product_sales = materialize(
        prepare_sale_lines(ledger)
        .dropna(subset=["dealer", "part_number", "calendardate"])
        .groupBy("dealer", year("calendardate").alias("sales_year"), "part_number")
        .agg(sum_value().alias("total_sales"))
        .filter(col("total_sales") > 0)
    )
    top_products = get_top_n_rows(
        product_sales,
        group_keys,
        [desc("total_sales"), "part_number"],
        places,
        "sales_rank",
    )
    totals = product_sales.groupBy(*group_keys).agg(F.sum("total_sales").alias("whole"))
    share = ratio(col("total_sales"), col("whole")).alias("share")
    return top_products.join(totals, group_keys).select(
        *group_keys, "sales_rank", "part_number", "total_sales", share
    )


def compute_price_volume_effects(ledger: DataFrame) -> DataFrame:
    """Decompose each dealer's year-over-year sales change into four effects that sum to it exactly.

    A product counts as sold in a year if its total value and units are both positive. For products sold in both
    years, the volume effect is the change in units at the prior year's price, and the remainder is the price effect.
    """
    # Represent each year by its first month so that the monthly prior-year logic can be reused.
    year_start = trunc("calendardate", "year").alias("month_start")
    product_sales = (
        ledger.dropna(
            subset=["dealernumber", "part_number", "calendardate", "value", "units"]
        )
        .groupBy(col("dealernumber").alias("dealer"), "part_number", year_start)
        .agg(sum_value().alias("sales"), F.sum("units").alias("units"))
        .filter((col("sales") > 0) & (col("units") > 0))
    )
    product_yoy = with_prior_year(
        product_sales,
        ["dealer", "part_number"],
        sales_before="sales",
        units_before="units",
    )
    prior_sales = col("sales_before")
    units_delta = col("units") - col("units_before")
    volume_cents = rounded_quotient(
        to_cents(prior_sales) * units_delta, col("units_before")
    )

    def sum_or_zero(amount: Column) -> Column:
        return coalesce_zero(F.sum(amount))

    yearly_totals = product_yoy.groupBy(*DEALER_MONTH_KEYS).agg(
        F.sum("sales").alias("total_sales"),
        from_cents(sum_or_zero(volume_cents)).alias("volume_effect"),
        sum_or_zero(col("sales") - prior_sales).alias("kept_change"),
        sum_or_zero(prior_sales).alias("kept_before"),
        sum_or_zero(when(~col("has_prior"), col("sales"))).alias("new_effect"),
    )
    dealer_yoy = with_prior_year(
        yearly_totals, ["dealer"], prior_sales="total_sales"
    ).filter("has_prior")
    derived_columns = {
        "sales_year": year("month_start"),
        "price_effect": col("kept_change") - col("volume_effect"),
        "dropped_effect": col("kept_before") - col("prior_sales"),
    }
    return conform_to_schema(
        dealer_yoy.withColumns(derived_columns), _PRICE_VOLUME_SCHEMA
    )


def rolling_dealer_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute year-to-date and trailing sales per dealer and month, including months with no sales."""
    return compute_rolling_sales(
        aggregate_monthly_totals(Inputs(spark, input_dir).ledger)
    )


def top_parts_by_dealer(
    spark: SparkSession, input_dir: str, *, places: int = 10
) -> DataFrame:
    """List each dealer's best-selling products per year (ten by default) with their share of its sales."""
    return get_best_sellers(Inputs(spark, input_dir).ledger, places)


def growth_price_volume_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each dealer's yearly sales change by volume, price, new products and dropped products."""
    return compute_price_volume_effects(Inputs(spark, input_dir).ledger)
