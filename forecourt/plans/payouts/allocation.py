"""Allocate commissions to the products that generated them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.functions.money import MONEY_TYPE, from_cents, sum_value, to_cents
from forecourt.operators.apportion import apportion
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, get_non_tire_lines
from forecourt.plans.reports.attainment import parts_attainment
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize


def allocate_commission_by_part(
    ledger: DataFrame,
    catalog: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Allocate each positive commission, rounded to cents, pro rata across non-tire products with positive sales."""
    # Range partitioning co-locates a dealer-month's products, so the aggregations below shuffle very little data.
    product_sales = materialize(
        get_non_tire_lines(ledger, catalog, programme)
        .select(*DEALER_MONTH_KEYS, "part_number", "non_tire_weight", "value")
        .repartitionByRange(*DEALER_MONTH_KEYS, "part_number")
        .groupBy(*DEALER_MONTH_KEYS, "part_number", "non_tire_weight")
        .agg(sum_value().alias("net_sales"))
    )
    sales_split = product_sales.groupBy(*DEALER_MONTH_KEYS).agg(
        F.sum(col("net_sales") * col("non_tire_weight")).alias("non_tire_sales"),
        count("*").alias("non_tire_matches"),
    )
    commissions = (
        parts_attainment(sales_split, objectives, programme)
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(to_cents(F.sum("parts_incentive").cast(MONEY_TYPE)).alias("amount"))
        .filter(col("amount") > 0)
    )
    positive_sales = product_sales.filter(col("net_sales") > 0).drop("non_tire_weight")
    shares = apportion(
        positive_sales,
        commissions,
        DEALER_MONTH_KEYS,
        to_cents(col("net_sales")),
        ties=["part_number"],
    )
    return shares.select(
        *DEALER_MONTH_KEYS,
        "part_number",
        "net_sales",
        from_cents(col("share")).alias("allocated")
    )


def allocate_incentive_to_parts(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Allocate each dealer's monthly commission to the products that generated it, exact to the cent."""
    inputs = Inputs(spark, input_dir)
    return allocate_commission_by_part(
        inputs.ledger, inputs.catalog, inputs.objectives, programme
    )
