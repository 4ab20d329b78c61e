"""Audits of how missing and duplicate catalogue rows affect incentive-earning sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trim, upper, when

from forecourt.functions.money import coalesce_zero, sum_value, sum_value_where
from forecourt.operators.joins import lookup_join
from forecourt.operators.labels import join_labels
from forecourt.plans.base.catalog import count_part_listings
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, prepare_sale_lines
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs


def aggregate_sales_by_catalog_status(
    ledger: DataFrame, catalog: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Break down each dealer-month's sales by the product's catalogue status.

    The four buckets sum to ``ledger_sales``. ``fanout_excess`` is the extra amount caused by duplicate non-tire rows.
    """
    is_non_tire = col("non_tire_rows") > 0
    is_tire = col("tire_rows") > 0
    return (
        join_labels(
            prepare_sale_lines(ledger),
            count_part_listings(catalog, programme),
            "part_number",
            "left",
        )
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            coalesce_zero(sum_value()).alias("ledger_sales"),
            sum_value_where(col("catalog_rows").isNull()).alias("unlisted_sales"),
            sum_value_where(is_non_tire).alias("non_tire_sales"),
            sum_value_where(~is_non_tire & is_tire).alias("tire_only_sales"),
            sum_value_where(~is_non_tire & ~is_tire).alias("uncategorized_sales"),
            coalesce_zero(sum_value(when(is_non_tire, col("non_tire_rows") - 1))).alias(
                "fanout_excess"
            ),
        )
    )


def find_unclassified_products(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find sold products with no category, suggesting a categorised part number that matches ignoring case and padding."""
    products = (
        catalog.filter(col("part_number").isNotNull())
        .groupBy("part_number")
        .agg((count("part_category_2") > 0).alias("categorised"))
    )
    reason = when(col("categorised").isNull(), "unlisted").otherwise("null_category")
    unclassified = (
        lookup_join(
            ledger.filter(col("part_number").isNotNull()),
            products,
            ["part_number"],
            "left",
        )
        .filter(~col("categorised").eqNullSafe(True))
        .groupBy("part_number", reason.alias("reason"))
        .agg(
            count("*").alias("lines"),
            count_distinct("dealernumber").alias("dealers"),
            sum_value().alias("total_sales"),
            F.max("calendardate").alias("last_sale"),
        )
    )
    join_key = upper(trim("part_number")).alias("spelling")
    suggestions = (
        products.filter("categorised")
        .groupBy(join_key)
        .agg(F.min("part_number").alias("suggested_part_number"))
    )
    return lookup_join(
        unclassified.select("*", join_key), suggestions, ["spelling"], "left"
    ).drop("spelling")


def catalog_fanout_audit(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Reconcile booked sales with commissionable sales, showing what the catalogue join drops or duplicates."""
    inputs = Inputs(spark, input_dir)
    return aggregate_sales_by_catalog_status(inputs.ledger, inputs.catalog, programme)


def unclassified_part_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """List sold products that earn no incentive because they are missing from the catalogue or have no category."""
    inputs = Inputs(spark, input_dir)
    return find_unclassified_products(inputs.ledger, inputs.catalog)
