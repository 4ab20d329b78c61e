"""Sales by region. Each sale line is counted exactly once, even if its dealer or product has duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, date_format, lit, when

from forecourt.functions.periods import month_start
from forecourt.operators.timeline import as_of
from forecourt.plans.base.catalog import with_category
from forecourt.plans.base.dealers import (
    UNKNOWN_REGION,
    get_primary_regions,
    with_region,
)
from forecourt.plans.base.sales import (
    line_total_aggregates,
    aggregate_monthly_totals,
    sum_columns,
)
from forecourt.plans.loading.history import build_region_history
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import conform_to_schema

_CUBE_SCHEMA = (
    "region string, category string, sales_month string, lines bigint, total_sales decimal(28,2), "
    "total_units bigint, dealers bigint"
)
_AS_OF_SCHEMA = "month_start date, register_region string, region_then string, lines bigint, total_sales decimal(28,2)"


def build_sales_cube(
    ledger: DataFrame, catalog: DataFrame, register: DataFrame
) -> DataFrame:
    """Build a cube of totals and distinct dealer counts by region, category and month; rolled-up dimensions are null.

    Category and month are rolled up per dealer first. Each dealer has one region, so distinct dealer counts
    are additive from there on, and the grouping sets never expand individual sale lines.
    """
    sum_exprs = sum_columns("lines", "total_sales", "total_units")
    per_dealer = (
        aggregate_monthly_totals(with_category(ledger, catalog), "category")
        .withColumn(
            "sales_month",
            coalesce(date_format("month_start", "yyyy-MM"), lit("unknown")),
        )
        .groupingSets(
            [
                ["dealer", "category", "sales_month"],
                ["dealer", "category"],
                ["dealer", "sales_month"],
                ["dealer"],
            ],
            "dealer",
            "category",
            "sales_month",
        )
        .agg(*sum_exprs)
    )
    dims = ["region", "category", "sales_month"]
    enriched = with_region(per_dealer, get_primary_regions(register))
    per_region = enriched.groupBy(*dims).agg(
        *sum_exprs, count("dealer").alias("dealers")
    )
    return conform_to_schema(
        per_region.groupingSets([dims, dims[1:]], *dims).agg(
            *sum_exprs, *sum_columns("dealers")
        ),
        _CUBE_SCHEMA,
    )


def aggregate_sales_by_as_of_region(
    ledger: DataFrame, register: DataFrame, region_history: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the dealer's region in ``register`` and its region as of the sale date."""
    daily_sales = (
        ledger.groupBy("dealernumber", "calendardate")
        .agg(*line_total_aggregates())
        .drop("total_units")
    )
    joined = as_of(
        daily_sales,
        region_history,
        ["dealernumber"],
        day="calendardate",
        since="valid_from",
    )
    is_valid = col("valid_to").isNull() | (col("calendardate") < col("valid_to"))
    as_of_region = coalesce(when(is_valid, col("region")), lit(UNKNOWN_REGION))
    sum_exprs = sum_columns("lines", "total_sales")
    monthly_sales = joined.groupBy(
        "dealernumber", month_start(), as_of_region.alias("region_then")
    ).agg(*sum_exprs)
    by_regions = with_region(
        monthly_sales, get_primary_regions(register), "dealernumber"
    ).groupBy("month_start", col("region").alias("register_region"), "region_then")
    return conform_to_schema(by_regions.agg(*sum_exprs), _AS_OF_SCHEMA)


def sales_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales, units and distinct dealers by region, category and month, with all subtotals."""
    inputs = Inputs(spark, input_dir)
    return build_sales_cube(inputs.ledger, inputs.catalog, inputs.register)


def region_sales_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each sale to its dealer's region as of the sale date, alongside the region in the register."""
    inputs = Inputs(spark, input_dir)
    region_history = build_region_history(
        inputs.register, inputs.read("entity_changes")
    )
    return aggregate_sales_by_as_of_region(
        inputs.ledger, inputs.register, region_history
    )
