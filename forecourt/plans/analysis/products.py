"""Product-level analyses across all dealers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, when

from forecourt.functions.money import MONEY_TYPE, coalesce_zero, ratio, sum_value
from forecourt.functions.periods import month_start
from forecourt.functions.rules import growth, relative_index
from forecourt.operators.chains import resolve_chain_ends
from forecourt.operators.joins import with_group_totals
from forecourt.operators.ranking import with_running_totals
from forecourt.operators.timeline import with_prior_year
from forecourt.plans.base.catalog import with_category
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize


def aggregate_product_sales(ledger: DataFrame) -> DataFrame:
    """Return ``total_sales`` per product over the whole ledger."""
    product_lines = ledger.filter(col("part_number").isNotNull())
    return product_lines.groupBy("part_number").agg(sum_value().alias("total_sales"))


def assign_abc_classes(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the cumulative share of higher-ranked products."""
    product_sales = aggregate_product_sales(ledger).filter(col("total_sales") > 0)
    order_by = [desc("total_sales"), "part_number"]
    ranked = with_running_totals(
        product_sales, [], order_by, place=lit(1), sales=col("total_sales")
    )
    preceding_sales = col("running_sales") - col("total_sales")
    total = col("group_sales")
    abc_class = when(preceding_sales * 100 < total * a_percent, "A").when(
        preceding_sales * 100 < total * b_percent, "B"
    )
    return ranked.select(
        "part_number",
        "total_sales",
        col("running_place").alias("sales_rank"),
        ratio(col("running_sales"), total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compare_growth_to_category(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each product's monthly year-over-year growth with that of its category.

    Both rates include only product-months that also had sales a year earlier.
    """
    monthly_sales = (
        ledger.dropna(subset=["part_number", "calendardate", "value"])
        .groupBy("part_number", month_start())
        .agg(sum_value().alias("total_sales"))
    )
    product_yoy = with_prior_year(
        monthly_sales, ["part_number"], prior_sales="total_sales"
    ).filter("has_prior")
    growth_rates = with_group_totals(
        materialize(with_category(product_yoy, catalog)),
        ["category", "month_start"],
        category_yoy=growth(F.sum("total_sales"), F.sum("prior_sales")),
    ).select(
        "part_number",
        "month_start",
        "category",
        "total_sales",
        "prior_sales",
        growth(col("total_sales"), col("prior_sales")).alias("part_yoy"),
        "category_yoy",
    )
    return growth_rates.withColumn(
        "growth_index", relative_index(col("part_yoy"), col("category_yoy"))
    )


def resolve_current_part_numbers(catalog: DataFrame) -> DataFrame:
    """Follow each catalogued part's supersession chain to its ``current_part_number`` and count the ``hops``.

    If a part has several successors, the smallest is used. A cycle resolves to its smallest part number, with
    null ``hops``.
    """
    successor = F.min(nullif("superseded_by", "part_number")).alias("target")
    by_part = catalog.filter(col("part_number").isNotNull()).groupBy(
        col("part_number").alias("node")
    )
    edges = materialize(by_part.agg(successor))
    superseded_parts = resolve_chain_ends(edges.filter(col("target").isNotNull()))
    current_parts = edges.filter(col("target").isNull()).select("node", "node", lit(0))
    return superseded_parts.union(current_parts).select(
        col("node").alias("part_number"),
        col("chain_end").alias("current_part_number"),
        col("hops").cast("int"),
    )


def aggregate_family_sales(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalogued part's own sales and the total for all parts with the same current part number."""
    part_mapping = resolve_current_part_numbers(catalog)
    part_sales = part_mapping.join(
        aggregate_product_sales(ledger), "part_number", "left"
    )
    part_sales = materialize(
        part_sales.select(
            *part_mapping.columns, coalesce_zero("total_sales").alias("own_sales")
        )
    )
    return with_group_totals(
        part_sales,
        ["current_part_number"],
        family_sales=F.sum("own_sales").cast(MONEY_TYPE),
    )


def part_abc_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all products nationally and classify them as A, B or C by their cumulative share of sales."""
    return assign_abc_classes(Inputs(spark, input_dir).ledger)


def part_relative_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product's monthly year-over-year growth relative to its category's."""
    inputs = Inputs(spark, input_dir)
    return compare_growth_to_category(inputs.ledger, inputs.catalog)


def superseded_part_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve superseded part numbers to the current one and aggregate sales per supersession chain."""
    inputs = Inputs(spark, input_dir)
    return aggregate_family_sales(inputs.ledger, inputs.catalog)
