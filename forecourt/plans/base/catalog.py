"""Aggregate the parts catalogue to one row per product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit, lower, trim, when

from forecourt.functions.rules import is_tire
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n_rows
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table

UNKNOWN_CATEGORY = "unknown"
_PART_KEY = ("part_number",)

CONSOLIDATED_CATALOG = Table(
    "consolidated_catalog",
    "part_number string, category string, part_class string, "
    "catalog_rows bigint, tire_rows bigint, non_tire_rows bigint",
)


def count_part_listings(
    catalog: DataFrame,
    programme: Programme = STANDARD,
    group_cols: Sequence[str] = _PART_KEY,
) -> DataFrame:
    """Count ``catalog_rows``, ``tire_rows`` and ``non_tire_rows`` per product.

    Rows without a category count as neither tire nor non-tire.
    """
    return (
        catalog.filter(col("part_number").isNotNull())
        .withColumn("tire", is_tire(col("part_category_2"), programme))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("catalog_rows"),
            count_if("tire").alias("tire_rows"),
            count_if(~col("tire")).alias("non_tire_rows"),
        )
    )


def compute_part_weights(
    catalog: DataFrame,
    programme: Programme = STANDARD,
    group_cols: Sequence[str] = _PART_KEY,
) -> DataFrame:
    """Compute the sales multipliers ``tire_weight`` and ``non_tire_weight`` per product.

    A weight is null if the product has no catalogue rows of that class.
    """
    weight_cols = [
        when(
            col(count_col) > 0, lit(1) if programme.count_parts_once else col(count_col)
        ).cast("bigint")
        for count_col in ("tire_rows", "non_tire_rows")
    ]
    return (
        count_part_listings(catalog, programme, group_cols)
        .select(*group_cols, *weight_cols)
        .toDF(*group_cols, "tire_weight", "non_tire_weight")
    )


def get_main_categories(catalog: DataFrame) -> DataFrame:
    """Return the most frequent ``category`` of each categorised product, trimmed and lowercased."""
    category_counts = (
        catalog.select("part_number", lower(trim("part_category_2")).alias("category"))
        .filter(col("part_number").isNotNull() & (col("category") != ""))
        .groupBy("part_number", "category")
        .count()
    )
    return get_top_n_rows(
        category_counts, ["part_number"], [desc("count"), "category"], 1
    ).select("part_number", "category")


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the main ``category`` by ``part_number``, defaulting to ``unknown``. Preserves the row count."""
    categorised_df = lookup_join(
        df, get_main_categories(catalog), ["part_number"], "left"
    )
    return categorised_df.fillna({"category": UNKNOWN_CATEGORY})


def consolidated(catalog: DataFrame, programme: Programme = STANDARD) -> DataFrame:
    """Return one row per product with its listing counts, main category and ``part_class``."""
    has_tire = col("tire_rows") > 0
    has_non_tire = col("non_tire_rows") > 0
    part_class = (
        when(has_tire & has_non_tire, "mixed")
        .when(has_tire, "tire")
        .when(has_non_tire, "non_tire")
        .otherwise("uncategorized")
    )
    listing_counts = count_part_listings(catalog, programme).withColumn(
        "part_class", part_class
    )
    return listing_counts.join(get_main_categories(catalog), "part_number", "left")


def consolidate_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD
) -> DataFrame:
    """Write the deduplicated catalogue with each product's main category, tire class and listing counts."""
    products = consolidated(Inputs(spark, input_dir).catalog, programme)
    return Store(spark, output_dir).save(CONSOLIDATED_CATALOG, products)
