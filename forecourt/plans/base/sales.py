"""Aggregate the sales ledger by dealer and month. These functions also accept a streaming ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from forecourt.functions.money import sum_value
from forecourt.functions.periods import month_start
from forecourt.functions.rules import is_tire
from forecourt.operators.joins import prefilter_by_key_hash
from forecourt.operators.labels import join_labels
from forecourt.plans.base.catalog import compute_part_weights
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import BUCKET_COLUMNS, Inputs
from forecourt.sources.store import Store, Table

DEALER_MONTH_KEYS = ["dealer", "month_start"]

SPLIT_SCHEMA = (
    "dealer string, month_start date, non_tire_sales decimal(28,2), tire_units bigint, "
    "non_tire_matches bigint, tire_matches bigint"
)
DEALER_MONTH_SPLIT = Table("dealer_month_split", SPLIT_SCHEMA)


def prepare_sale_lines(ledger: DataFrame) -> DataFrame:
    """Add the common grouping keys ``dealer`` and ``month_start`` to the ledger."""
    return ledger.withColumns(
        {"dealer": col("dealernumber"), "month_start": month_start()}
    )


def line_total_aggregates() -> list[Column]:
    """Return the aggregate expressions ``lines``, ``total_sales`` and ``total_units`` for sale lines."""
    return [
        count("*").alias("lines"),
        sum_value().alias("total_sales"),
        F.sum("units").alias("total_units"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def aggregate_monthly_totals(ledger: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate lines, sales and units by dealer, month and ``group_cols``, counting every line exactly once."""
    return (
        prepare_sale_lines(ledger)
        .groupBy(*DEALER_MONTH_KEYS, *group_cols)
        .agg(*line_total_aggregates())
    )


def get_non_tire_lines(
    ledger: DataFrame, catalog: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Return the sale lines of products with a non-tire listing, with their ``non_tire_weight`` multiplier."""
    weights = compute_part_weights(catalog, programme).filter(
        col("non_tire_weight").isNotNull()
    )
    return join_labels(prepare_sale_lines(ledger), weights, "part_number")


def sum_non_tire_value() -> Column:
    """Return the aggregate expression for commissionable sales: line values weighted by ``non_tire_weight``."""
    return sum_value(col("non_tire_weight"))


def split_sales_by_weights(
    ledger: DataFrame, weights: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute :func:`split_sales` for the products in ``weights``, a result of ``compute_part_weights``."""
    return _aggregate_weighted_lines(
        join_labels(prepare_sale_lines(ledger), weights, "part_number"), *group_cols
    )


def _aggregate_weighted_lines(
    sale_lines: DataFrame, *group_cols: Column | str
) -> DataFrame:
    return sale_lines.groupBy(*DEALER_MONTH_KEYS, *group_cols).agg(
        sum_non_tire_value().alias("non_tire_sales"),
        F.sum(col("units") * col("tire_weight")).alias("tire_units"),
        coalesce(F.sum("non_tire_weight"), lit(0)).alias("non_tire_matches"),
        coalesce(F.sum("tire_weight"), lit(0)).alias("tire_matches"),
    )


def split_sales(
    ledger: DataFrame, catalog: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Compute non-tire sales and tire units for every dealer-month that sold a catalogued product.

    A line counts once per catalogue row of its product. A sum is null, not 0, if nothing contributes to
    it; ``non_tire_matches`` and ``tire_matches`` distinguish no matching lines from lines with null amounts.
    """
    return split_sales_by_weights(ledger, compute_part_weights(catalog, programme))


def split_tire_sales(
    ledger: DataFrame, catalog: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Compute only the tire columns of :func:`split_sales`.

    Few products are tires, so most lines are filtered out before any shuffle.
    """
    sale_lines = prefilter_by_key_hash(
        ledger,
        catalog.filter(is_tire(col("part_category_2"), programme)),
        "part_number",
    )
    tire_weights = compute_part_weights(catalog, programme).filter(
        col("tire_weight").isNotNull()
    )
    return split_sales_by_weights(sale_lines, tire_weights).select(
        *DEALER_MONTH_KEYS, "tire_units", "tire_matches"
    )


def split_sales_from_inputs(
    inputs: Inputs, programme: Programme = STANDARD, tires_only: bool = False
) -> DataFrame:
    """Compute :func:`split_sales` or :func:`split_tire_sales`, using a bucketed join if the inputs are bucketed."""
    if not (bucketed_tables := inputs.bucketed()):
        return (split_tire_sales if tires_only else split_sales)(
            inputs.ledger, inputs.catalog, programme
        )
    bucketed_ledger, bucketed_catalog = bucketed_tables
    weights = compute_part_weights(bucketed_catalog, programme, BUCKET_COLUMNS)
    if tires_only:
        weights = weights.filter(col("tire_weight").isNotNull())
    # Each task builds a hash table from one catalogue bucket and probes it with the matching ledger bucket.
    return _aggregate_weighted_lines(
        prepare_sale_lines(bucketed_ledger).join(
            weights.hint("shuffle_hash"), list(BUCKET_COLUMNS)
        )
    )


def dealer_month_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Write non-tire sales and tire units per dealer and month, the input to all incentive rules."""
    return Store(spark, output_dir).save(
        DEALER_MONTH_SPLIT, split_sales_from_inputs(Inputs(spark, input_dir), programme)
    )
