"""Audits of individual sale lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, datediff, trunc, year

from forecourt.functions.money import from_cents, line_value_cents
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import compute_lower_medians
from forecourt.operators.timeline import as_of
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

_LINE_COLUMNS = ["dealernumber", "part_number", "calendardate", "value", "units"]


def find_price_outliers(
    ledger: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Return sale lines whose unit price is more than ``factor`` times above or below the product's yearly median.

    Only lines with positive value and units are considered. Products with fewer than ``min_lines`` such lines
    in a year are skipped for that year.
    """
    units = col("units").cast("bigint")
    unit_price_cents = call_function("div", line_value_cents() * 2 + units, units * 2)
    priced_lines = (
        ledger.dropna(subset=["part_number", "calendardate"])
        .filter((col("value") > 0) & (units > 0))
        .select(
            *_LINE_COLUMNS,
            year("calendardate").alias("year"),
            unit_price_cents.alias("price"),
        )
    )
    medians = compute_lower_medians(
        priced_lines, ["part_number", "year"], "price"
    ).filter(col("group_rows") >= min_lines)
    price, median = col("price"), col("median")
    return (
        lookup_join(priced_lines, materialize(medians), ["part_number", "year"])
        .filter((price > median * factor) | (price * factor < median))
        .select(
            *_LINE_COLUMNS,
            from_cents(price).cast("decimal(18,2)").alias("unit_price"),
            from_cents(median).cast("decimal(18,2)").alias("median_price"),
            col("group_rows").alias("group_lines"),
        )
    )


def returns_with_sales(ledger: DataFrame, max_days: int = 90) -> DataFrame:
    """Left-join each return to the latest sale date for the same dealer and product, at most ``max_days`` earlier."""
    join_keys = ["dealernumber", "part_number"]
    returns = materialize(ledger.filter(col("units") < 0).select(*_LINE_COLUMNS))
    return_dates = returns.select(*join_keys, "calendardate").dropna().distinct()
    daily_sales = (
        ledger.filter((col("units") > 0) & col("calendardate").isNotNull())
        .groupBy(*join_keys, col("calendardate").alias("sale_date"))
        .agg(F.sum("units").alias("sold_units"))
    )
    # Few dealer-product pairs have returns, so a semi join drops most sales before the as-of join sorts them.
    daily_sales = lookup_join(
        daily_sales, returns.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    matches = (
        as_of(
            return_dates, daily_sales, join_keys, day="calendardate", since="sale_date"
        )
        .filter(datediff("calendardate", "sale_date") <= max_days)
        .withColumn("crosses_month", col("sale_date") < trunc("calendardate", "month"))
    )
    return lookup_join(returns, matches, [*join_keys, "calendardate"], "left")


def unit_price_outliers(
    spark: SparkSession, input_dir: str, *, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Flag sale lines priced far from the product's median price, e.g. because of a misplaced decimal point."""
    return find_price_outliers(Inputs(spark, input_dir).ledger, factor, min_lines)


def match_returns_to_sales(
    spark: SparkSession, input_dir: str, *, max_days: int = 90
) -> DataFrame:
    """Match each return to the dealer's latest sale of that product to identify the month it should offset."""
    return returns_with_sales(Inputs(spark, input_dir).ledger, max_days)
