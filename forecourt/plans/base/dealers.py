"""Aggregate the dealer register to one row per dealer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from forecourt.operators.joins import lookup_join

UNKNOWN_REGION = "unknown"


def get_dealer_listings(register: DataFrame) -> DataFrame:
    """Select ``dealer``, ``dealer_name``, ``dealer_region`` and ``terminationdate``, keeping duplicates."""
    return register.filter(col("dealernumber").isNotNull()).select(
        col("dealernumber").alias("dealer"),
        col("dealername").alias("dealer_name"),
        col("region").alias("dealer_region"),
        "terminationdate",
    )


def get_active_listings(register: DataFrame) -> DataFrame:
    """Return listings with no termination date. Any date, even a future one, excludes a listing for all months."""
    return (
        get_dealer_listings(register)
        .filter(col("terminationdate").isNull())
        .drop("terminationdate")
    )


def aggregate_active_regions(register: DataFrame) -> DataFrame:
    """Return the count of active ``listings`` and their maximum ``dealer_name`` per dealer and region."""
    return (
        get_active_listings(register)
        .groupBy("dealer", "dealer_region")
        .agg(count("*").alias("listings"), F.max("dealer_name").alias("dealer_name"))
    )


def get_primary_regions(register: DataFrame) -> DataFrame:
    """Return the maximum ``region`` per dealer, or null if it has none. Includes terminated dealers."""
    return (
        get_dealer_listings(register)
        .groupBy("dealer")
        .agg(F.max("dealer_region").alias("region"))
    )


def with_region(
    df: DataFrame, regions: DataFrame, dealer_col: str = "dealer"
) -> DataFrame:
    """Add ``region`` from :func:`get_primary_regions`, defaulting to ``unknown``. Preserves the row count."""
    joined_df = lookup_join(
        df, regions.withColumnRenamed("dealer", dealer_col), [dealer_col], "left"
    )
    return joined_df.fillna({"region": UNKNOWN_REGION})


def get_termination_dates(register: DataFrame) -> DataFrame:
    """Return the latest ``terminationdate`` per dealer, or null if any of its listings is active."""
    all_terminated = count("terminationdate") == count("*")
    termination_date = when(all_terminated, F.max("terminationdate")).alias(
        "terminationdate"
    )
    return get_dealer_listings(register).groupBy("dealer").agg(termination_date)
