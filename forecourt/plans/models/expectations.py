"""Expected-sales baselines and sales forecasts for dealers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    month,
    trunc,
    try_divide,
)

from forecourt.functions.money import coalesce_zero, ratio
from forecourt.functions.periods import month_index
from forecourt.operators.balancing import with_fitted_values
from forecourt.operators.joins import lookup_join
from forecourt.operators.timeline import fill_months
from forecourt.plans.base.dealers import get_primary_regions, with_region
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, aggregate_monthly_totals
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize


def fit_expected_sales(monthly_totals: DataFrame, register: DataFrame) -> DataFrame:
    """Model each positive monthly total as the product of a dealer effect and a region-month effect.

    Other months are treated as missing rather than zero, so openings and closures don't look like underperformance.
    """
    positive_totals = monthly_totals.filter(col("total_sales") > 0).dropna(
        subset=DEALER_MONTH_KEYS
    )
    cells = with_region(positive_totals, get_primary_regions(register)).select(
        col("region").alias("table"),
        col("dealer").alias("row"),
        month_index("month_start").alias("column"),
        col("total_sales").alias("amount"),
        "month_start",
    )
    return with_fitted_values(cells).select(
        col("row").alias("dealer"),
        "month_start",
        col("table").alias("region"),
        col("amount").alias("total_sales"),
        col("fitted").alias("expected_sales"),
        ratio(col("amount"), col("fitted")).alias("performance"),
    )


def forecast_sales(
    monthly_totals: DataFrame, first_month: str, months: int = 3, decay: float = 0.75
) -> DataFrame:
    """Forecast ``months`` months starting at ``first_month``, for dealers with sale lines in the preceding month.

    The forecast is the dealer's level times the national seasonal index. The level is exponentially weighted, with
    each month weighted ``decay`` times as much as the next. Totals from ``first_month`` onwards are ignored.
    """
    origin = trunc(lit(first_month).cast("date"), "month")
    age = month_index(origin) - month_index("month_start")
    season = month("month_start").alias("season")
    past_totals = monthly_totals.select(*DEALER_MONTH_KEYS, "total_sales").filter(
        col("dealer").isNotNull() & (age > 0)
    )
    sales = greatest(col("total_sales").cast("double"), lit(0.0)).alias("sales")
    history = materialize(
        fill_months(past_totals, ["dealer"]).select(
            "dealer", age.alias("age"), season, sales
        )
    )

    relative_sales = try_divide(
        "sales", avg("sales").over(Window.partitionBy("dealer"))
    )
    # Smooth with one average pseudo-month to keep the index positive.
    seasonal_index = (
        (coalesce_zero(F.sum("relative")) + 1) / (count("relative") + 1)
    ).alias("index")
    seasonality = (
        history.withColumn("relative", relative_sales)
        .groupBy("season")
        .agg(seasonal_index)
    )

    weight = F.pow(lit(decay), "age")
    level = try_divide(F.sum(weight * col("sales")), F.sum(weight * col("index")))
    levels = (
        lookup_join(history, seasonality, ["season"])
        .groupBy("dealer")
        .agg(level.alias("level"), F.min("age").alias("age"))
        .filter(col("age") == 1)
        .withColumn(
            "month_start",
            explode(array(*[add_months(origin, n) for n in range(months)])),
        )
        .select(*DEALER_MONTH_KEYS, season, "level")
    )
    forecast = F.round(col("level") * coalesce("index", lit(1.0)), 2)
    return lookup_join(levels, seasonality, ["season"], "left").select(
        *DEALER_MONTH_KEYS, forecast.alias("forecast_sales")
    )


def expected_dealer_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each dealer's expected monthly sales by separating dealer size from regional month effects."""
    inputs = Inputs(spark, input_dir)
    return fit_expected_sales(aggregate_monthly_totals(inputs.ledger), inputs.register)


def forecast_dealer_sales(
    spark: SparkSession,
    input_dir: str,
    *,
    first_month: str = "2024-10-01",
    months: int = 3
) -> DataFrame:
    """Forecast each dealer's monthly sales as a basis for objectives, with actual sales for comparison."""
    monthly_totals = materialize(
        aggregate_monthly_totals(Inputs(spark, input_dir).ledger).select(
            *DEALER_MONTH_KEYS, "total_sales"
        )
    )
    with_actuals = forecast_sales(monthly_totals, first_month, months).join(
        monthly_totals, DEALER_MONTH_KEYS, "left"
    )
    return with_actuals.select(
        *DEALER_MONTH_KEYS,
        "forecast_sales",
        coalesce_zero("total_sales").alias("actual_sales")
    )
