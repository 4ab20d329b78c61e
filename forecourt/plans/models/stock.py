"""National stock levels that cover monthly demand at a target service level.

A product's forecast level is the exponentially weighted mean of its monthly demand. How far demand can exceed the
forecast depends mostly on the level itself: slow movers are volatile, and the slowest are not worth stocking. The
forecast is therefore backtested from earlier origins, and actual-to-forecast ratios are pooled across products with
similar levels. Stock is the level multiplied by the service-level quantile of those ratios.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    explode,
    expm1,
    expr,
    least,
    lit,
    log1p,
    log2,
    percentile,
    sequence,
    try_divide,
)

from forecourt.functions.money import coalesce_zero
from forecourt.functions.periods import month_index, month_start
from forecourt.operators.joins import lookup_join
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

# Exponential decay factor: the weight of a month relative to the following month.
_DECAY = 0.9
# Number of monthly backtest origins. A full year ensures that errors from every season are included.
_NUM_BACKTESTS = 12
# Levels are bucketed in steps of 0.5 on a log2 scale. From this bucket up, errors no longer shrink as the level grows.
_MAX_STEP = 10


def aggregate_monthly_demand(ledger: DataFrame) -> DataFrame:
    """Sum ``units`` sold per product and month, excluding returns."""
    sales = ledger.filter(col("units") > 0).dropna(
        subset=["part_number", "calendardate"]
    )
    return sales.groupBy("part_number", month_start()).agg(
        F.sum("units").alias("units")
    )


def compute_stock_levels(
    history: DataFrame, first_month: str, months: int = 3, service_level: float = 0.9
) -> DataFrame:
    """Compute ``stock_units`` per product and forecast month from ``history``, the demand before ``first_month``."""
    start = lit(first_month).cast("date")
    origin = col("origin")
    level = col("level")
    one_month = expr("INTERVAL 1 MONTH")
    earliest_month = history.agg(F.min("month_start")).scalar()
    weight = F.pow(_DECAY, month_index(origin) - month_index("month_start") - 1)
    total_weight = (
        1 - F.pow(_DECAY, month_index(origin) - month_index(earliest_month))
    ) / (1 - _DECAY)
    forecasts = materialize(
        history.withColumn(
            "origin",
            explode(sequence(add_months(start, -_NUM_BACKTESTS), start, one_month)),
        )
        .filter(col("month_start") < origin)
        .groupBy("part_number", "origin")
        .agg(F.sum((col("units") * weight).cast("decimal(28,9)")).alias("weighted"))
        .withColumn("level", col("weighted") / total_weight)
        .withColumn("step", least(F.round(2 * log2(level + 1e-9)), lit(_MAX_STEP)))
        .withColumn(
            "month_start",
            explode(sequence(origin, add_months(origin, months - 1), one_month)),
        )
    )
    backtests = forecasts.filter(col("month_start") < start).join(
        history, ["part_number", "month_start"], "left"
    )
    # Round errors to about 1% relative precision to bound the distinct values the exact percentile holds in memory.
    log_error = F.round(log1p(try_divide(coalesce_zero("units"), level)), 2)
    margins = backtests.groupBy("step").agg(
        expm1(percentile(log_error, service_level)).alias("margin")
    )
    stock_units = coalesce(F.round(level * col("margin")), ceil(level)).cast("bigint")
    current_forecasts = lookup_join(
        forecasts.filter(origin == start), margins, ["step"], "left"
    )
    return current_forecasts.select(
        "part_number", "month_start", stock_units.alias("stock_units")
    )


def plan_part_stock(
    spark: SparkSession,
    input_dir: str,
    *,
    first_month: str = "2024-10-01",
    months: int = 3,
    service_level: float = 0.9,
) -> DataFrame:
    """Plan each product's monthly stock at ``service_level`` (90% by default), and return it with actual demand.

    Only sales dated before ``first_month`` are used to fit the forecast.
    """
    demand = materialize(aggregate_monthly_demand(Inputs(spark, input_dir).ledger))
    history = demand.filter(col("month_start") < lit(first_month).cast("date"))
    plan = compute_stock_levels(history, first_month, months, service_level)
    return plan.join(demand, ["part_number", "month_start"], "left").select(
        *plan.columns, coalesce_zero("units").alias("actual_units")
    )
