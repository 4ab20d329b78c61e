"""Anomaly detection for dealer-months, relative to the dealer's other months and the national monthly mean."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    floor,
    greatest,
    last_day,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from forecourt.operators.joins import lookup_join, with_group_totals
from forecourt.operators.ranking import with_row_number
from forecourt.plans.base.catalog import compute_part_weights
from forecourt.plans.base.dealers import get_primary_regions, with_region
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, prepare_sale_lines
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

SIGNALS = ("month_end_share", "return_share", "price_level", "tire_share", "attainment")

# Shrink each dealer effect towards zero by adding this many pseudo-months with no deviation.
_DEALER_EFFECT_SHRINKAGE = 3


def compute_anomaly_signals(
    ledger: DataFrame,
    catalog: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Compute the line count (``lines``) and five signals per dealer-month. Undefined signals are null.

    ``month_end_share`` and ``tire_share`` are the shares of positive sales from the last three days and from tires.
    ``return_share`` is returns over total absolute value. ``price_level`` is the log ratio of sales to their value
    at typical (geometric mean) prices, and ``attainment`` is the log ratio of non-tire sales to the objective.
    """
    value = col("value").cast("double")
    units = col("units")
    has_unit_price = (value > 0) & (units > 0)
    typical_prices = (
        ledger.filter(has_unit_price)
        .groupBy("part_number")
        .agg(exp(avg(log(value / units))).alias("price"))
    )
    products = materialize(
        typical_prices.join(
            compute_part_weights(catalog, programme), "part_number", "full"
        )
    )

    def share_of_sales(condition: Column) -> Column:
        positive_sales = greatest(value, lit(0.0))
        return try_divide(
            F.sum(when(condition, positive_sales).otherwise(0.0)), F.sum(positive_sales)
        )

    is_month_end = datediff(last_day("calendardate"), "calendardate") < 3
    is_comparable = has_unit_price & col("price").isNotNull()
    actual_value = F.sum(when(is_comparable, value))
    typical_value = F.sum(when(is_comparable, units * col("price")))
    dealer_months = (
        lookup_join(
            prepare_sale_lines(ledger).dropna(subset=DEALER_MONTH_KEYS),
            products,
            ["part_number"],
            "left",
        )
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            count("*").alias("lines"),
            share_of_sales(is_month_end).alias("month_end_share"),
            try_divide(F.sum(greatest(-value, lit(0.0))), F.sum(F.abs(value))).alias(
                "return_share"
            ),
            log(actual_value / typical_value).alias("price_level"),
            share_of_sales(col("tire_weight").isNotNull()).alias("tire_share"),
            F.round(F.sum(value * col("non_tire_weight")), 2).alias("non_tire_sales"),
        )
    )
    attainment = log(col("non_tire_sales") / col("objective").cast("double"))
    dealer_months = dealer_months.join(
        get_sales_targets(objectives), DEALER_MONTH_KEYS, "left"
    ).withColumn("attainment", attainment)
    return dealer_months.select(*DEALER_MONTH_KEYS, "lines", *SIGNALS)


def compute_z_scores(dealer_months: DataFrame) -> DataFrame:
    """Compute a z-score column, ``<signal>_z``, for each signal from :func:`compute_anomaly_signals`.

    The baseline is the national mean for the month plus a leave-one-out dealer effect. Shares based on few lines
    have high variance, so the standard deviation is computed within buckets of similar line count.
    """
    signals = dealer_months.unpivot(
        [*DEALER_MONTH_KEYS, "lines"], list(SIGNALS), "signal", "level"
    )
    signals = with_group_totals(signals, ["signal", "month_start"], nation=avg("level"))
    deviation = col("level") - col("nation")
    dealer_window = Window.partitionBy("dealer", "signal")
    dealer_effect = (F.sum(deviation).over(dealer_window) - deviation) / (
        count(deviation).over(dealer_window) - 1 + _DEALER_EFFECT_SHRINKAGE
    )
    residuals = signals.select(
        *DEALER_MONTH_KEYS,
        "lines",
        "signal",
        F.round(deviation - dealer_effect, 9).alias("residual"),
        floor(log(3.0, "lines")).alias("size"),
    )
    stddev = sqrt(avg(col("residual") ** 2))
    with_stddev = with_group_totals(
        materialize(residuals), ["signal", "size"], spread=stddev
    )
    z_score = F.round(coalesce(try_divide("residual", "spread"), lit(0.0)), 4)
    pivot_columns = [
        F.max(when(col("signal") == name, z_score)).alias(f"{name}_z")
        for name in SIGNALS
    ]
    return with_stddev.groupBy(*DEALER_MONTH_KEYS, "lines").agg(*pivot_columns)


def rank_for_audit(dealer_months: DataFrame) -> DataFrame:
    """Return the output of :func:`compute_z_scores` with an overall ``score``, ``main_reason`` and ``audit_rank``."""
    magnitudes = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("signal"))
        for name in SIGNALS
    ]
    score = sqrt(sum(col(f"{name}_z") ** 2 for name in SIGNALS))
    scored = compute_z_scores(dealer_months).withColumns(
        {"score": F.round(score, 4), "main_reason": greatest(*magnitudes)["signal"]}
    )
    return with_row_number(
        scored, [], [desc("score"), *DEALER_MONTH_KEYS], "audit_rank"
    )


def unusual_dealer_months(
    spark: SparkSession, input_dir: str, *, programme: Programme = STANDARD
) -> DataFrame:
    """Rank all dealer-months for audit by anomalies in sale timing, returns, prices, tire share and volume."""
    inputs = Inputs(spark, input_dir)
    dealer_months = materialize(
        compute_anomaly_signals(
            inputs.ledger, inputs.catalog, inputs.objectives, programme
        )
    )
    return with_region(
        rank_for_audit(dealer_months), get_primary_regions(inputs.register)
    ).select(
        "audit_rank",
        *DEALER_MONTH_KEYS,
        "region",
        "lines",
        "score",
        "main_reason",
        *[f"{name}_z" for name in SIGNALS],
    )
