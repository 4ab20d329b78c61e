"""Month-end accrual estimates for sales that dealers have made but not yet uploaded.

Most unreported sales fall after a dealer's last reported day, so its *exposure* is its recent daily run rate times the
trading days since then. The fraction of the exposure that eventually arrives depends on the reporting gap: nearly all
of it after a few days, and none after months. This late-arrival rate is learned from earlier months, using only the
data received at the time of the estimate.

Estimates are point-in-time correct: each month uses only lines received by its end, and sums use exact arithmetic.
Late-arriving lines therefore never change an estimate, not even in its last digit.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    last_day,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    trunc,
    try_divide,
)

from forecourt.functions.money import coalesce_zero, sum_value
from forecourt.functions.periods import month_index, received_at
from forecourt.operators.joins import lookup_join
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    prepare_sale_lines,
    sum_columns,
)
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import conform_to_schema
from forecourt.sources.store import collect_distinct_months
from forecourt.sources.workspace import materialize

ACCRUAL_SCHEMA = "dealer string, month_start date, known_sales decimal(28,2), estimated_sales double, final_sales decimal(28,2)"

_WEEKDAY_COLUMNS = [f"weekday_{number}" for number in range(7)]
# Reporting gaps are bucketed by log2 of their length in days; this is the highest bucket.
_MAX_REPORTING_GAP = 7
# Without history, buckets up to this one (gaps under a month) default to a late-arrival rate of 1.
_MAX_ACTIVE_GAP = 4


def _aggregate_by_arrival_month(ledger: DataFrame) -> DataFrame:
    """Aggregate sale lines by dealer, sale month and ``arrival`` month."""
    lines = prepare_sale_lines(ledger).dropna(subset=["dealer", "calendardate"])
    reported_day = least("calendardate", received_at().cast("date"))
    # Sum square roots so that outliers (a misplaced decimal point, a bulk sale) don't dominate a dealer's run rate.
    activity = floor(10 * sqrt(greatest("value", lit(0))))
    return lines.groupBy(
        *DEALER_MONTH_KEYS, trunc(received_at(), "month").alias("arrival")
    ).agg(
        coalesce_zero(sum_value()).alias("sales"),
        F.sum(activity).alias("activity"),
        F.min(reported_day).alias("first_day"),
        F.max(reported_day).alias("last_day"),
        *[
            count_if(F.weekday("calendardate") == weekday).alias(name)
            for weekday, name in enumerate(_WEEKDAY_COLUMNS)
        ],
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    first, *rest = dfs
    return (
        first.unionByName(_union_by_name(*rest), allowMissingColumns=True)
        if rest
        else first
    )


def _compute_national_baselines(arrivals: DataFrame) -> DataFrame:
    """Compute ``dollars`` per unit of activity and the weekday weights (``week``) as of each month end."""
    metrics = ["sales", "activity", *_WEEKDAY_COLUMNS]
    received = _union_by_name(
        arrivals.selectExpr("arrival AS month_start", *metrics),
        arrivals.select("month_start"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    running_totals = {
        name: F.sum(name).over(Window.orderBy("month_start")).cast("double")
        for name in metrics
    }
    totals = (
        received.groupBy("month_start")
        .agg(*sum_columns(*metrics))
        .withColumns(running_totals)
    )
    weekday_weights = [
        try_divide(7 * col(name), sum(map(col, _WEEKDAY_COLUMNS)))
        for name in _WEEKDAY_COLUMNS
    ]
    dollars_per_activity = greatest(try_divide("sales", "activity"), lit(0.0))
    return totals.select(
        "month_start",
        dollars_per_activity.alias("dollars"),
        array(*weekday_weights).alias("week"),
    )


def _build_dealer_month_features(arrivals: DataFrame, pace_months: int) -> DataFrame:
    """Compute sales, daily run rate (``pace``) and reporting gap (``silence``) per dealer-month since first upload."""
    months = lit(collect_distinct_months(arrivals)).cast("array<date>")
    month_spine = (
        arrivals.groupBy("dealer")
        .agg(F.min("arrival").alias("since"))
        .select(
            "dealer",
            explode(F.filter(months, lambda month: month >= col("since"))).alias(
                "month_start"
            ),
        )
        .withColumn("due", lit(True))
    )
    sales = arrivals.selectExpr(
        *DEALER_MONTH_KEYS,
        "sales AS final",
        "IF(arrival <= month_start, sales, NULL) AS known",
    )
    received = arrivals.selectExpr(
        "dealer", "arrival AS month_start", "activity", "first_day", "last_day"
    )
    dealer_months = (
        _union_by_name(month_spine, sales, received)
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            *sum_columns("known", "final", "activity"),
            F.max("due").alias("due"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )

    cumulative_window = Window.partitionBy("dealer").orderBy(month_index("month_start"))
    recent_window = cumulative_window.rangeBetween(1 - pace_months, 0)
    prior_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -pace_months
    )
    reported_through = F.max("last_day").over(cumulative_window)
    reported_before = coalesce(
        F.max("last_day").over(prior_window),
        date_sub(F.min("first_day").over(cumulative_window), 1),
    )
    reported_days = greatest(datediff(reported_through, reported_before), lit(7))
    return dealer_months.select(
        *DEALER_MONTH_KEYS,
        "due",
        coalesce_zero("known").alias("known_sales"),
        coalesce_zero("final").alias("final_sales"),
        (coalesce_zero(F.sum("activity").over(recent_window)) / reported_days).alias(
            "pace"
        ),
        datediff(last_day("month_start"), reported_through).alias("silence"),
    ).filter("due")


def _weighted_unreported_days() -> Column:
    """Sum the weekday weights of the month's days after the last reported day, plus a small allowance for late lines."""
    month_end = last_day("month_start")
    unreported_days = F.filter(
        sequence("month_start", month_end),
        lambda day: datediff(month_end, day) < col("silence"),
    )
    return aggregate(
        unreported_days, lit(0.1), lambda acc, day: acc + get("week", F.weekday(day))
    )


def _compute_late_arrival_rates(exposures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute late sales received to date as a ``share`` of exposure, per gap bucket (``kind``) and month."""
    late_sales = arrivals.filter("arrival > month_start").join(
        exposures.select(*DEALER_MONTH_KEYS, "kind"), DEALER_MONTH_KEYS
    )
    # To avoid leakage, a month's exposure counts only once the month has ended and some of its sales have arrived.
    first_arrivals = arrivals.groupBy("month_start").agg(F.min("arrival").alias("seen"))
    observed_exposures = lookup_join(exposures, first_arrivals, ["month_start"])
    events = _union_by_name(
        late_sales.selectExpr("kind", "arrival AS month_start", "sales"),
        observed_exposures.selectExpr(
            "kind",
            "greatest(add_months(month_start, 1), seen) AS month_start",
            "exposure",
        ),
        exposures.select("kind", "month_start"),
    )
    cumulative_window = Window.partitionBy("kind").orderBy("month_start")
    sales, exposure = (
        coalesce_zero(F.sum(name).over(cumulative_window)).cast("double")
        for name in ("sales", "exposure")
    )
    late_arrival_rate = coalesce(
        try_divide(sales, exposure), (col("kind") <= _MAX_ACTIVE_GAP).cast("double")
    )
    monthly_totals = events.groupBy("kind", "month_start").agg(
        *sum_columns("sales", "exposure")
    )
    return monthly_totals.select(
        "kind", "month_start", late_arrival_rate.alias("share")
    )


def estimate_accrued_sales(
    ledger: DataFrame, pace_months: int = 3, caution: float = 0.9
) -> DataFrame:
    """Return month-end ``known_sales``, ``estimated_sales`` and actual ``final_sales`` per dealer-month.

    The run rate covers the last ``pace_months`` months. Late sales fall below their mean more often than above it, so
    the expected amount is scaled by ``caution`` before it is accrued.
    """
    arrivals = materialize(_aggregate_by_arrival_month(ledger))
    features = lookup_join(
        _build_dealer_month_features(arrivals, pace_months),
        _compute_national_baselines(arrivals),
        ["month_start"],
    )
    exposures = materialize(
        features.select(
            *DEALER_MONTH_KEYS,
            "known_sales",
            "final_sales",
            (col("pace") * col("dollars") * _weighted_unreported_days())
            .cast("decimal(28,2)")
            .alias("exposure"),
            least(floor(log2(col("silence") + 1)), lit(_MAX_REPORTING_GAP)).alias(
                "kind"
            ),
        )
    )
    estimate = col("known_sales") + col("exposure") * col("share") * caution
    with_rates = lookup_join(
        exposures,
        _compute_late_arrival_rates(exposures, arrivals),
        ["kind", "month_start"],
    )
    return conform_to_schema(
        with_rates.withColumn("estimated_sales", estimate), ACCRUAL_SCHEMA
    )


def estimate_unreported_sales(
    spark: SparkSession, input_dir: str, *, pace_months: int = 3, caution: float = 0.9
) -> DataFrame:
    """Estimate each dealer's sales as of month end, including pending uploads, for finance accruals."""
    return estimate_accrued_sales(Inputs(spark, input_dir).ledger, pace_months, caution)
