"""Monthly payment runs, each computed from point-in-time sales as of its run date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_add,
    date_sub,
    greatest,
    lag,
    lead,
    lit,
    trunc,
)

from forecourt.functions.money import MONEY_TYPE, coalesce_zero
from forecourt.functions.periods import received_at
from forecourt.operators.joins import lookup_join
from forecourt.plans.base.catalog import compute_part_weights
from forecourt.plans.base.eligibility import get_eligible_months
from forecourt.plans.base.payout import payout_rows
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    split_sales_by_weights,
    sum_columns,
)
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table
from forecourt.sources.workspace import materialize

SETTLEMENTS = Table(
    "dealer_settlements",
    "dealer_number string, run_date date, earned_change decimal(28,2), earned_to_date decimal(28,2), "
    "payment decimal(28,2), paid_to_date decimal(28,2), owed_back decimal(28,2)",
)


def compute_sales_as_of_runs(
    ledger: DataFrame, catalog: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Return a snapshot of each month's sales as of every ``run_date`` that picked up new lines for that month."""
    offset_days = programme.closing_day - 1
    month_before_run = trunc(
        greatest("calendardate", date_sub(received_at().cast("date"), offset_days)),
        "month",
    )
    first_run = date_add(add_months(month_before_run, 1), offset_days).alias(
        "first_run"
    )
    increments = materialize(
        split_sales_by_weights(
            ledger, compute_part_weights(catalog, programme), first_run
        )
    )
    # Safe to broadcast: the number of (month, run date) pairs depends only on the date range.
    runs = broadcast(
        increments.select("month_start", col("first_run").alias("run_date")).distinct()
    )
    # Compute running totals before the join fans rows out per run, so the expanded rows need no shuffle.
    running_window = Window.partitionBy(*DEALER_MONTH_KEYS).orderBy("first_run")
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in ("non_tire_sales", "tire_units")
    }
    snapshots = increments.withColumns(
        {**running_totals, "next_run": lead("first_run").over(running_window)}
    )
    is_current = "first_run <= run_date AND (next_run IS NULL OR run_date < next_run)"
    return (
        lookup_join(snapshots, runs, ["month_start"])
        .filter(is_current)
        .select(*DEALER_MONTH_KEYS, "run_date", *running_totals)
    )


def _change_from_previous_run(column_name: str, window: WindowSpec) -> Column:
    return col(column_name) - coalesce_zero(lag(column_name).over(window))


def compute_settlements(payouts: DataFrame) -> DataFrame:
    """Compute each dealer's balance and payment for every run that changes its earnings, from payouts per ``run_date``.

    Overpayments are never invoiced back: payments are withheld until cumulative earnings catch up.
    """
    dealer_month_window = Window.partitionBy(*DEALER_MONTH_KEYS).orderBy("run_date")
    dealer_window = Window.partitionBy("dealer_number").orderBy("run_date")
    return (
        payouts.groupBy(*DEALER_MONTH_KEYS, "run_date")
        # Use one less digit of precision than the payout type, so that subtraction preserves the scale of 17.
        .agg(
            coalesce_zero(F.sum("total_incentive"))
            .cast("decimal(37,17)")
            .alias("earned")
        )
        # All the steps below reuse this shuffle. Rows per dealer are bounded by the date range, which limits skew.
        .repartition("dealer")
        .withColumn("news", _change_from_previous_run("earned", dealer_month_window))
        .groupBy(col("dealer").alias("dealer_number"), "run_date")
        .agg(*sum_columns("news"))
        .withColumn(
            "earned_to_date", F.sum("news").over(dealer_window).cast(MONEY_TYPE)
        )
        .withColumn(
            "paid_to_date",
            greatest(F.max("earned_to_date").over(dealer_window), lit(0)),
        )
        .withColumns(
            {
                "earned_change": _change_from_previous_run(
                    "earned_to_date", dealer_window
                ),
                "payment": _change_from_previous_run("paid_to_date", dealer_window),
                "owed_back": col("paid_to_date") - col("earned_to_date"),
            }
        )
        .filter("earned_change != 0")
    )


def settle_dealer_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD
) -> DataFrame:
    """Save each dealer's monthly payments, offsetting overpayments against later earnings.

    Each run happens on the closing day and includes the lines for earlier months received before that day. It
    recomputes the rankings for all months, so a bonus that was already paid can be reversed.
    """
    inputs = Inputs(spark, input_dir)
    eligibility = get_eligible_months(inputs.penetration, inputs.register, programme)
    sales_snapshots = compute_sales_as_of_runs(inputs.ledger, inputs.catalog, programme)
    payouts = payout_rows(
        sales_snapshots,
        eligibility,
        inputs.objectives,
        programme,
        variants=["run_date"],
    )
    return Store(spark, output_dir).save(SETTLEMENTS, compute_settlements(payouts))
