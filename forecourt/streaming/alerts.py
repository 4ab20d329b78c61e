"""Streaming alerts that record when incoming sales reach each tier of a monthly objective."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by

from forecourt.functions.periods import received_at
from forecourt.functions.rules import tier_label, tier_number
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_running_totals
from forecourt.plans.base.catalog import compute_part_weights
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    split_sales_by_weights,
    sum_columns,
)
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table, Transaction, collect_distinct_months
from forecourt.sources.workspace import materialize
from forecourt.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# The sales that each upload added to a dealer-month. An out-of-order file can change the timestamp of an
# existing alert, so this history is kept to recompute it.
ARRIVALS = Table(
    "sales_arrivals",
    "dealer string, month_start date, received_at timestamp_ntz, non_tire_sales decimal(28,2)",
    by_month=True,
)
ALERTS = Table(
    "objective_alerts",
    "dealer string, month_start date, tier_level string, reached_at timestamp_ntz, sales_then decimal(28,2)",
    by_month=True,
)


def find_tier_crossings(
    arrivals: DataFrame, targets: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Find when cumulative sales first reach tiers 2, 3 and 4. Later product returns do not revoke a crossing."""
    sales_by_timestamp = arrivals.groupBy(*DEALER_MONTH_KEYS, "received_at").agg(
        *sum_columns("non_tire_sales")
    )
    running_totals = with_running_totals(
        lookup_join(sales_by_timestamp, targets, DEALER_MONTH_KEYS),
        DEALER_MONTH_KEYS,
        ["received_at"],
        sales=col("non_tire_sales"),
    )
    return (
        running_totals.withColumn(
            "tier", tier_number(col("running_sales"), col("objective"), programme)
        )
        .withColumn("passed", explode(F.slice(lit([2, 3, 4]), 1, col("tier") - 1)))
        .groupBy(*DEALER_MONTH_KEYS, tier_label(col("passed")).alias("tier_level"))
        .agg(
            F.min("received_at").alias("reached_at"),
            min_by("running_sales", "received_at").alias("sales_then"),
        )
    )


def stream_objective_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record when each dealer's incoming sales first reach each tier of its objective."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    weights = materialize(compute_part_weights(inputs.catalog, programme))
    targets = materialize(get_sales_targets(inputs.objectives))

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        new_arrivals = split_sales_by_weights(lines, weights, received_at()).select(
            *DEALER_MONTH_KEYS, "received_at", "non_tire_sales"
        )
        new_arrivals = materialize(new_arrivals.dropna(), spark)
        months = collect_distinct_months(new_arrivals)
        affected_keys = new_arrivals.select(*DEALER_MONTH_KEYS).distinct()
        existing_arrivals = lookup_join(
            txn.read(ARRIVALS, months), affected_keys, DEALER_MONTH_KEYS, "left_semi"
        )
        unaffected_alerts = lookup_join(
            txn.read(ALERTS, months), affected_keys, DEALER_MONTH_KEYS, "left_anti"
        )
        recomputed_alerts = find_tier_crossings(
            existing_arrivals.unionByName(new_arrivals), targets, programme
        )
        txn.replace(ALERTS, unaffected_alerts.unionByName(recomputed_alerts), months)
        txn.append(ARRIVALS, new_arrivals)

    run_stream(inputs, "sales_ledger", store, process_batch, pace)
    return store.read(ALERTS)
