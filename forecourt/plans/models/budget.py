"""Expected commission cost for the coming month, and a Monte Carlo estimate of the reserve needed to cover it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.money import coalesce_zero, ratio
from forecourt.functions.rules import commission
from forecourt.plans.base.dealers import (
    get_active_listings,
    get_primary_regions,
    with_region,
)
from forecourt.plans.base.eligibility import compute_monthly_eligibility
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, split_sales
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

# Sum costs as whole microdollars so that the result doesn't depend on summation order.
_MICROS_PER_UNIT = 1e6


def build_cost_scenarios(
    inputs: Inputs, month: str, programme: Programme = STANDARD
) -> DataFrame:
    """Return each active dealer's ``region`` and scenario ``costs`` for ``month``, one per historical month."""
    targets = materialize(get_sales_targets(inputs.objectives))
    month_start = lit(month).cast("date")
    payout = commission(coalesce_zero("non_tire_sales"), col("objective"), programme)
    payout_rate = when(
        col("eligible_rows") > 0, ratio(payout, col("objective"))
    ).otherwise(0.0)
    historical_rates = (
        targets.filter(col("month_start") < month_start)
        .join(
            split_sales(inputs.ledger, inputs.catalog, programme),
            DEALER_MONTH_KEYS,
            "left",
        )
        .join(
            compute_monthly_eligibility(inputs.penetration, inputs.register, programme),
            DEALER_MONTH_KEYS,
            "left",
        )
        .groupBy("dealer")
        .agg(sort_array(collect_list(payout_rate)).alias("rates"))
    )
    month_targets = targets.filter(col("month_start") == month_start).join(
        get_active_listings(inputs.register), "dealer", "semi"
    )
    costs = transform("rates", lambda rate: rate * col("objective")).alias("costs")
    return with_region(
        month_targets.join(historical_rates, "dealer"),
        get_primary_regions(inputs.register),
    ).select("dealer", "region", costs)


def simulate_cost_reserve(
    scenarios: DataFrame, confidence: float = 0.95, trials: int = 10_000, seed: int = 1
) -> DataFrame:
    """Compute the expected cost and reserve from :func:`build_cost_scenarios`, per region and nationally (null region).

    The expected cost is exact. The reserve is simulated: each of the ``trials`` samples one cost per dealer, seeded by
    dealer number. Samples are pre-aggregated within each Arrow batch, so a batch emits one row per region and trial.
    """

    def simulate_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_totals = {}
            for region, dealer_seed, costs in zip(*batch.to_pydict().values()):
                samples = np.random.default_rng(dealer_seed).choice(
                    np.round(np.multiply(costs, _MICROS_PER_UNIT)), trials
                )
                region_totals[region] = region_totals.get(region, 0) + samples
            for region, trial_totals in region_totals.items():
                yield pa.record_batch(
                    {
                        "region": [region] * trials,
                        "trial": np.arange(trials),
                        "cost": trial_totals,
                    }
                )

    seeded = scenarios.select(
        "region",
        shiftrightunsigned(xxhash64("dealer", lit(seed)), 1).alias("seed"),
        "costs",
    )
    scopes = explode(array("region", lit(None)))
    reserves = (
        seeded.mapInArrow(simulate_trials, "region string, trial long, cost double")
        .withColumn("scope", scopes)
        .groupBy("scope", "trial")
        .agg((F.sum("cost") / _MICROS_PER_UNIT).alias("cost"))
        .groupBy("scope")
        .agg(
            expr(
                f"percentile_disc({float(confidence)}) WITHIN GROUP (ORDER BY cost)"
            ).alias("reserve")
        )
    )
    mean_cost = (
        aggregate("costs", lit(0.0), lambda acc, cost: acc + cost) / size("costs")
    ).cast("decimal(28,10)")
    expected_costs = (
        scenarios.withColumn("region", scopes)
        .groupBy("region")
        .agg(
            count("*").alias("dealers"),
            F.sum(mean_cost).cast("double").alias("expected_cost"),
        )
    )
    return expected_costs.join(reserves, col("region").eqNullSafe(col("scope"))).drop(
        "scope"
    )


def commission_budget_risk(
    spark: SparkSession,
    input_dir: str,
    *,
    programme: Programme = STANDARD,
    month: str = "2025-01-01",
    confidence: float = 0.95,
    trials: int = 10_000,
) -> DataFrame:
    """Estimate a month's regional and national commission cost, and the reserve needed at the given ``confidence``.

    Each dealer's payout rate (commission over objective) is sampled uniformly from its own earlier months,
    independently of other dealers.
    """
    return simulate_cost_reserve(
        materialize(build_cost_scenarios(Inputs(spark, input_dir), month, programme)),
        confidence,
        trials,
    )
