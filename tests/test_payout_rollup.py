"""Test rollup subtotals over a large number of payouts."""

from collections import Counter
from datetime import date

from forecourt.plans.payouts.summaries import rollup
from tests.builders import bag
from tests.traffic import shuffled


def test_rollup_shuffles_each_dealer_month_once_and_counts_it_at_every_level(spark):
    # Each dealer-month has two payouts. Dealer 0 has a null region and a null amount in January.
    payout_df = spark.range(40_000, numPartitions=1).selectExpr(
        "string(id % 500) AS dealer",
        "add_months(DATE'2023-01-01', int(id DIV 1000)) AS month_start",
        "IF(id IN (0, 500), NULL, 'North') AS dealer_region",
        "CAST(IF(id IN (0, 500), NULL, 1) AS decimal(38,17)) AS total_incentive",
    )
    with shuffled(spark) as shuffle_metrics:
        actual = bag(rollup(payout_df))
    january = date(2023, 1, 1)
    later_months = [date(2023 + n // 12, n % 12 + 1, 1) for n in range(1, 40)]
    assert actual == Counter(
        [
            ("nation", None, None, 40_000, 2, 500, 39_998),
            ("region", "North", None, 39_998, 0, 500, 39_998),
            ("region", None, None, 2, 2, 1, None),
            ("month", None, january, 1000, 2, 500, 998),
            ("region_month", "North", january, 998, 0, 499, 998),
            ("region_month", None, january, 2, 2, 1, None),
            *[("month", None, month, 1000, 0, 500, 1000) for month in later_months],
            *[
                ("region_month", "North", month, 1000, 0, 500, 1000)
                for month in later_months
            ],
        ]
    )
    assert shuffle_metrics.rows < 25_000
