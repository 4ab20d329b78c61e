"""Test reconciling a few published winners against a large payout table."""

from collections import Counter

from forecourt.plans.payouts.summaries import find_winner_mismatches
from tests.builders import bag, make_df
from tests.traffic import shuffled

DEALER_MONTH_EXPRS = "string(id) AS dealer", "DATE'2023-01-01' AS month_start"


def test_non_winning_payouts_are_not_shuffled(spark):
    payout_df = spark.range(20_000).selectExpr(
        *DEALER_MONTH_EXPRS,
        "id IN (1, 2) AS wins_top_dealer",
        "id = 3 AS wins_top_tire",
    )
    winners = [
        ("top_dealer", dealer, "2023-01-01")
        for dealer in ("1", "3", "4", "4", "unpaid", None)
    ]
    published_df = make_df(
        spark, winners, "bonus string, dealer string, month_start date"
    )
    with shuffled(spark) as shuffle_metrics:
        mismatches = bag(
            find_winner_mismatches(published_df, payout_df).drop("month_start")
        )
    assert mismatches == Counter(
        [
            ("top_dealer", "2", "payout_only", True),
            ("top_dealer", "3", "report_only", True),
            ("top_dealer", "4", "report_only", True),
            ("top_dealer", "unpaid", "report_only", False),
            ("top_tire", "3", "payout_only", True),
        ]
    )
    assert shuffle_metrics.rows < 100
