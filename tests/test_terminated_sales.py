"""Test the post-termination sales audit with a dealer register too large to broadcast."""

from datetime import date

from forecourt.plans.audits.conduct import find_post_termination_sales
from tests.builders import make_df
from tests.traffic import shuffled


def test_active_dealer_sales_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ledger_exprs = (
        "string(id % 100) AS dealernumber",
        "DATE'2024-03-05' AS calendardate",
        "CAST(1 AS decimal(18,2)) AS value",
    )
    ledger_df = spark.range(50_000, numPartitions=4).selectExpr(*ledger_exprs)
    dealers = [
        (str(i), "Dealer", "North", date(2024, 1, 1) if i == 7 else None)
        for i in range(100)
    ]
    register_df = make_df(
        spark,
        dealers,
        "dealernumber string, dealername string, region string, terminationdate date",
    )
    winners_df = make_df(
        spark, [("7", date(2024, 3, 1))], "dealer string, month_start date"
    )
    with shuffled(spark) as shuffle_metrics:
        (finding,) = find_post_termination_sales(
            ledger_df, register_df, winners_df
        ).collect()
    assert (finding.dealer, finding.lines, finding.total_sales, finding.won_bonus) == (
        "7",
        500,
        500,
        True,
    )
    assert shuffle_metrics.rows < 2_000
