"""Test payment runs, which process each month's sales multiple times."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from forecourt.plans.payouts.settlement import (
    compute_sales_as_of_runs,
    compute_settlements,
)
from forecourt.sources.workspace import materialize
from tests.builders import bag, make_df, make_sale
from tests.traffic import shuffled


def test_sales_are_replicated_to_later_runs_without_shuffling_the_copies(spark):
    on_time_sales = [
        make_sale(f"D{n}", "P1", "2023-01-05", 10, received_at="2023-01-06 00:00:00")
        for n in range(500)
    ]
    late_sales = [
        make_sale(
            "D0", "P1", "2023-01-05", 1, received_at=f"2023-{month:02}-01 00:00:00"
        )
        for month in range(3, 12)
    ]
    ledger_df = make_df(spark, on_time_sales + late_sales, "sales_ledger")
    catalog_df = make_df(spark, [("P1", "Brakes", None, None)], "part_catalog")
    with shuffled(spark) as shuffle_metrics:
        actual = bag(
            compute_sales_as_of_runs(ledger_df, catalog_df),
            "dealer",
            "run_date",
            "non_tire_sales",
            "tire_units",
        )
    expected = [
        (f"D{n}", date(2023, 2 + k, 11), 10 + k * (n == 0), None)
        for n in range(500)
        for k in range(10)
    ]
    assert actual == Counter(expected) and shuffle_metrics.rows < 1_500


def test_balances_need_one_shuffle_after_monthly_aggregation(spark):
    run_exprs = (
        "string(id) AS dealer",
        "DATE'2023-01-01' AS month_start",
        "DATE'2023-02-11' AS run_date",
    )
    payouts_df = materialize(
        spark.range(1000).selectExpr(
            *run_exprs, "CAST(2 AS decimal(38,17)) AS total_incentive"
        )
    )
    with shuffled(spark) as shuffle_metrics:
        assert compute_settlements(payouts_df).agg(F.sum("payment")).first()[0] == 2000
    assert shuffle_metrics.rows < 2_100
