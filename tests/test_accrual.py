"""Tests for estimating sales that have not yet been reported at month end."""

from datetime import date, timedelta

import numpy as np
import pytest

from forecourt import Inputs
from forecourt.plans.models.accrual import (
    estimate_accrued_sales,
    estimate_unreported_sales,
)
from tests.builders import bag, make_df, make_sale
from tests.comparison import run_sql, to_tuples

KNOWN_AND_FINAL_SQL = """
    WITH lines AS (
        SELECT dealernumber AS dealer, CAST(date_trunc('month', calendardate) AS DATE) AS sold, value, received_at
        FROM sales_ledger WHERE dealernumber IS NOT NULL AND calendardate IS NOT NULL
    ), months AS (SELECT DISTINCT sold AS month, sold + INTERVAL 1 MONTH AS cutoff FROM lines)
    SELECT dealer, month, coalesce(sum(value) FILTER (sold = month AND received_at < cutoff), 0),
        coalesce(sum(value) FILTER (sold = month), 0)
    FROM lines, months GROUP BY dealer, month, cutoff HAVING min(received_at) < cutoff
"""


@pytest.mark.parametrize("tables", ["given", "messy"])
def test_estimates_cover_all_dealer_months_and_outperform_known_sales_baseline(
    spark, data_dir, messy_dir, tables
):
    input_dir = str(data_dir / "sf0.01") if tables == "given" else messy_dir
    result = estimate_unreported_sales(spark, input_dir).toArrow()
    assert sorted(to_tuples(result.drop_columns("estimated_sales"))) == sorted(
        to_tuples(run_sql(input_dir, KNOWN_AND_FINAL_SQL))
    )
    known, estimated, final = (
        np.array(column.to_pylist(), float) for column in result.columns[2:]
    )
    assert np.isfinite(estimated).all()
    if tables == "given":
        assert abs(estimated - final).sum() <= 0.8 * abs(known - final).sum()
        assert (estimated - known).sum() == pytest.approx(
            (final - known).sum(), rel=0.25
        )


def test_rows_received_at_or_after_cutoff_do_not_affect_estimates(spark, data_dir):
    ledger_df = Inputs(spark, data_dir / "sf0.001").ledger.filter(
        "trunc(calendardate, 'month') != '2022-05-01'"
    )
    dealer = ledger_df.dropna().first().dealernumber
    late_sales = [
        make_sale(dealer, "P1", day, 10**6, received_at="2023-07-01 00:00:00")
        for day in ("2022-05-09", "2023-06-30")
    ]
    modified_df = ledger_df.filter("received_at < '2023-07-01'").union(
        make_df(spark, late_sales, "sales_ledger")
    )
    month_filter = "month_start < '2023-07-01' AND month_start != '2022-05-01'"
    before, after = (
        bag(estimate_accrued_sales(df).filter(month_filter).drop("final_sales"))
        for df in (ledger_df, modified_df)
    )
    assert before and before == after


def test_accrues_sales_for_late_reporting_dealer_but_not_closed_dealer(spark):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(181)]
    sales = [
        make_sale("slow", "P1", day, 100, received_at=f"{day + timedelta(5)} 08:00:00")
        for day in days
    ]
    sales += [
        make_sale("closed", "P1", day, 100, received_at=f"{day} 20:00:00")
        for day in days[:31]
    ]
    june_df = estimate_accrued_sales(
        make_df(spark, sales, "sales_ledger"), caution=1
    ).filter("month_start = '2023-06-01'")
    closed_row, slow_row = sorted(june_df.drop("month_start").collect())
    assert closed_row == ("closed", 0, 0, 0) and slow_row == (
        "slow",
        2500,
        pytest.approx(3000, rel=0.01),
        3000,
    )
