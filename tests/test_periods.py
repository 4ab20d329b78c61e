"""Test period reports, which return the same rows as the full reports but read only the required months."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from forecourt import Inputs
from forecourt.functions.periods import Period
from tests.builders import bag

PERIOD_TOTALS_SQL = """REPLACE (
    sum(total_incentive_for_dealers) OVER (PARTITION BY dealer_region) AS total_incentive_region_wise,
    sum(total_incentive_for_dealers) OVER () AS total_incentive_for_nation)"""


def test_period_parses_single_month_or_range():
    assert Period.parse("2023-12..2024-01").with_year_before().months() == [
        date(2022, 12, 1),
        date(2023, 1, 1),
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    output_dirs = [
        Period.parse(text).folder_in("out")
        for text in ("", "2024-02", "2024-02..2024-02", "2024-02..2024-03")
    ]
    assert output_dirs == [
        "out",
        "out/period=2024-02",
        "out/period=2024-02",
        "out/period=2024-02..2024-03",
    ]
    for text in ("2024", "2024-13", "2024-03..2024-02", "2024-02..", "2024-02-01"):
        with pytest.raises(ValueError, match="period"):
            Period.parse(text)


def test_period_filter_is_pushed_down_to_unpartitioned_ledger_scan(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = (
        Inputs(spark, small_dir, "2017-04")
        .ledger._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "GreaterThanOrEqual(calendardate,2017-04-01), LessThan(calendardate,2017-05-01)"
        in plan
    )
