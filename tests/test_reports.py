"""Test the reports against hand-calculated results."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract
from forecourt.jobs import JOBS
from tests.builders import bag, run_concurrently, make_sale, write_tables
from tests.small_network import SMALL_NETWORK

DEALER_A_PAYOUT = Decimal("212.5") + 150 + 300 + 60


def write_network_with_extra_rows(input_dir, **extra_rows) -> str:
    return write_tables(
        input_dir,
        **{
            name: rows + extra_rows.get(name, [])
            for name, rows in SMALL_NETWORK.items()
        },
    )


@pytest.mark.parametrize(
    "count_parts_once, missing_as_zero, payouts",
    [(True, False, [632.5, None, None]), (False, True, [722.5, 347.5, 430])],
)
def test_each_correction_applies_independently(
    spark, small_dir, count_parts_once, missing_as_zero, payouts
):
    result = JOBS["corrected_payout"](
        spark,
        small_dir,
        count_parts_once=count_parts_once,
        missing_as_zero=missing_as_zero,
    )
    assert bag(result, "dealer_number", "total_incentive") == Counter(
        zip("ABD", payouts)
    )


def test_statements_are_partitioned_by_region(spark, messy_dir, tmp_path):
    statements_df = JOBS["payout_statements"](spark, messy_dir, tmp_path)
    partition_col = regexp_extract(input_file_name(), "region=([^/]+)", 1)
    regions, partitions = zip(
        *bag(statements_df.select("dealer_region", partition_col))
    )
    assert len(regions) == len(set(regions)) == len(set(partitions))
    assert {None, "", "Île/Est=1%"} <= set(regions) and {
        "North",
        "Far_South",
        "no-region",
    } <= set(partitions)


def test_malformed_objective_fails_reports_even_when_amounts_are_null(spark, tmp_path):
    sales = [make_sale("A", part, "2017-05-02", None, None) for part in ("P1", "W1")]
    input_dir = write_network_with_extra_rows(
        tmp_path,
        sales_ledger=sales,
        dealer_objectives=[("A", "201705", "TBD", "TBD", "2", "3")],
        dealer_penetration=[("A", "05 2017", "0.5")],
    )
    report_names = [
        "parts_tier",
        "parts_incentive",
        "tire_incentive",
        "total_incentive",
        "incentive_totals",
    ]
    for future in run_concurrently(
        lambda name: JOBS[f"{name}_report"](spark, input_dir), report_names
    ).values():
        assert "'TBD' for dealer 'A'" in str(future.exception())
