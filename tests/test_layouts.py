"""Tests for bucketed copies of the inputs and monthly column statistics."""

import re

import pytest

from forecourt import Inputs
from forecourt.plans.upkeep.bucketing import bucket_sales_by_part
from forecourt.plans.upkeep.month_statistics import refresh_month_statistics
from tests.builders import add_parquet_file, bag, make_sale, write_tables
from tests.comparison import assert_matches_definition, run_sql, to_tuples
from tests.small_network import SMALL_NETWORK


def test_bucketing_spreads_skewed_key_and_skips_unchanged_inputs(spark, tmp_path):
    def build_bucketed_ledger():
        split_df = bucket_sales_by_part(
            spark, input_dir, tmp_path / "out", database="best_seller", buckets=8
        )
        assert_matches_definition(split_df, "dealer_month_split", input_dir)
        return Inputs(spark, "catalog:best_seller").bucketed()[0]

    input_dir = write_tables(tmp_path, **SMALL_NETWORK)
    assert build_bucketed_ledger().inputFiles() == build_bucketed_ledger().inputFiles()
    add_parquet_file(
        input_dir, "sales_ledger", [make_sale("P2", "P2", "2017-04-30", 1)] * 8_000
    )
    bucket_sizes = bag(
        build_bucketed_ledger().selectExpr(
            r"regexp_extract(input_file_name(), '_(\\d+)\\.c', 1)"
        )
    )
    assert bucket_sizes.total() == 8_012 and max(bucket_sizes.values()) < 8_012 / 3


def test_computes_monthly_and_overall_statistics(spark, messy_dir):
    statistics = refresh_month_statistics(
        spark, messy_dir, database="monthly"
    ).collect()
    for column in {row.column_name for row in statistics}:
        counts_sql = f"""
            SELECT month, grouping(month) = 1, count(*), count(*) - count({column}), count(DISTINCT {column})
            FROM (SELECT *, CAST(date_trunc('month', calendardate) AS DATE) AS month FROM sales_ledger)
            GROUP BY ROLLUP (month)"""
        expected = {
            row[:2]: (*row[2:4], pytest.approx(row[4], rel=0.05))
            for row in to_tuples(run_sql(messy_dir, counts_sql))
        }
        assert {
            row[1:3]: row[3:] for row in statistics if row.column_name == column
        } == expected
    assert len(statistics) == 6 * len(expected)
    assert bag(spark.table("monthly.ledger_by_month").drop("month_start")) == bag(
        Inputs(spark, messy_dir).ledger
    )
