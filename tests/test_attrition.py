"""Tests for counting and logging the rows dropped by report joins."""

import logging

import pytest
from pyspark.sql.functions import isnull
from forecourt.operators.attrition import drop_unmatched
from forecourt.operators.joins import replicate_rows
from tests.builders import bag
from tests.test_plans import get_executed_plan


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "forecourt.operators.attrition")
    return lambda: [
        record.message for record in caplog.records if record.name.endswith("attrition")
    ]


def test_drop_unmatched_uses_inner_join_when_counting_is_disabled(spark):
    joined_df = spark.range(5).join(
        spark.range(3).selectExpr("id", "id AS partner"), "id", "left"
    )
    assert "Inner" in get_executed_plan(
        drop_unmatched(joined_df, {"numbers without a partner": isnull("partner")})
    )


def test_replicates_rows_across_blocks(spark):
    df = spark.createDataFrame(
        [("a", 25_001), ("b", 1), ("c", None)], "name string, copies long"
    )
    assert bag(replicate_rows(df, "copies"), "name") == {
        ("a",): 25_001,
        ("b",): 1,
        ("c",): 1,
    }
