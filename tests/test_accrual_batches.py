"""Tests for how much data each micro-batch of the payout stream processes."""

from collections import Counter
from datetime import date

from forecourt.streaming import incentives
from tests.builders import add_parquet_file, bag, make_sale, write_tables
from tests.comparison import assert_matches_definition
from tests.small_network import SMALL_NETWORK


def test_batch_joins_only_objectives_and_eligible_dealers_for_its_months(
    spark, tmp_path, monkeypatch
):
    months = range(1, 13)
    penetration_by_dealer = {"A": "0.9", "B": "0.1"}
    input_dir = write_tables(
        tmp_path,
        sales_ledger=[
            make_sale("A", "W1", "2023-03-05", 100),
            make_sale("A", "W1", None, 1),
        ],
        part_catalog=SMALL_NETWORK["part_catalog"],
        dealer_entity=[
            (dealer, "Name", "North", None) for dealer in penetration_by_dealer
        ],
        dealer_objectives=[
            (dealer, f"2023{month:02}", 100, 10, 20, 30)
            for dealer in penetration_by_dealer
            for month in months
        ],
        dealer_penetration=[
            (dealer, f"{month} 2023", score)
            for dealer, score in penetration_by_dealer.items()
            for month in months
        ],
    )
    original_payout_rows = incentives.payout_rows
    calls = []

    def spy_payout_rows(split, eligibility, objectives, programme):
        calls.append(
            (bag(eligibility, "dealer", "month_start"), bag(objectives, "month"))
        )
        return original_payout_rows(split, eligibility, objectives, programme)

    monkeypatch.setattr(incentives, "payout_rows", spy_payout_rows)
    incentives.stream_payout_accrual(spark, input_dir, tmp_path / "out")
    add_parquet_file(
        input_dir, "sales_ledger", [make_sale("A", "W1", "2023-07-05", 50)]
    )
    accrued_df = incentives.stream_payout_accrual(spark, input_dir, tmp_path / "out")
    assert calls == [
        (Counter([("A", date(2023, month, 1))]), Counter({(f"2023{month:02}",): 2}))
        for month in (3, 7)
    ]
    assert assert_matches_definition(accrued_df, "stream_payout_accrual", input_dir)
