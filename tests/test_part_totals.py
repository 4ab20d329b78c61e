"""Test the shuffle cost of maintaining per-product totals."""

from forecourt.plans.upkeep.part_totals import refresh_part_totals
from tests.builders import make_sale, write_tables
from tests.comparison import assert_matches_definition
from tests.traffic import shuffled


def test_initial_totals_are_shuffled_only_once(spark, tmp_path):
    # Synthetic sales data.
    sales = [
        make_sale(f"D{i % 50}", f"P{i}", f"2024-0{1 + i % 3}-05", 1)
        for i in range(3_000)
    ]
    input_dir = write_tables(tmp_path, sales_ledger=sales)
    with shuffled(spark) as shuffle_metrics:
        totals_df = refresh_part_totals(
            spark, input_dir, first_batch_before="2100-01-01"
        )
    assert shuffle_metrics.rows < 1.5 * len(sales)
    assert assert_matches_definition(
        totals_df, "refresh_part_totals", input_dir
    ) == len(sales)
