"""Tests that loads and merges store the expected rows, are idempotent and do not depend on batching."""

from collections import Counter
from datetime import date, datetime

import pytest

from forecourt import Inputs, Store
from forecourt.operators.changes import ChangeFeed
from forecourt.plans.loading import monthly_feeds
from forecourt.plans.loading.history import build_region_history
from forecourt.plans.loading.merges import (
    MERGED_OBJECTIVES,
    MERGED_REGISTER,
    merge_entity_changes,
)
from tests.builders import add_parquet_file, bag, make_df, write_tables
from tests.comparison import assert_matches_definition

RECEIVED_AT = datetime(2025, 1, 5, 10)


def test_loads_valid_objectives_and_quarantines_invalid_rows(spark, tmp_path):
    cases = [
        (("A", "202301", " 10.5 ", "1", "2", "2"), "ok"),
        ((" A", "202302", "1", "1", "2", "3"), "unknown_dealer"),
        (("A", "2023-03", "1", "1", "2", "3"), "bad_month"),
        (("A", "202304", "TBD", "1", "2", "3"), "bad_number"),
        (("A", "202304", "1", "1", "2", "3"), "conflict"),
        (("A", "202305", "1", None, "2", "3"), "incomplete"),
        (("A", "202306", "1", "1", "4", "3"), "falling_tiers"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        dealer_objectives=[row for row, _ in cases] * 2,
        dealer_entity=[("A", None, None, None)],
    )
    store = Store(spark, tmp_path / "out")
    monthly_feeds.load_objectives(spark, input_dir, store.folder)
    assert bag(store.read(monthly_feeds.TYPED_OBJECTIVES)) == Counter(
        [("A", date(2023, 1, 1), 10.5, 1, 2, 2)]
    )
    assert bag(store.read(monthly_feeds.OBJECTIVES_QUARANTINE)) == Counter(
        (*row, 2, status) for row, status in cases[1:]
    )


def test_loads_valid_penetration_scores_and_quarantines_invalid_rows(spark, tmp_path):
    cases = [
        ((" A ", "1 2023", "0.50"), "ok"),
        (("A", "01/2023", ".5"), "ok"),
        (("A\t", "02 2023", "0.5"), "unknown_dealer"),
        (("A", "13 2023", "0.5"), "bad_month"),
        (("A", "01 2023", None), "missing"),
        (("A", "01 2023", "61%"), "bad_number"),
        ((" A", "03 2023", "0.5"), "conflict"),
        (("A", "3 2023", "0.6"), "conflict"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        dealer_penetration=[row for row, _ in cases],
        dealer_entity=[("A", None, None, "2020-01-01")],
    )
    store = Store(spark, tmp_path / "out")
    monthly_feeds.load_penetration(spark, input_dir, store.folder)
    assert bag(store.read(monthly_feeds.TYPED_PENETRATION)) == Counter(
        [("A", date(2023, 1, 1), 0.5)]
    )
    assert bag(store.read(monthly_feeds.PENETRATION_QUARANTINE)) == Counter(
        (*row, status) for row, status in cases[2:]
    )


def test_revision_merge_handles_out_of_order_and_replayed_batches(
    spark, messy_dir, tmp_path
):
    inputs = Inputs(spark, messy_dir)
    store = Store(spark, tmp_path)
    revisions_df = inputs.read("objective_revisions")
    newer_df = revisions_df.filter("month(revised_at) > 1")
    older_df = revisions_df.filter("month(revised_at) = 1")
    for batch_df in (newer_df, older_df, older_df):
        merged_df = MERGED_OBJECTIVES.apply_batch(store, inputs.objectives, batch_df)

    assert_matches_definition(merged_df, "merge_objective_revisions", messy_dir)
    invalid_rows = {
        row
        for row in bag(revisions_df)
        if row[2] not in ("upsert", "delete") or None in row[3:5]
    }
    assert bag(store.read(MERGED_OBJECTIVES.rejected)) == Counter(invalid_rows)


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path / "in", dealer_entity=[("A", "Alder", "North", None)]
    )
    store = Store(spark, tmp_path / "out")
    before = bag(merge_entity_changes(spark, input_dir, store.folder))
    add_parquet_file(
        input_dir,
        "entity_changes",
        [(1, "2023-01-01", "delete", "A", None, None, None)],
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ChangeFeed, "apply", raise_interrupt)
        merge_entity_changes(spark, input_dir, store.folder)
    assert bag(store.read(MERGED_REGISTER.merged)) == before != Counter()
    assert merge_entity_changes(spark, input_dir, store.folder).isEmpty()


def test_region_history_merges_unchanged_versions_and_closes_interval_on_delete(spark):
    changes = [
        (1, "2023-02-01", "upsert", "A", None, "South", None),
        (2, "2023-03-01", "upsert", "A", None, "East", None),
        (3, "2023-03-01", "upsert", "A", None, None, None),
        (4, "2023-04-01", "delete", "A", None, None, None),
        (5, "2023-05-01", "upsert", "A", None, None, None),
    ]
    register_df = make_df(
        spark, [("A", None, "North", None), ("A", None, "South", None)], "dealer_entity"
    )
    assert bag(
        build_region_history(register_df, make_df(spark, changes, "entity_changes"))
    ) == Counter(
        [
            ("A", "South", None, date(2023, 3, 1)),
            ("A", None, date(2023, 3, 1), date(2023, 4, 1)),
            ("A", None, date(2023, 5, 1), None),
        ]
    )
