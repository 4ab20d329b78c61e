"""Test streaming jobs with out-of-order delivery, multiple micro-batches, a crash and a batch replay."""

import time
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from forecourt import Programme, Store
from forecourt.jobs import JOBS
from forecourt.sources import files
from forecourt.streaming.incentives import (
    stream_payout_accrual,
    stream_tire_leaderboard,
)
from forecourt.streaming.intake import (
    CLOSED_MONTHS,
    LATE_LINES,
    RECEIPTS,
    UNDATED_LINES,
)
from forecourt.streaming.runner import TriggerConfig
from forecourt.streaming.spells import UPLOAD_SESSIONS, stream_upload_sessions
from forecourt.streaming.totals import stream_dealer_totals
from tests.builders import (
    add_parquet_file,
    bag,
    run_concurrently,
    make_sale,
    write_tables,
)
from tests.comparison import assert_matches_definition
from tests.messy_tables import generate_messy_tables
from tests.small_network import SMALL_NETWORK

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ("sales_ledger", "sales_extract")
TABLES = generate_messy_tables(seed=11)


@pytest.fixture(scope="module")
def after_rough_delivery(spark, tmp_path_factory):
    """Run each streaming job for three micro-batches, failing the second twice, and return a future for each store."""
    original_write_text = files.write_text
    attempts = Counter()
    root_dir = tmp_path_factory.mktemp("streams")

    def commit_with_failures(session, path, text):
        """Fail once just before the second commit, then once just after it but before Spark checkpoints the batch."""
        attempts[path] += 1
        attempt = attempts[path] if path.endswith("2.json") else None
        if attempt != 1:
            original_write_text(session, path, text)
        if attempt:
            raise OSError("stopped")

    def run_streaming_job(job_name: str) -> Store:
        static_tables = {
            table: rows
            for table, rows in TABLES.items()
            if table not in STREAMED_TABLES
        }
        input_dir = write_tables(root_dir / job_name, **static_tables)
        store = Store(spark, root_dir / job_name / "out")
        for table in STREAMED_TABLES:
            add_parquet_file(input_dir, table, TABLES[table][::3])
        assert_matches_definition(
            JOBS[job_name](spark, input_dir, store.folder), job_name, input_dir
        )

        for table in STREAMED_TABLES:
            add_parquet_file(input_dir, table, TABLES[table][1::3])
            add_parquet_file(input_dir, table, TABLES[table][2::3])
        single_file_trigger = TriggerConfig(files_per_batch=1)
        for _ in range(2):
            with pytest.raises(Exception, match="stopped"):
                JOBS[job_name](spark, input_dir, store.folder, pace=single_file_trigger)
        assert_matches_definition(
            JOBS[job_name](spark, input_dir, store.folder, pace=single_file_trigger),
            job_name,
            input_dir,
        )
        return store

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", commit_with_failures)
        return run_concurrently(run_streaming_job, STREAMING_JOBS)


def test_late_and_undated_rows_are_stored_individually(after_rough_delivery):
    store = after_rough_delivery["stream_month_close"].result()
    late_totals = store.read(LATE_LINES).selectExpr("count(*)", "sum(value)").first()
    assert (
        late_totals
        == store.read(CLOSED_MONTHS)
        .selectExpr("sum(late_lines)", "sum(late_sales)")
        .first()
    )
    assert (
        store.read(UNDATED_LINES).count()
        == sum(row[2] is None for row in TABLES["sales_ledger"])
        > 0
    )


def test_stream_fails_when_existing_store_has_no_checkpoint(spark, small_dir, tmp_path):
    with Store(spark, tmp_path).update(position=0):
        pass
    with pytest.raises(FileNotFoundError, match="_stream is gone"):
        stream_dealer_totals(spark, small_dir, tmp_path)


def test_sales_return_drops_dealer_from_leaderboard(spark, tmp_path):
    input_dir = write_tables(tmp_path, **SMALL_NETWORK)
    programme = Programme(top_tire_places=2)

    def refresh_leaderboard():
        return bag(
            stream_tire_leaderboard(
                spark, input_dir, f"{input_dir}/out", programme=programme
            ),
            "tires_rank",
            "dealer",
        )

    assert refresh_leaderboard() == Counter([(1, "C"), (2, "A")])
    add_parquet_file(
        input_dir, "sales_ledger", [make_sale("C", "W1", "2017-04-30", -90, -25)]
    )
    assert refresh_leaderboard() == Counter([(1, "A"), (2, "D")])


def test_outranked_dealer_loses_bonus_without_rereading_processed_files(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, **SMALL_NETWORK)
    programme = Programme(top_dealer_places=1)

    def refresh_dealer_a_accrual():
        accruals_df = stream_payout_accrual(
            spark, input_dir, f"{input_dir}/out", programme=programme
        )
        return accruals_df.filter("dealer_number = 'A'").first().accrued

    initial_accrual = refresh_dealer_a_accrual()
    Path(input_dir, "sales_ledger.parquet", "000.parquet").write_text(
        "made unreadable for the test"
    )
    add_parquet_file(
        input_dir, "sales_ledger", [make_sale("B", "P1", "2017-04-02", 9000)]
    )
    assert refresh_dealer_a_accrual() == initial_accrual - 300


def test_late_upload_merges_sessions_when_gap_equals_timeout(spark, tmp_path):
    def make_upload(**offset):
        return make_sale(
            "A",
            None,
            None,
            None,
            received_at=datetime(2024, 1, 1) + timedelta(**offset),
        )

    def refresh_sessions():
        return bag(
            stream_upload_sessions(spark, input_dir, f"{input_dir}/out"),
            "uploads",
            "lines",
        )

    input_dir = write_tables(
        tmp_path,
        sales_ledger=[
            make_upload(),
            make_upload(hours=720),
            make_upload(hours=1080, microseconds=1),
        ],
    )
    assert refresh_sessions() == {(1, 1): 3}
    add_parquet_file(
        input_dir, "sales_ledger", [make_upload(hours=360), make_upload(hours=720)]
    )
    assert refresh_sessions() == Counter([(3, 4), (1, 1)])


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_upload_sessions", UPLOAD_SESSIONS),
        ("stream_load_sales_extract", RECEIPTS),
    ],
)
def test_batch_does_not_rewrite_earlier_month_partitions(spark, tmp_path, name, table):
    store = Store(spark, tmp_path / "out")
    files_after_batch = []
    for month, dealer in ((1, "A"), (6, "B")):
        add_parquet_file(
            tmp_path,
            "sales_ledger",
            [make_sale(dealer, None, None, None, received_at=datetime(2024, month, 5))],
        )
        add_parquet_file(
            tmp_path, "sales_extract", [(month, dealer, datetime(2024, month, 5), "")]
        )
        row_count = JOBS[name](spark, str(tmp_path), store.folder).count()
        files_after_batch.append(set(store.read(table).inputFiles()))
    assert row_count == 2 and set() < files_after_batch[0] < files_after_batch[1]
