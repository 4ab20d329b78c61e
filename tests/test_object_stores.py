"""Tests for publishing to object stores, where a rename copies data. The local file system simulates one."""

import pytest

from forecourt import Store
from forecourt.plans.payouts.statements import payout_statements
from forecourt.sources import files
from forecourt.sources.csv_files import (
    NotPublishedError,
    is_published,
    get_verified_data_path,
    read_csv,
    write_csv,
)
from forecourt.sources.store import Table
from tests.comparison import assert_matches_definition


@pytest.fixture
def object_store(configure, monkeypatch):
    configure({files.OBJECT_STORE_SCHEMES_KEY: "file"})
    monkeypatch.delattr(files, "rename")


def test_failure_between_data_and_manifest_writes_publishes_nothing(
    spark, tmp_path, object_store, monkeypatch
):
    report_dir = f"{tmp_path}/report"
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "write_text")
        write_csv(spark.range(9), report_dir)
    assert list(tmp_path.rglob("*.csv")) and not is_published(spark, report_dir)
    with pytest.raises(NotPublishedError):
        read_csv(spark, report_dir, "id bigint")
    assert spark.read.csv(report_dir, "id bigint").isEmpty()

    write_csv(spark.range(3), report_dir)
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), report_dir)
    assert read_csv(spark, report_dir, "id bigint").count() == 3
    assert (
        spark.read.csv(get_verified_data_path(spark, report_dir), header=True).count()
        == 3
    )


def test_writes_reports_and_tables_without_rename(
    spark, messy_dir, tmp_path, object_store
):
    assert_matches_definition(
        payout_statements(spark, messy_dir, tmp_path), "payout_statements", messy_dir
    )
    assert (
        Store(spark, tmp_path)
        .save(Table("numbers", "id bigint"), spark.range(3))
        .count()
        == 3
    )


@pytest.mark.parametrize("schemes", ["file", "s3a"])
def test_read_csv_rejects_truncated_report(spark, tmp_path, configure, schemes):
    configure({files.OBJECT_STORE_SCHEMES_KEY: schemes})
    write_csv(spark.range(9), f"{tmp_path}/report")
    next(tmp_path.rglob("*.csv")).write_text("")
    with pytest.raises(NotPublishedError, match="less than was published"):
        read_csv(spark, f"{tmp_path}/report", "id bigint")
