"""Tests that every input file, not just the first, is validated against the declared schema."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.sql.types import StructType

from forecourt import Inputs, Store
from forecourt.jobs import JOBS
from forecourt.sources.columns import find_defaulted_rows
from forecourt.sources.inputs import SchemaMismatchError
from forecourt.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from forecourt.streaming.runner import CHECKED_FILES
from forecourt.streaming.totals import DEALER_TOTALS, stream_dealer_totals
from tests.builders import (
    add_parquet_file,
    make_arrow_table,
    run_concurrently,
    make_sale,
    write_tables,
)

TEN_DOLLAR_SALE_TABLE = make_arrow_table(
    [make_sale("A", "P1", "2024-01-05", 10)], SCHEMAS["sales_ledger"]
)


def write_ledger(
    input_dir, *arrow_tables: pa.Table, file_format: str = "parquet"
) -> str:
    table_dir = input_dir / f"sales_ledger.{file_format}"
    table_dir.mkdir(parents=True)
    for index, arrow_table in enumerate(arrow_tables):
        (pq if file_format == "parquet" else orc).write_table(
            arrow_table, table_dir / f"{index}.{file_format}"
        )
    return str(input_dir)


def test_detects_missing_column_of_any_type(spark, messy_dir, tmp_path):
    def read_with_missing_column(case: tuple[str, str]) -> None:
        table, column = case
        add_parquet_file(tmp_path / column, table, [])
        incomplete_table = pq.read_table(f"{messy_dir}/{table}.parquet").drop_columns(
            column
        )
        pq.write_table(
            incomplete_table, tmp_path / column / f"{table}.parquet" / "001.parquet"
        )
        Inputs(spark, tmp_path / column).read(table)

    tables = ("sales_ledger", "objective_revisions")
    cases = [
        (table, column)
        for table in tables
        for column in StructType.fromDDL(SCHEMAS[table]).names
    ]
    for (table, column), future in run_concurrently(
        read_with_missing_column, cases
    ).items():
        expected = (
            "None"
            if column in OPTIONAL_COLUMNS.get(table, ())
            else f"{table}.{column} is missing"
        )
        assert str(future.exception()).startswith(expected)


def test_rejects_type_mismatch_in_later_file(spark, tmp_path):
    string_units_table = TEN_DOLLAR_SALE_TABLE.set_column(4, "units", pa.array(["1"]))
    with pytest.raises(SchemaMismatchError, match="1.parquet"):
        Inputs(
            spark, write_ledger(tmp_path, TEN_DOLLAR_SALE_TABLE, string_units_table)
        ).check(["sales_ledger"])


def test_null_and_extreme_values_are_not_reported_as_missing_columns(spark, tmp_path):
    rows = [
        (None,) * 6,
        make_sale("\U0010fffd", "P1", "9999-12-30", "9999999999999999.88", 2**31 - 2),
    ]
    arrow_tables = [make_arrow_table([row], SCHEMAS["sales_ledger"]) for row in rows]
    ledger_df = Inputs(
        spark, write_ledger(tmp_path, TEN_DOLLAR_SALE_TABLE, *arrow_tables)
    ).ledger
    assert {row.value for row in ledger_df.collect()} == {
        10,
        None,
        Decimal("9999999999999999.88"),
    }


def test_validates_data_files_of_catalog_table(spark, tmp_path):
    input_dir = write_ledger(
        tmp_path, TEN_DOLLAR_SALE_TABLE, TEN_DOLLAR_SALE_TABLE.drop_columns("units")
    )
    spark.sql("CREATE DATABASE drifted")
    spark.sql(
        f"CREATE TABLE drifted.sales_ledger USING parquet LOCATION '{input_dir}/sales_ledger.parquet'"
    )
    with pytest.raises(SchemaMismatchError, match="units is missing"):
        Inputs(spark, "catalog:drifted").read("sales_ledger")


def test_validation_scans_no_rows_when_all_columns_are_present(spark, data_dir):
    fields = StructType.fromDDL(SCHEMAS["sales_ledger"]).fields[:5]
    path = f"{data_dir}/sf0.01/sales_ledger.parquet"
    defaulted_df = find_defaulted_rows(
        lambda schema: spark.read.load(path, schema=schema), fields
    )
    assert defaulted_df.collect() == []
    scan = defaulted_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_validates_only_registered_partitions_within_period(spark, tmp_path):
    complete_table = TEN_DOLLAR_SALE_TABLE.drop_columns("dealernumber")
    incomplete_table = complete_table.drop_columns("value")
    spark.sql("CREATE DATABASE in_partitions")
    spark.sql(
        f"CREATE TABLE in_partitions.sales_ledger ({SCHEMAS['sales_ledger']}, month_start date) USING PARQUET "
        f"PARTITIONED BY (month_start, dealernumber) LOCATION '{write_ledger(tmp_path / 'unlisted', incomplete_table)}'"
    )
    for month, arrow_table in (
        ("2024-01-01", complete_table),
        ("2024-02-01", incomplete_table),
    ):
        spark.sql(
            f"ALTER TABLE in_partitions.sales_ledger ADD PARTITION (month_start = '{month}', dealernumber = 'A') "
            f"LOCATION '{write_ledger(tmp_path / month, complete_table, arrow_table)}/sales_ledger.parquet'"
        )
    january, all_months = (
        Inputs(spark, "catalog:in_partitions", period) for period in ("2024-01", "")
    )
    assert [(row.dealernumber, row.value) for row in january.ledger.collect()] == [
        ("A", 10)
    ] * 2
    with pytest.raises(
        SchemaMismatchError,
        match="^sales_ledger.value is missing in .*2024-02-01.*/1.parquet$",
    ):
        january.during(all_months.period).read("sales_ledger")


def test_all_streams_reject_file_with_missing_column(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", sales_ledger=[make_sale("A", "P1", "2024-01-05", 10)]
    )
    extract_table = make_arrow_table(
        [(1, "a.csv", "2025-01-03 00:00:00", "")], SCHEMAS["sales_extract"]
    )
    pq.write_table(
        TEN_DOLLAR_SALE_TABLE.rename_columns({"value": "amount"}),
        f"{input_dir}/sales_ledger.parquet/late.parquet",
    )
    pq.write_table(
        extract_table.drop_columns("raw_line"),
        f"{input_dir}/sales_extract.parquet/late.parquet",
    )

    streaming_jobs = [name for name in JOBS if name.startswith("stream_")]
    for name, future in run_concurrently(
        lambda name: JOBS[name](spark, input_dir, tmp_path / name), streaming_jobs
    ).items():
        with pytest.raises(
            SchemaMismatchError, match="(value|raw_line) is missing in .*late.parquet"
        ):
            future.result()
        assert Store(spark, tmp_path / name).position is None


@pytest.mark.parametrize(("mended", "total"), [(True, 30), (False, 20)])
def test_stream_resumes_after_invalid_file_is_fixed_or_deleted(
    spark, tmp_path, mended, total
):
    input_dir = write_ledger(tmp_path / "in", TEN_DOLLAR_SALE_TABLE)
    store = Store(spark, tmp_path / "out")
    stream_dealer_totals(spark, input_dir, store.folder)
    processed_file, valid_file, invalid_file = (
        tmp_path / "in" / "sales_ledger.parquet" / f"{index}.parquet"
        for index in range(3)
    )
    processed_file.write_text("made unreadable for the test")
    pq.write_table(TEN_DOLLAR_SALE_TABLE.drop_columns("received_at"), valid_file)
    pq.write_table(TEN_DOLLAR_SALE_TABLE.drop_columns("value"), invalid_file)
    with pytest.raises(SchemaMismatchError, match="value is missing in .*2.parquet"):
        stream_dealer_totals(spark, input_dir, store.folder)
    assert store.read(DEALER_TOTALS).first().total_sales == 10

    if mended:
        pq.write_table(TEN_DOLLAR_SALE_TABLE, invalid_file)
    else:
        invalid_file.unlink()
    totals = stream_dealer_totals(spark, input_dir, store.folder).first()
    assert (totals.total_sales, totals.lines, store.read(CHECKED_FILES).count()) == (
        total,
        total / 10,
        total / 10,
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_check_new_files_handles_glob_characters_and_partition_columns(
    spark, tmp_path, file_format
):
    partition_dir = tmp_path / f"sales_ledger.{file_format}" / "dealernumber=A"
    partition_dir.mkdir(parents=True)
    write_table = (pq if file_format == "parquet" else orc).write_table
    inputs = Inputs(spark, tmp_path)
    write_table(
        TEN_DOLLAR_SALE_TABLE.drop_columns("dealernumber"),
        partition_dir / "copy [1] of {a}",
    )
    checked_files = inputs.check_new_files("sales_ledger", [])
    assert (
        len(checked_files) == 1
        and inputs.check_new_files("sales_ledger", checked_files) == []
    )

    write_table(
        TEN_DOLLAR_SALE_TABLE.drop_columns(["dealernumber", "units"]),
        partition_dir / "copy [2]",
    )
    with pytest.raises(
        SchemaMismatchError, match=r"^sales_ledger.units is missing in [^;]*copy \[2\]$"
    ):
        inputs.check_new_files("sales_ledger", checked_files)
