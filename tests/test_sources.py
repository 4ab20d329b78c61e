"""Test input readers, CSV round trips, the table store and scratch space."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from forecourt import Inputs, Store
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.inputs import SchemaMismatchError
from forecourt.sources.store import Table
from forecourt.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.builders import bag, make_df

NUMBERS_TABLE = Table("numbers", "n int")
MONTHLY_TABLE = Table("monthly", "month_start date, n int", by_month=True)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_round_trip_is_lossless(spark, configure, tmp_path, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = [
        None,
        "",
        " ",
        " 007 ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "\\N",
        "é",
        "\0",
    ]
    amounts = [
        "0",
        "-0.00000000000000001",
        "999999999999999999999.99999999999999999",
        None,
    ]
    rows = [
        (text, amounts[n % 4], "2024-02-29", 1e-7 / 3, text)
        for n, text in enumerate(texts)
    ]
    original_df = make_df(
        spark, rows, "a string, amount decimal(38,17), day date, share double, z string"
    )
    write_csv(original_df, str(tmp_path / "with space"))

    assert bag(
        read_csv(spark, str(tmp_path / "with space"), original_df.schema)
    ) == bag(original_df)
    content = "".join(
        path.read_text(encoding="utf-8")
        for path in (tmp_path / "with space").glob("*.csv")
    )
    assert content.startswith("a,amount,day,share,z\n")
    assert ",0.00000000000000000,2024-02-29," in content
    assert "E-" not in content


def test_csv_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    with pytest.raises(Exception, match="broken"):
        write_csv(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("broken"))
            ),
            f"{tmp_path}/x",
        )
    assert not (tmp_path / "x").exists()

    write_csv(spark.range(3), f"{tmp_path}/x")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), f"{tmp_path}/x")
    assert read_csv(spark, f"{tmp_path}/x", "id bigint").count() == 3


def test_inputs_support_parquet_orc_and_csv(spark, messy_dir, tmp_path):
    original_inputs = Inputs(spark, messy_dir)
    write_csv(original_inputs.ledger, f"{tmp_path}/sales_ledger.csv")
    original_inputs.register.write.orc(f"{tmp_path}/dealer_entity.orc")

    converted_inputs = Inputs(spark, tmp_path)
    converted_inputs.check(["sales_ledger", "dealer_entity"])
    assert bag(converted_inputs.ledger) == bag(original_inputs.ledger)
    assert bag(converted_inputs.register) == bag(original_inputs.register)
    with pytest.raises(FileNotFoundError, match="part_catalog"):
        converted_inputs.read("part_catalog")


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    invalid_table = pa.table({"dealer": [7], "month": ["04 2023"], "extra": [1]})
    pq.write_table(invalid_table, tmp_path / "dealer_penetration.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="dealer is bigint, not string; dealer_penetration.penetration is missing",
    ):
        Inputs(spark, tmp_path).check(["dealer_penetration"])


def test_store_update_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.read(NUMBERS_TABLE).isEmpty() and store.position is None
    store.save(NUMBERS_TABLE, make_df(spark, [(1,)], "n int"))

    with pytest.raises(KeyboardInterrupt), store.update(position=5) as update:
        update.replace(NUMBERS_TABLE, make_df(spark, [(2,)], "n int"))
        assert bag(update.read(NUMBERS_TABLE)) == Counter([(2,)])
        raise KeyboardInterrupt
    assert (bag(store.read(NUMBERS_TABLE)), store.position) == (Counter([(1,)]), None)

    with store.update(position=5) as update:
        update.append(NUMBERS_TABLE, make_df(spark, [(3,)], "n int"))
    assert (bag(store.read(NUMBERS_TABLE)), store.position) == (
        Counter([(1,), (3,)]),
        5,
    )
    assert [bag(spark.read.parquet(folder)) for folder in store.unused_folders()] == [
        Counter([(2,)])
    ]

    store.compact(NUMBERS_TABLE)
    assert (bag(store.read(NUMBERS_TABLE)), store.position) == (
        Counter([(1,), (3,)]),
        5,
    )
    assert len(store.read(NUMBERS_TABLE).inputFiles()) == 1


def test_concurrent_update_that_commits_second_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.update(position=1):
        with store.update(position=2):
            pass
    assert store.position == 2


def test_replace_overwrites_only_specified_month_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.save(
        MONTHLY_TABLE,
        make_df(
            spark,
            [("2023-01-01", 1), ("2023-02-01", 2), (None, 3)],
            MONTHLY_TABLE.schema,
        ),
    )
    with store.update() as update:
        update.replace(
            MONTHLY_TABLE,
            make_df(spark, [(None, 4)], MONTHLY_TABLE.schema),
            [None, "2023-02-01"],
        )
    assert bag(store.read(MONTHLY_TABLE), "n") == Counter([(1,), (4,)])
    assert bag(store.snapshot().read(MONTHLY_TABLE, [None])) == Counter([(None, 4)])


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_store_deletes_only_its_own_superseded_writes(spark, tmp_path):
    Store(spark, tmp_path).save(NUMBERS_TABLE, make_df(spark, [(0,)], "n int"))
    store = Store(spark, tmp_path)
    for n in range(1, 6):
        store.save(NUMBERS_TABLE, make_df(spark, [(n,)], "n int"))
    assert bag(spark.read.parquet(f"{tmp_path}/numbers"), "n") == Counter(
        [(0,), (4,), (5,)]
    )
