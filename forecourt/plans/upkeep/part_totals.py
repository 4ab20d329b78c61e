"""Incrementally maintained totals per dealer, product and month."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
    year,
)

from forecourt.functions.periods import received_at
from forecourt.operators.incremental import merge_totals, sum_by_month
from forecourt.plans.base.sales import prepare_sale_lines
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table
from forecourt.sources.workspace import materialize, scratch_scope

PART_TOTALS = Table(
    "part_totals",
    "dealer string, part_number string, month_start date, lines bigint, total_sales decimal(28,2), "
    "total_units bigint",
    by_month=True,
    comes_arranged=True,
)

_GROUP_KEYS = ["dealer", "part_number", "month_start"]

# A batch ID and a sales month for which that batch has lines.
BatchMonth = tuple[int, str | None]


def _compute_fingerprints(lines: DataFrame) -> dict[BatchMonth, list[int]]:
    """Return a row count and order-independent hash per batch-month. The number of months bounds the result size."""
    hash_columns = [*_GROUP_KEYS, "value", "units"]
    row_hash = shiftright(xxhash64(*hash_columns, *map(isnull, hash_columns)), 32)
    fingerprints = lines.groupBy("batch", col("month_start").cast("string")).agg(
        count("*"), F.sum(row_hash)
    )
    return {
        (batch_id, month): fingerprint
        for batch_id, month, *fingerprint in fingerprints.collect()
    }


def _in_batch_months(batch_months: Iterable[BatchMonth]) -> Column:
    keys = [
        f"{batch_id}/{month}" if month else str(batch_id)
        for batch_id, month in batch_months
    ]
    return concat_ws("/", "batch", "month_start").isin(keys)


def catch_up(store: Store, ledger: DataFrame, first_batch_before: str) -> None:
    """Update the stored totals from the ledger, oldest batch first, rewriting only the month partitions that change.

    Lines received before the date ``first_batch_before`` form the initial batch; later lines are batched by calendar
    month of receipt. Every commit checkpoints a fingerprint per batch and sales month. A new batch-month is merged
    into its month's totals. If a processed one has gained, lost or changed a line, its month is recomputed. Lines may
    therefore arrive out of order, an interrupted run loses no data, and reruns are idempotent.
    """
    received = col("received_at")
    is_incremental = received_at() >= lit(first_batch_before).cast("timestamp_ntz")
    batch_expr = when(
        is_incremental, year(received) * 100 + F.month(received)
    ).otherwise(0)
    lines = prepare_sale_lines(ledger).withColumn("batch", batch_expr)

    current = _compute_fingerprints(lines)
    processed = {tuple(key): fingerprint for key, fingerprint in store.position or []}
    stale_months = {
        month
        for (batch_id, month), fingerprint in processed.items()
        if current.get((batch_id, month)) != fingerprint
    }
    processed = {
        key: current[key]
        for key in current
        if key in processed or key[1] in stale_months
    }
    stale_keys = [key for key in processed if key[1] in stale_months]
    new_keys = current.keys() - processed.keys()
    if not stale_months and not new_keys:
        return

    # Most groups have a single line, so treat each line as a partial total and aggregate when its month is written.
    measures = (
        "bigint(1) AS lines",
        "value AS total_sales",
        "bigint(units) AS total_units",
    )
    partials = lines.selectExpr("batch", *_GROUP_KEYS, *measures)
    initial_keys, later_keys = (
        [key for key in new_keys if (key[0] > 0) == is_later]
        for is_later in (False, True)
    )
    with scratch_scope():
        if stale_months:
            with store.update(position=list(processed.items())) as update:
                recompute_df = partials.filter(_in_batch_months(stale_keys)).drop(
                    "batch"
                )
                update.replace(
                    PART_TOTALS,
                    sum_by_month(recompute_df, _GROUP_KEYS),
                    list(stale_months),
                )
        # The initial batch is most of the ledger, so read it from the source. Materialize all the others in one pass.
        staged_df = (
            materialize(
                partials.filter(_in_batch_months(later_keys)), partition_by=["batch"]
            )
            if later_keys
            else None
        )
        for batch_id in sorted({batch_id for batch_id, _ in new_keys}):
            months = [
                month for key_batch_id, month in new_keys if key_batch_id == batch_id
            ]
            processed |= {
                (batch_id, month): current[batch_id, month] for month in months
            }
            batch_df = (
                staged_df.filter(col("batch") == batch_id)
                if batch_id
                else partials.filter(_in_batch_months(initial_keys))
            )
            with store.update(position=list(processed.items())) as update:
                merge_totals(
                    update, PART_TOTALS, batch_df.drop("batch"), _GROUP_KEYS, months
                )


def refresh_part_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_batch_before: str = "2024-11-01",
) -> DataFrame:
    """Update the stored totals per dealer, product and month with new and late-arriving lines, and return them."""
    store = Store(spark, output_dir)
    catch_up(store, Inputs(spark, input_dir).ledger, first_batch_before)
    return store.read(PART_TOTALS)
