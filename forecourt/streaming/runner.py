"""Run a streaming query into a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from forecourt.sources import files
from forecourt.sources.inputs import Inputs, SchemaMismatchError
from forecourt.sources.store import Store, Table, Transaction
from forecourt.sources.workspace import materialize, scratch_scope

# Input files that passed column validation. Safe to collect: Spark's file source keeps as many paths in memory.
CHECKED_FILES = Table("checked_files", "file string")


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query."""

    # Maximum number of input files per batch. By default a batch includes all available files.
    files_per_batch: int | None = None
    # How often to poll for new files, like "5 minutes". By default the job stops once it has caught up.
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    inputs: Inputs,
    table: str,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> None:
    """Stream an input table through ``transform`` and apply each batch to the store with ``process_batch``.

    Table changes and the batch ID are committed atomically. Spark replays a batch if it was stopped before
    checkpointing it as complete; a batch that the store has already committed is detected by its ID and skipped.

    Each file's columns are validated once, before its rows are applied. If a new file is missing a column, no batch is
    committed and the stream fails with :class:`SchemaMismatchError`. Fix or remove that file, then restart the stream.
    """
    stream = transform(inputs.stream(table, trigger_config.files_per_batch))
    checkpoint = f"{store.folder}/_stream"
    if store.position is not None and not files.exists(store.spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so nothing tells which files the tables hold already"
        )
    checked_files = {row.file for row in store.read(CHECKED_FILES).collect()}
    schema_errors = []

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            new_files = inputs.check_new_files(table, checked_files)
        except SchemaMismatchError as error:
            schema_errors.append(error)
            raise
        with scratch_scope():
            if output_mode != "append":
                # Evaluating an aggregation's batch advances its state, so do it exactly once, even on a replay.
                batch_df = materialize(batch_df, store.spark)
            last_batch_id = store.position
            if last_batch_id is None or batch_id > last_batch_id:
                with store.update(position=batch_id) as txn:
                    process_batch(txn, batch_df)
                    if new_files:
                        new_files_df = store.spark.createDataFrame(
                            list(zip(new_files)), CHECKED_FILES.schema
                        )
                        txn.append(CHECKED_FILES, new_files_df.coalesce(1))
                checked_files.update(new_files)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if schema_errors:
            raise schema_errors[0] from None
        raise
    finally:
        query.stop()
