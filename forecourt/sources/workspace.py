"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.sources.files import TemporaryFolder

_logger = logging.getLogger(__name__)
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only a local session falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path inside the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    folder = f"{get_shared_folder(spark)}/forecourt-output/{uuid.uuid4().hex}"
    _logger.info("No output folder was given; writing to %s", folder)
    return folder


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back (through ``spark``, if given).

    Use this when several branches of a plan reuse the same rows, or to truncate lineage in a loop. It also
    gives Spark accurate size statistics for choosing broadcast joins. ``options`` are passed to the
    Parquet writer.
    """
    spark = spark or rows.sparkSession
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/forecourt-scratch")
    if scope := _scratch_scope.get():
        scope.callback(folder.close)
    rows.write.mode("append").options(**options).parquet(
        folder.path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """:func:`materialize` the rows and count those matching ``condition``, for a loop's convergence check."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.filter(condition).count()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, rather than when the session ends."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
