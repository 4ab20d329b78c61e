"""Helpers for reading documents, computing their identity keys, and joining annotations back to them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct

from forecourt.sources import files
from forecourt.sources.workspace import materialize

# A word is a run of characters other than ASCII whitespace, which matches ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Key columns that identify a document in intermediate tables, to avoid shuffling its text.
IDENTITY_COLUMNS = ("doc_key", "text_key")

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def corpus_signature(spark: SparkSession, folder: str) -> str:
    """Return a short signature for detecting changes to the documents and labels tables."""
    paths = [f"{folder}/{name}.parquet" for name in ("documents", "labels")]
    return "; ".join(
        files.signature(spark, [path]) for path in paths if files.exists(spark, path)
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("content")


def identity_columns() -> list[Column]:
    """Return the expressions for :data:`IDENTITY_COLUMNS`: a non-null document id and a hash of the text."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.hash("text").alias("text_key")]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for every write inside the block.

    Spark would otherwise keep the files until its next garbage collection, and they can be as large as the corpus.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, **options)


def unused_column_name(rows: DataFrame, *reserved: str) -> str:
    """Return a column name that does not collide with the columns of ``rows`` or with ``reserved``."""
    name = "_spare"
    used_names = {column.lower() for column in (*rows.columns, *reserved)}
    while name in used_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unused_column_name(rows)
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_annotations(
    documents: DataFrame, annotations: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join annotations to documents on :data:`IDENTITY_COLUMNS`, adding them as the struct column ``output_col``.

    Uses a shuffle hash join with the annotations as the build side, so the texts are never sorted.
    """
    build_df = annotations.select(struct("*").alias(output_col)).hint("shuffle_hash")
    return documents.join(
        build_df,
        [
            key == col(output_col)[field]
            for key, field in zip(identity_columns(), IDENTITY_COLUMNS)
        ],
        how,
    )


def apply_annotations(
    documents: DataFrame, annotations: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of ``transform(annotation)``. Expects at most one annotation per document; null if missing."""
    temp_col = unused_column_name(documents)
    return with_struct_fields(
        join_annotations(documents, annotations, temp_col, "left"),
        transform(col(temp_col)),
    ).drop(temp_col)


def fetch_documents(
    documents: DataFrame, requests: DataFrame, output_col: str, *extra_keys: str
) -> DataFrame:
    """Return exactly one document per request, with the request added as the struct column ``output_col``.

    The join key is :data:`IDENTITY_COLUMNS` plus ``extra_keys``. Documents with the same key are deduplicated by
    keeping the first, ordered by the non-text columns. The deduplication and the join share one shuffle of the texts.
    """
    key_col = unused_column_name(documents, output_col)
    rank_col = unused_column_name(documents, output_col, key_col)
    # If the join key types differed even in field nullability, Spark would cast one and shuffle the texts again.
    key_type = documents.select(*identity_columns(), *extra_keys).schema.toNullable()
    order_cols = [
        col("`" + column.replace("`", "``") + "`")
        for column in documents.columns
        if column != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*order_cols).cast("string")
    )
    keyed_df = documents.withColumn(
        key_col, struct(*identity_columns(), *extra_keys).cast(key_type)
    )
    deduped_df = keyed_df.withColumn(rank_col, row_number().over(dedup_window)).filter(
        col(rank_col) == 1
    )
    build_df = requests.select(
        struct(*IDENTITY_COLUMNS, *extra_keys).cast(key_type).alias(key_col),
        struct("*").alias(output_col),
    )
    return deduped_df.join(build_df.hint("shuffle_hash"), key_col).drop(
        key_col, rank_col
    )
