"""Remove boilerplate lines that occur in many documents, such as menus and footers.

Duplicate detection shuffles only 128-bit line hashes, not the text. They are range-partitioned and sorted by hash,
document and position, so even a line that occurs in a third of all documents is spread across tasks without skew.
Each task streams through its rows and counts the distinct documents per hash. The result is one compressed bitmap
per document that marks the lines to keep.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    map_from_entries,
    shiftright,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from forecourt.llm import runs
from forecourt.llm.batches import apply_arrow_udf, iter_column_chunks
from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    apply_annotations,
    identity_columns,
    stored,
    text_bytes,
)
from forecourt.operators.joins import with_group_totals

_HASH_COLUMNS = ("high", "low")
_LOCATION_COLUMNS = (*IDENTITY_COLUMNS, "line")
_LINE_SCHEMA = "high long, low long, doc_key long, text_key int, line int"
_KEEP_ALL_MASK = -1


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_keys, text_keys, texts in iter_column_chunks(batch.columns):
            row_indices, line_indices, digests = [], [], []
            for row_idx, text in enumerate(texts):
                for line_idx, key in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    # A UTF-8 code point is at most four bytes, so only short keys need decoding.
                    if (
                        len(key) >= 4 * min_chars
                        or len(key.decode(errors="replace")) >= min_chars
                    ):
                        row_indices.append(row_idx)
                        line_indices.append(line_idx)
                        digests.append(xxh3_128_digest(key))
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "high": high,
                    "low": low,
                    "doc_key": np.array(doc_keys, np.int64)[row_indices],
                    "text_key": np.array(text_keys, np.int32)[row_indices],
                    "line": np.array(line_indices, np.int32),
                }
            )


def _scan_duplicate_lines(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted line hashes and yield the lines to drop, plus unresolved lines flagged as ``open``.

    The first and last hash of a batch may span batch boundaries, so their first ``min_documents`` documents are left
    unresolved. These are enough to decide later whether the hash is frequent, and they include its first occurrence.
    """
    for batch in batches:
        is_new_hash = runs.run_start_mask(
            *[batch[name].to_numpy() for name in _HASH_COLUMNS]
        )
        doc_counter = np.cumsum(
            is_new_hash
            | runs.run_start_mask(
                *[batch[name].to_numpy() for name in IDENTITY_COLUMNS]
            )
        )
        doc_rank = (
            doc_counter
            - runs.reduce_over_runs(np.minimum, doc_counter, is_new_hash)
            + 1
        )
        hash_rank = np.cumsum(is_new_hash)
        is_unresolved = ((hash_rank == 1) | (hash_rank == hash_rank[-1])) & (
            doc_rank <= min_documents
        )
        should_drop = (
            runs.reduce_over_runs(np.maximum, doc_rank, is_new_hash) >= min_documents
        ) & ~(is_new_hash & keep_first)
        yield batch.append_column("open", pa.array(is_unresolved)).filter(
            is_unresolved | should_drop
        )


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return the identity columns and a ``keep`` bitmap of retained lines for each document with lines to drop.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_chars`` code points and occurs in at least ``min_documents`` documents, all its occurrences are dropped.
    With ``keep_first``, the first occurrence in the document with the smallest id is retained. Duplicate rows count
    as one document.

    ``keep`` maps ``n`` to a 64-bit mask for the lines starting at ``64 * n``. Masks with all bits set are omitted.
    """
    hashes_df = stored(
        documents.select(*identity_columns(), text_bytes()).mapInArrow(
            partial(_hash_lines, min_chars), _LINE_SCHEMA
        )
    )
    sorted_df = hashes_df.repartitionByRange(
        *_HASH_COLUMNS, *_LOCATION_COLUMNS
    ).sortWithinPartitions(*_HASH_COLUMNS, *_LOCATION_COLUMNS)
    scanned_df = stored(
        sorted_df.mapInArrow(
            partial(_scan_duplicate_lines, min_documents, keep_first),
            f"{_LINE_SCHEMA}, open boolean",
        )
    )

    location = struct(*_LOCATION_COLUMNS)
    boundary_df = with_group_totals(
        scanned_df.filter("open"),
        _HASH_COLUMNS,
        found_in=count_distinct(*IDENTITY_COLUMNS),
        first=F.min(location),
    )
    should_drop = (col("found_in") >= min_documents) & ~(
        lit(keep_first) & (location == col("first"))
    )
    dropped_df = (
        scanned_df.filter("NOT open")
        .select(*_LOCATION_COLUMNS)
        .union(boundary_df.filter(should_drop).select(*_LOCATION_COLUMNS))
    )
    return (
        dropped_df.groupBy(*IDENTITY_COLUMNS, shiftright("line", 6).alias("word"))
        .agg(expr("~bit_or(shiftleft(1L, line % 64))").alias("bits"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias(
                "keep"
            )
        )
    )


def _filter_lines(text: bytes, keep: list[tuple[int, int]] | None) -> tuple:
    if keep is None:
        return text.count(b"\n") + 1, 0, text
    lines, masks = text.split(b"\n"), dict(keep)
    kept_lines = [
        line
        for i, line in enumerate(lines)
        if masks.get(i // 64, _KEEP_ALL_MASK) >> i % 64 & 1
    ]
    return len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept``, the remaining lines joined with newlines.

    A null or empty text counts as one empty line. If all lines are dropped, ``kept`` is an empty string.
    """
    result_schema = "n_lines long, n_dropped long, kept binary"
    result_df = apply_annotations(
        documents,
        bitmaps,
        lambda bitmap: apply_arrow_udf(
            _filter_lines, result_schema, text_bytes(), bitmap["keep"]
        ),
    )
    return result_df.withColumn("kept", result_df["kept"].cast("string"))
