"""Memory-efficient helpers for running Python functions over Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.llm.runs import run_start_mask

_SLICE_BYTES = 1 << 20


def iter_row_ranges(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices that split a batch into chunks of about one megabyte."""
    num_rows = len(columns[0])
    chunk_size = max(
        1, num_rows * _SLICE_BYTES // max(1, sum(column.nbytes for column in columns))
    )
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def iter_column_chunks(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield the columns of a batch as Python lists, one chunk per slice from :func:`iter_row_ranges`."""
    return (
        [column[row_range].to_pylist() for column in columns]
        for row_range in iter_row_ranges(*columns)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by integer ``keys``. Faster than ``applyInArrow`` on small groups."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(
            run_start_mask(*[buffer[key].to_numpy() for key in keys])
        )
        yield from (buffer[start:end] for start, end in pairwise(group_starts))
        buffer = buffer[group_starts[-1] :]
    if buffer is not None:
        yield buffer


def apply_arrow_udf(func: Callable, return_type: str, *args: Column) -> Column:
    """Apply ``func`` row by row to the ``args`` columns as an Arrow UDF. ``return_type`` is a DDL type string."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_column_chunks(batch.flatten()):
                yield pa.array(list(map(func, *columns)), arrow_type)

    # Mark the UDF as nondeterministic; otherwise a filter on its result would make Spark evaluate it twice.
    udf = arrow_udf(process_batches, data_type).asNondeterministic()
    return udf(struct(*[arg.alias(f"_{index}") for index, arg in enumerate(args)]))
