"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n_rows


def uniform(*inputs: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that depends only on ``inputs``."""
    return (shiftrightunsigned(xxhash64(*inputs), 12) + 0.5) / float(2**52)


def sample_stratified(
    rows: DataFrame, strata: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows (all, if fewer) from each stratum without replacement, and add ``stratum_rows``.

    Each row gets an exponentially distributed arrival time, and the ``n`` earliest are selected. The times are derived
    from the seed and the row's content, so the result doesn't depend on input order or partitioning.

    Duplicate rows need independent times. For ``c`` copies, the wait for the first arrival is exponential with
    rate ``c``, the wait for the next has rate ``c - 1``, and so on. This generates the ``n`` earliest times for any
    number of copies without enumerating the rest.
    """
    # xxhash64 ignores nulls, so also hash each column's null indicator.
    row_hash = xxhash64(lit(seed), *rows.columns, *map(isnull, rows.columns))
    distinct_rows = (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_content", row_hash)
    )

    def get_interarrival_time(copy_index: int) -> Column:
        wait_time = -log(uniform("_content", lit(copy_index))) / (
            col("_copies") - copy_index + 1
        )
        return when(col("_copy") >= copy_index, wait_time).otherwise(0.0)

    candidates = distinct_rows.withColumn(
        "_copy", explode(sequence(lit(1), least("_copies", lit(n))))
    )
    arrivals = candidates.withColumn(
        "_arrival",
        sum(get_interarrival_time(copy_index) for copy_index in range(1, n + 1)),
    )
    sampled = get_top_n_rows(arrivals, strata, ["_arrival", *rows.columns], n).select(
        *rows.columns
    )
    stratum_sizes = rows.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    return lookup_join(sampled, stratum_sizes, strata, nulls_match=True)
