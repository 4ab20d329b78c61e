"""Count the rows dropped by a job's inner joins, without an extra pass over the data."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit

_log = logging.getLogger(__name__)
_observations: ContextVar[list[Observation] | None] = ContextVar(
    "dropped_rows", default=None
)


def is_counting_drops() -> bool:
    return _observations.get() is not None


def drop_unmatched(df: DataFrame, reasons: Mapping[str, Column]) -> DataFrame:
    """Drop rows that had no match in earlier left joins. ``reasons`` maps a description to each drop condition.

    Inside :func:`counting_drops`, each dropped row is counted under the first reason that applies. Otherwise this is a
    plain filter, and Spark optimizes the preceding left joins into inner joins.
    """
    is_valid, counts = lit(True), []
    for reason, condition in reasons.items():
        counts.append(count_if(is_valid & condition).alias(reason))
        is_valid &= ~condition
    if (observations := _observations.get()) is not None:
        observations.append(Observation())
        df = df.observe(observations[-1], *counts)
    return df.filter(is_valid)


@contextmanager
def counting_drops() -> Iterator[dict[str, int]]:
    """Count the rows :func:`drop_unmatched` drops in this block. On exit, the yielded dict holds the counts by reason.

    The counts are observed metrics collected by the tasks that write the rows, so no extra scan is needed. The block
    must therefore write every DataFrame it builds from ``drop_unmatched``.
    """
    observations, counts = [], {}
    token = _observations.set(observations)
    try:
        yield counts
    finally:
        _observations.reset(token)
    for observation in observations:
        # Spark prunes plan nodes with empty input, which leaves the observation without metrics.
        if observation._jo.getRow().size():
            counts |= {
                reason: count for reason, count in observation.get.items() if count
            }


@contextmanager
def logging_drops(job: str) -> Iterator[None]:
    """Log the counts from :func:`counting_drops` at INFO level. Counting is skipped if INFO logging is disabled."""
    with (
        counting_drops() if _log.isEnabledFor(logging.INFO) else nullcontext({})
    ) as counts:
        yield
    for reason, count in counts.items():
        _log.info("%s leaves out %s %s", job, count, reason)
