"""Helpers for arrays segmented into runs. A boolean ``start_mask`` is true at the first element of each run."""

import numpy as np

# The run id and key are packed into a single 64-bit integer for sorting.
KEY_BITS = 40


def single_run_mask(length: int) -> np.ndarray:
    return np.arange(length) == 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that starts a new run wherever any column changes value."""
    start_mask = single_run_mask(len(columns[0]))
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def run_bounds(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(start_mask)
    return starts, np.append(starts[1:], len(start_mask))[: len(starts)] - starts


def non_singleton_mask(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of length two or more."""
    is_singleton = start_mask.copy()
    is_singleton[:-1] &= start_mask[1:]
    return ~is_singleton


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Reduce each run with a ufunc such as ``np.add`` and broadcast the result to the run's elements."""
    starts, lengths = run_bounds(start_mask)
    return np.repeat(reduction.reduceat(values, starts), lengths)


def split_runs(
    items: np.ndarray, start_mask: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run by keys of up to :data:`KEY_BITS` bits and split it wherever the key changes."""
    composite_keys = np.cumsum(start_mask) << KEY_BITS | keys
    order = np.argsort(composite_keys)
    return items[order], run_start_mask(composite_keys[order])
