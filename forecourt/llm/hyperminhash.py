"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a hash select one of 256 buckets. Each bucket's minimum hash is stored in a one-byte, floating-point
style register: four bits for the leading-zero count, and the four mantissa bits after the leading one. This takes an
eighth of the space of a MinHash signature. The tradeoff is occasional register collisions, which estimates correct for.
"""

import math
from itertools import accumulate

import numpy as np

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 4
# A register's high four bits store the leading-zero count plus one, which reserves 0 for an empty bucket.
MAX_ZEROS = 14

_VALUE_BITS = MAX_ZEROS + MANTISSA_BITS
# For each leading-zero count, the range of hash values (scaled to [0, 1]) and the mantissa step size.
_UPPER_BOUNDS = 0.5 ** np.arange(MAX_ZEROS + 1)
_LOWER_BOUNDS = np.append(_UPPER_BOUNDS[1:], 0)
_STEP_SIZES = (_UPPER_BOUNDS - _LOWER_BOUNDS) / (1 << MANTISSA_BITS)
_COMPARISONS_PER_CHUNK = 1 << 22


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers of a set from its unsigned 64-bit hashes, which must be sorted in ascending order."""
    starts = np.searchsorted(
        hashes, np.arange(NUM_BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    )
    non_empty = starts < np.append(starts[1:], len(hashes))
    values = (
        hashes[starts[non_empty]] >> np.uint64(64 - BUCKET_BITS - _VALUE_BITS)
    ).astype(np.int64) % (1 << _VALUE_BITS)
    leading_zeros = np.minimum(_VALUE_BITS - np.frexp(values)[1], MAX_ZEROS)
    mantissas = (values >> np.maximum(MAX_ZEROS - 1 - leading_zeros, 0)) % (
        1 << MANTISSA_BITS
    )
    registers = np.zeros(NUM_BUCKETS, np.uint8)
    registers[non_empty] = leading_zeros + 1 << MANTISSA_BITS | mantissas
    return registers


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, with a rate equal to the set's hashes per bucket. For each
    leading-zero count, the product of the two densities is integrated and weighted by the mantissa step size.
    """
    total_sizes = left_sizes + right_sizes
    unique_totals, inverse = np.unique(total_sizes, return_inverse=True)
    rates = unique_totals[:, None] / NUM_BUCKETS
    probs = (
        np.exp(-rates * _LOWER_BOUNDS) - np.exp(-rates * _UPPER_BOUNDS)
    ) @ _STEP_SIZES
    return (
        left_sizes
        * right_sizes
        / total_sizes
        * probs[inverse].reshape(total_sizes.shape)
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of buckets used for each pair of non-empty left and right sketches."""
    chunks = np.array_split(
        left, math.ceil(len(left) * right.size / _COMPARISONS_PER_CHUNK)
    )
    equal_counts = [
        (chunk[:, None] == right).sum(axis=2, dtype=np.int16) for chunk in chunks
    ]
    both_empty = (
        (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    ).astype(np.int16)
    matches = np.concatenate(equal_counts) - both_empty
    used_buckets = NUM_BUCKETS - both_empty
    # Only buckets with different minimum hashes can collide, so the correction has no effect on identical sets.
    collisions = expected_collisions(left_sizes[:, None], right_sizes)
    return (matches - collisions) / (used_buckets - collisions), used_buckets


def estimate_lower_bounds(similarity: float, false_negative_rate: float) -> np.ndarray:
    """Return lower bounds on the Jaccard estimate, indexed by the number of buckets used.

    A pair with the given ``similarity`` falls below its bound with probability at most ``false_negative_rate``.
    """
    bounds = np.zeros(NUM_BUCKETS + 1)
    for n in range(1, NUM_BUCKETS + 1):
        pmf = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        )
        # Subtract one match to offset the collision correction for pairs that happen to have no collisions.
        bounds[n] = (sum(cdf <= false_negative_rate for cdf in accumulate(pmf)) - 1) / n
    return bounds


def band_width(similarity: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width, in registers, that meets ``false_negative_rate`` at this ``similarity``."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= false_negative_rate
    )
    return max(valid_widths, default=1)


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit LSH key for every band of ``width`` registers in each non-empty sketch.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first non-empty bucket in its own
    probe sequence. Otherwise a band of a short text would depend on a single shingle, and all short texts with one
    line in common would share that band key.
    """
    probe_order = np.argsort(
        splitmix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    )
    sources = np.tile(np.arange(NUM_BUCKETS), (len(sketches), 1))
    rows, buckets = np.nonzero(sketches == 0)
    for probe in probe_order:
        sources[rows, buckets] = probe[buckets]
        still_empty = sketches[rows, probe[buckets]] == 0
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    values = (sources << 8 | np.take_along_axis(sketches, sources, axis=1)).astype(
        np.uint64
    )

    num_bands = NUM_BUCKETS // width
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = splitmix64(keys + values[:, offset : num_bands * width : width])
    return keys.view(np.int64)
