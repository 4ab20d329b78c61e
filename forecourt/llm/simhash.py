"""Near-duplicate detection using SimHash, with an exact, tiled comparison of the fingerprints.

Fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared exhaustively by Hamming
distance (XOR and popcount), unless their popcounts already differ by more than the radius.

Tiling alone is still quadratic, so fingerprints are first hashed into buckets ("lanes") of a few thousand. When split
into ``radius + 2`` blocks, two fingerprints within the radius match in at least two blocks. Each fingerprint is
assigned to one bucket per pair of blocks, keyed on those bits, so every near-duplicate pair shares a bucket and no
edge is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forecourt.llm.batches import apply_arrow_udf
from forecourt.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract,
    contract_to_stars,
)
from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    fetch_documents,
    identity_columns,
    unused_column_name,
    stored,
    text_bytes,
)
from forecourt.llm.words import iter_text_chunks
from forecourt.operators.joins import lookup_join, with_group_totals


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and matching settings. ``lane_size`` and ``tile_size`` only affect performance."""

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    lane_size: int = 4096
    tile_size: int = 256

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingle hashes, as a signed 64-bit integer.

        ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle,
        and a text with no words has fingerprint zero. Long texts are processed in chunks, which limits the memory
        overhead to a few megabytes.
        """
        words, bit_counts, num_shingles = [], 0, 0
        for chunk in iter_text_chunks(text):
            words = (
                words[max(0, len(words) - self.shingle_words + 1) :]
                + chunk.lower().split()
            )
            shifted = [
                islice(words, offset, None) for offset in range(self.shingle_words)
            ]
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed)),
                np.uint64,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        if words and not num_shingles:
            return int(
                np.uint64(xxh64_intdigest(b" ".join(words), self.seed)).view(np.int64)
            )
        return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])

    def tile_pairs(self, popcounts: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield the tile pairs that may contain a match, given popcounts in ascending order."""
        for left in range(0, len(popcounts), self.tile_size):
            tile = slice(left, left + self.tile_size)
            candidates_end = np.searchsorted(
                popcounts, int(popcounts[tile][-1]) + self.radius, side="right"
            )
            for right in range(left, candidates_end, self.tile_size):
                yield tile, slice(right, right + self.tile_size)

    def link_lane(self, bucket: pa.Table) -> pa.Table:
        """Return edges connecting all near-duplicates in a bucket. Even a dense bucket has fewer edges than rows."""
        bits = bucket["fingerprint"].to_numpy().view(np.uint64)
        bits = bits[np.argsort(np.bitwise_count(bits), kind="stable")]
        signed = bits.view(np.int64)
        edges = []
        for left, right in self.tile_pairs(np.bitwise_count(bits)):
            is_match = (
                np.bitwise_count(bits[left, None] ^ bits[None, right]) <= self.radius
            )
            if is_match.any():
                rows, columns = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
                edges.append(
                    contract_to_stars(signed[left][rows], signed[right][columns])
                )
        return contract(pa.concat_tables(edges))

    def block_masks(self) -> list[int]:
        """Return the bitmask for each pair of blocks, as signed 64-bit integers."""
        blocks = [
            np.sum(1 << bits) for bits in np.array_split(np.arange(64), self.radius + 2)
        ]
        return [int(first | second) for first, second in combinations(blocks, 2)]


def find_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``fingerprint`` edges that form the same connected components as all pairs within the radius."""
    distinct_df = stored(fingerprints.select("fingerprint").distinct())
    num_buckets = max(1, math.ceil(distinct_df.count() / simhash.lane_size))
    bucket_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_buckets))
        + mask_index * num_buckets
        for mask_index, mask in enumerate(simhash.block_masks())
    ]
    bucketed_df = distinct_df.withColumn("lane", explode(array(*bucket_ids)))

    # A large near-duplicate cluster skews its buckets. Split those into parts and compare each pair of parts once.
    part_counts = bucketed_df.groupBy("lane").agg(
        ceil(count("*") / (4 * simhash.lane_size)).alias("parts")
    )
    bucketed_df = lookup_join(
        bucketed_df, stored(part_counts.filter("parts > 1")), ["lane"], "left"
    ).fillna({"parts": 1})
    part_pairs = bucketed_df.select(
        "fingerprint",
        "lane",
        pmod(F.hash("fingerprint"), "parts").alias("own"),
        explode(sequence(lit(0), col("parts") - 1)).alias("other"),
    ).select(
        "fingerprint",
        "lane",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        return simhash.link_lane(bucket)

    return part_pairs.groupBy("lane", "low", "high").applyInArrow(
        find_bucket_edges, EDGE_SCHEMA
    )


def _with_component_roots(documents: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's ``fingerprint`` and ``root``, the smallest fingerprint in its connected component."""
    fingerprint = apply_arrow_udf(simhash.fingerprint, "long", text_bytes())
    fingerprints = stored(
        documents.select(
            "doc_id", *identity_columns(), fingerprint.alias("fingerprint")
        )
    )
    roots = connected_components(
        find_fingerprint_edges(fingerprints, simhash)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for each row.

    Null and empty texts have fingerprint zero, so they form one group. Duplicate input rows produce duplicate
    output rows. ``component_id`` is null only if every id in the group is null.
    """
    grouped_df = with_group_totals(
        _with_component_roots(documents, simhash),
        ["root"],
        component_id=F.min("doc_id"),
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per group, even with duplicate rows: the one with the smallest id, with all its columns."""
    representatives = (
        _with_component_roots(documents, simhash)
        .groupBy("root")
        .agg(F.min(struct(*IDENTITY_COLUMNS)).alias("first"))
    )
    temp_col = unused_column_name(documents)
    return fetch_documents(documents, representatives.select("first.*"), temp_col).drop(
        temp_col
    )
