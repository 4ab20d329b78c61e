"""Near-duplicate detection by the Jaccard similarity of word shingles.

1. Each text is reduced to a :mod:`~forecourt.llm.hyperminhash` sketch, and texts with identical shingle sets are
   deduplicated into one *node*.
2. Nodes that share an LSH band of registers are compared by their sketches. Pairs whose collision-corrected estimate
   could still meet the threshold are connected into *candidate components*.
3. Only the texts in a candidate component are fetched, once each, and pairs are verified on their exact shingle sets.

Steps 2 and 3 both use :mod:`~forecourt.llm.linking`, so no bucket or component is capped or sent to a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from forecourt.llm import hyperminhash
from forecourt.llm.batches import apply_arrow_udf, iter_row_ranges
from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    fetch_documents,
    identity_columns,
    unused_column_name,
    stored,
    text_bytes,
)
from forecourt.llm.linking import connected_components_within_groups, with_root
from forecourt.llm.runs import run_start_mask
from forecourt.llm.words import iter_words, split_words
from forecourt.operators.all_pairs import count_shared_items
from forecourt.operators.joins import lookup_join, with_group_totals

_SKETCH_SCHEMA = "n_words long, n_shingles long, digest binary, registers binary"


def _register_matrix(nodes: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(nodes["registers"].to_pylist()), np.uint8).reshape(
        -1, hyperminhash.NUM_BUCKETS
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes starting at 1, with equal values sharing a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def _is_candidate_pair(
    lowest: np.ndarray, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    sketch_args = [
        column
        for side in (left, right)
        for column in (_register_matrix(side), side["n_shingles"].to_numpy())
    ]
    estimates, buckets_used = hyperminhash.estimate_jaccard(*sketch_args)
    return estimates >= lowest[buckets_used]


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    LSH banding and the sketch estimate each miss a pair exactly at the threshold with probability at most
    ``miss_chance``, and more similar pairs far less often. A task compares chunks of about ``part_texts`` texts or
    ``part_words`` words, whichever is smaller. These two sizes never affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6
    part_texts: int = 1 << 10
    part_words: int = 1 << 19

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"{self} needs a positive shingle length, a percentage and a chance"
            )

    def sketch(self, text: bytes) -> tuple[int, int, bytes, bytes]:
        """Return a text's word count, distinct shingle count, 128-bit shingle set digest and sketch registers."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, iter_words(text.lower())), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = hyperminhash.splitmix64(
                hashes + word_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        hashes = hashes[run_start_mask(hashes)]
        return (
            len(word_hashes),
            len(hashes),
            xxh3_128_digest(hashes),
            hyperminhash.sketch(hashes).tobytes(),
        )

    def bands(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = hyperminhash.band_width(self.percent / 100, self.miss_chance)
        for nodes in (
            batch[rows]
            for batch in batches
            for rows in iter_row_ranges(batch["registers"])
        ):
            keys = hyperminhash.band_keys(_register_matrix(nodes), width)
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": np.repeat(nodes["node"].to_numpy(), keys.shape[1]),
                }
            )

    def shingle_sets(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's set of collision-free shingle ids. Every text must contain at least one word."""
        words, lengths = split_words(pa.array([text.lower() for text in texts]))
        # Zero-pad texts that are shorter than one shingle.
        pad_lengths = np.maximum(self.shingle_words - lengths, 0)
        word_ids = np.insert(
            _factorize(words), np.repeat(np.cumsum(lengths), pad_lengths), 0
        )
        text_indices = np.repeat(np.arange(len(texts)), lengths + pad_lengths)
        shingle_ids = word_ids
        for offset in range(1, self.shingle_words):
            shingle_ids = _factorize(
                pa.array(shingle_ids[:-1] << 32 | word_ids[offset:])
            )
        within_text = (
            text_indices[: len(shingle_ids)] == text_indices[self.shingle_words - 1 :]
        )
        packed_keys = np.sort(
            (text_indices[: len(shingle_ids)] << 32 | shingle_ids)[within_text]
        )
        packed_keys = packed_keys[run_start_mask(packed_keys)]
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, packed_keys.astype(np.int32))

    def confirm(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a boolean matrix of the left/right pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.shingle_sets(
            left["content"].to_pylist()
            + ([] if right is left else right["content"].to_pylist())
        )
        left_sets = sets[: len(left)]
        right_sets = sets[-len(right) :]
        intersection = count_shared_items(left_sets, right_sets)
        union = (
            left_sets.value_lengths().to_numpy()[:, None]
            + right_sets.value_lengths().to_numpy()
            - intersection
        )
        return 100 * intersection >= self.percent * union


def sketch_documents(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, identity columns and :meth:`MinHash.sketch` fields."""
    sketch = apply_arrow_udf(minhash.sketch, _SKETCH_SCHEMA, text_bytes()).alias(
        "sketch"
    )
    return documents.select("doc_id", *identity_columns(), sketch).select(
        "doc_id", *IDENTITY_COLUMNS, "sketch.*"
    )


def _find_shared_bands(
    nodes: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group``/``node`` rows of shared LSH buckets and each node's ``centrality`` (total bucket size)."""
    # Skip sets so small that even a superset with one extra shingle falls below the threshold.
    can_match = col("n_shingles") * 100 >= (col("n_shingles") + 1) * minhash.percent
    sketches = nodes.filter(can_match).select("node", "registers")
    banded = stored(sketches.mapInArrow(minhash.bands, "group long, node long"))
    member_hashes = [
        bit_xor(xxhash64(lit(i), "node")).alias(f"content_{i}") for i in range(2)
    ]
    shared_buckets = (
        banded.groupBy("group")
        .agg(count("*").alias("size"), *member_hashes)
        .filter("size > 1")
    )
    # Similar texts collide in many bands, so deduplicate buckets by a 128-bit hash of their members.
    by_members = shared_buckets.groupBy("content_0", "content_1")
    distinct_buckets = by_members.agg(
        F.min("group").alias("group"), F.sum("size").alias("company")
    )
    members = stored(
        lookup_join(
            banded, stored(distinct_buckets.select("group", "company")), ["group"]
        )
    )
    return members.drop("company"), stored(
        members.groupBy("node").agg(F.sum("company").alias("centrality"))
    )


def _with_component_roots(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's identity, ``n_shingles`` and component ``root``, which is null for texts without words."""
    texts = documents.select("doc_id", "text")
    sketches = stored(sketch_documents(texts, minhash))
    representative = F.min(
        struct(*IDENTITY_COLUMNS, "n_words", "n_shingles", "registers")
    ).alias("first")
    distinct_sketches = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(representative)
    )
    nodes = stored(
        distinct_sketches.select(
            monotonically_increasing_id().alias("node"), "digest", "first.*"
        )
    )

    banded, centrality = _find_shared_bands(nodes, minhash)
    candidate_components = connected_components_within_groups(
        stored(
            lookup_join(banded, centrality, ["node"]).withColumn(
                "load", lit(1 / minhash.part_texts)
            )
        ),
        lookup_join(
            nodes.select("node", "n_shingles", "registers"),
            centrality,
            ["node"],
            "left_semi",
        ),
        partial(
            _is_candidate_pair,
            hyperminhash.estimate_lower_bounds(
                minhash.percent / 100, minhash.miss_chance
            ),
        ),
    )

    candidates = candidate_components.union(
        candidate_components.selectExpr("root AS node", "root").distinct()
    ).toDF("node", "group")
    load = greatest(
        least(col("n_words") / minhash.part_words, lit(0.5)),
        lit(1 / minhash.part_texts),
    )
    node_loads = nodes.select("node", *IDENTITY_COLUMNS, load.alias("load"))
    members = stored(candidates.join(centrality, "node").join(node_loads, "node"))
    contents = stored(
        fetch_documents(
            texts, members.select("node", *IDENTITY_COLUMNS), "member"
        ).select("member.node", text_bytes())
    )
    roots = connected_components_within_groups(
        members.drop(*IDENTITY_COLUMNS), contents, minhash.confirm
    )

    digest_roots = with_root(nodes.select("digest", "node"), roots)
    return lookup_join(
        sketches.select("doc_id", *IDENTITY_COLUMNS, "n_shingles", "digest"),
        digest_roots,
        ["digest"],
        "left",
    )


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return only each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Only ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle. A null text or one
    without words has an empty set and matches nothing. Duplicate input rows produce duplicate output rows, and
    ``component_id`` is null only if no member of the component has an id. Long texts are never truncated: sketching
    takes about ten times a text's size in memory, and verifying a pair about twenty times the size of both texts.
    """
    doc_roots = stored(
        _with_component_roots(documents, minhash).select("doc_id", "n_shingles", "root")
    )
    grouped = with_group_totals(
        doc_roots.filter("n_shingles > 0"), ["root"], component_id=F.min("doc_id")
    )
    return grouped.drop("root").union(
        doc_roots.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the full row with the smallest id in each component. Duplicate rows, even empty ones, are kept once."""
    singleton_key = when(col("root").isNull(), struct(*IDENTITY_COLUMNS)).alias("alone")
    representatives = (
        _with_component_roots(documents, minhash)
        .groupBy("root", singleton_key)
        .agg(F.min(struct(*IDENTITY_COLUMNS)).alias("first"))
    )
    temp_col = unused_column_name(documents)
    return fetch_documents(documents, representatives.select("first.*"), temp_col).drop(
        temp_col
    )
