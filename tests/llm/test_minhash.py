import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm import hyperminhash
from forecourt.llm.corpus import read_documents
from forecourt.llm.linking import connected_components_within_groups
from forecourt.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from forecourt.llm.queries import minhash_components
from tests.llm.samples import sort_rows, read_rows, make_texts_df
from tests.llm.test_simhash import plain_groups


def reference_shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    """Return each row's ID, shingle count and component, using the exact Jaccard similarity of all overlapping pairs."""
    shingle_sets = [reference_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    components = plain_groups(range(len(rows)), edges)
    member_ids = [
        {rows[member][0] for member in components[index]} - {None}
        for index in range(len(rows))
    ]
    return [
        (doc_id, len(shingles), min(ids, default=None))
        for (doc_id, _), shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def make_numbered_words(prefix: str, count: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


def make_random_sketches(
    seed: int, num_pairs: int, set_size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, (num_pairs, 2 * set_size - overlap), np.uint64
    )
    sides = (hashes[:, :set_size], hashes[:, -set_size:])
    return tuple(
        np.array([hyperminhash.sketch(np.sort(row)) for row in side]) for side in sides
    )


def test_components_match_exact_jaccard_reference(spark, corpus):
    expected = [
        (*row, row[0] == row[2]) for row in reference_components(read_rows(corpus), 85)
    ]
    assert sort_rows(minhash_components(spark, corpus).collect()) == sort_rows(expected)


def test_handles_threshold_boundary_transitive_matches_and_tiny_sets(spark):
    texts = [make_numbered_words("at", n + 4) for n in (170, 200)] + [
        make_numbered_words("below", n + 4) for n in (169, 200)
    ]
    texts += [make_numbered_words("chain", 104, start) for start in range(0, 160, 8)]
    texts += [
        make_numbered_words(f"tiny{size}-", size + 4 + extra)
        for size in range(1, 9)
        for extra in (0, 1)
    ]
    texts += ["a b", "A\tB ", "a b c", "b a", "x " * 5, "x " * 50, "", " ", None]
    rows = list(enumerate(texts))
    actual = sort_rows(
        near_duplicate_groups(make_texts_df(spark, rows), MinHash(percent=85)).collect()
    )
    assert actual == sort_rows(reference_components(rows, 85))
    assert {(1, 200, 0), (3, 200, 3), (23, 100, 4)} <= set(actual)


def test_small_partitions_preserve_components_of_large_cluster_near_threshold(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(400):
        words = make_numbered_words("w", 150).split()
        for index in rng.sample(range(0, 150, 10), rng.randint(1, 4)):
            words[index] = f"edit{rng.randint(0, 3)}"
        rows.append((doc_id, " ".join(words)))
    expected = reference_components(rows, 90)
    assert 20 < len({component for *_, component in expected}) < 300
    actual_df = near_duplicate_groups(
        make_texts_df(spark, rows), MinHash(percent=90, part_texts=32)
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component_and_all_empty_texts(
    spark, odd_corpus
):
    documents = read_documents(spark, odd_corpus)
    deduplicated = drop_near_duplicates(documents).collect()
    assert set(deduplicated) <= set(documents.collect())
    id_counts = Counter(row.doc_id for row in deduplicated)
    assert [id_counts[doc_id] for doc_id in (40, 41, 2**62, 60, 61, 62, 70, 71)] == [
        1,
        0,
        0,
        1,
        1,
        1,
        1,
        2,
    ]


def test_nodes_connected_to_hub_skip_cross_partition_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def is_same_kind(left, right):
        comparisons.add(len(left) * len(right))
        return left["kind"].to_numpy()[:, None] == right["kind"].to_numpy()

    nodes = spark.range(4_000).selectExpr(
        "id AS node", "IF(id < 6, id % 3, -1) AS kind"
    )
    members = nodes.selectExpr(
        "0L AS group", "node", "1 / 20 AS load", "node AS centrality"
    )
    roots = connected_components_within_groups(members, nodes, is_same_kind).collect()
    assert sort_rows(roots) == sort_rows(
        [(3, 0), (4, 1), (5, 2), *[(node, 6) for node in range(7, 4_000)]]
    )
    assert comparisons.value < 40 * 4_000


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    rng = random.Random(8)
    hashes = sorted(
        rng.getrandbits(8) << 56 | rng.getrandbits(56) >> rng.randint(0, 20)
        for _ in range(400)
    )
    expected = [0] * 256
    for bits in (f"{value:064b}" for value in reversed(hashes)):
        zeros = min(14, bits[8:].index("1"))
        mantissa = bits[8 + zeros + (zeros < 14) :][:4]
        expected[int(bits[:8], 2)] = int(f"{zeros + 1:04b}{mantissa}", 2)
    assert hyperminhash.sketch(np.array(hashes, np.uint64)).tolist() == expected


@pytest.mark.parametrize(
    ("size", "shared"), [(40, 0), (5_000, 0), (300, 200), (5_000, 4_600)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, shared):
    left, right = make_random_sketches(size, 600, size, shared)
    sizes = np.full(600, size)
    estimates, _ = hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    assert estimates.diagonal().mean() == pytest.approx(
        shared / (2 * size - shared), abs=0.003
    )
    # Off-diagonal pairs are disjoint. Without the collision correction, large sets would score 1% similarity.
    assert np.triu(estimates, 1).mean() == pytest.approx(0, abs=0.0002)


@pytest.mark.parametrize("size", [13, 37, 370])
def test_lsh_and_estimate_filters_accept_threshold_pairs_and_reject_dissimilar_pairs(
    size,
):
    band_width = hyperminhash.band_width(0.85, 1e-6)
    lower_bounds = hyperminhash.estimate_lower_bounds(0.85, 1e-6)

    def compute_pass_rate(overlap: int) -> float:
        left, right = make_random_sketches(overlap, 1_000, size, overlap)
        has_band_match = (
            hyperminhash.band_keys(left, band_width)
            == hyperminhash.band_keys(right, band_width)
        ).any(axis=1)
        estimates, used_registers = hyperminhash.estimate_jaccard(
            left, np.full(1_000, size), right, np.full(1_000, size)
        )
        return (
            has_band_match & (estimates >= lower_bounds[used_registers]).diagonal()
        ).mean()

    assert compute_pass_rate(round(size * 34 / 37)) == 1
    assert compute_pass_rate(size // 3) < 0.01
