import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from forecourt.llm.components import connected_components
from forecourt.llm.corpus import read_documents
from forecourt.llm.queries import simhash_components
from forecourt.llm.simhash import SimHash, drop_near_duplicates, find_fingerprint_edges
from tests.llm.samples import sort_rows, read_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def plain_groups(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_components(fingerprints, radius: int) -> dict:
    nodes = set(fingerprints)
    return plain_groups(
        nodes,
        [
            (a, b)
            for a, b in combinations(nodes, 2)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


def test_components_match_all_pairs_reference(spark, corpus):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in read_rows(corpus)]
    components = reference_hamming_components(
        [fingerprint for _, fingerprint in rows], 2
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    i
                    for i, fp in rows
                    if fp in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]
    assert sort_rows(simhash_components(spark, corpus).collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component(spark, odd_corpus):
    documents = read_documents(spark, odd_corpus)
    deduplicated = drop_near_duplicates(documents).collect()
    components = reference_hamming_components(
        [reference_fingerprint(text) for _, text in read_rows(odd_corpus)], 2
    )
    assert sorted(
        min(components[reference_fingerprint(row.text)]) for row in deduplicated
    ) == sorted(set(map(min, components.values())))
    assert set(deduplicated) <= set(documents.collect())
    assert {60, 70, -7} <= {row.doc_id for row in deduplicated}


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_skewed_buckets_and_small_tiles_preserve_components(spark, radius):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(30)]
    base_fingerprints = [center for center in centers for _ in range(6)] + [
        centers[0]
    ] * 250
    perturbed = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for center in base_fingerprints
    }
    fingerprints = np.array(list(perturbed), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_fingerprint_edges(
        fingerprints_df, SimHash(radius=radius, lane_size=4, tile_size=3)
    ).collect()
    assert plain_groups(fingerprints.tolist(), edges) == reference_hamming_components(
        fingerprints.tolist(), radius
    )


def test_skips_tile_pairs_with_distant_popcounts():
    pairs = SimHash(radius=2, tile_size=2).tile_pairs(
        np.array([10, 11, 13, 20, 22, 23, 26, 30])
    )
    assert [(left.start, right.start) for left, right in pairs] == [
        (0, 0),
        (0, 2),
        (2, 2),
        (2, 4),
        (4, 4),
        (6, 6),
    ]


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(1).sample(range(1_000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(5_000, leaf) for leaf in range(2_000, 2_100)],
        (7_000, 7_000),
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip(("node", "root"), zip(*edges)))))
    components = plain_groups({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sort_rows(
        connected_components(edges_df, links_per_task=40).collect()
    ) == sort_rows(expected)
