"""Test peer search against an all-pairs baseline, including dealers with heavily overlapping product sets."""

import os
import subprocess
import sys
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import forecourt
from forecourt.operators import prefixes, similarity
from forecourt.operators.all_pairs import candidate_tile_ranges
from forecourt.plans.models.peers import find_nearest_peers, similar_dealers
from tests.builders import bag, make_df, make_sale, write_tables
from tests.comparison import assert_matches_definition, run_sql
from tests.traffic import shuffled

NO_PACKAGE_ON_EXECUTORS_SCRIPT = """
import sys

sys.path.append(sys.argv[1])
from forecourt import build_session
from forecourt.plans.models.peers import recommend_parts, similar_dealers

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false"})
similar_dealers(spark, ".").write.parquet("peers")
recommend_parts(spark, ".").write.parquet("advice")
recommend_parts(spark, ".", by_peers=True).write.parquet("advice_of_peers")
"""


def compute_recall(
    stock_matrix: np.ndarray, matches: list[tuple[int, int, float]]
) -> float:
    """Return recall@5, counting a match as a hit if it is at least as similar as the dealer's true fifth peer."""
    overlap = stock_matrix.astype(np.float32) @ stock_matrix.T.astype(np.float32)
    jaccard = overlap.astype(float) / (
        stock_matrix.sum(axis=1)[:, None] + stock_matrix.sum(axis=1) - overlap
    )
    np.fill_diagonal(jaccard, 0)
    top_scores = np.sort(jaccard, axis=1)[:, -5:]
    assert all(
        abs(jaccard[dealer, peer] - score) < 1e-12 for dealer, peer, score in matches
    )
    return (
        sum(
            jaccard[dealer, peer] >= max(top_scores[dealer, 0], 0.2)
            for dealer, peer, _ in matches
        )
        / (top_scores >= 0.2).sum()
    )


def compute_exact_peers(
    stock_matrix: np.ndarray, n: int, threshold: float, min_products: int
) -> Counter:
    """Compute (dealer, peer, similarity) rows by comparing all pairs. Dealer numbers are the matrix row indices."""
    dealers = np.flatnonzero(stock_matrix.sum(axis=1) >= min_products)
    vectors = stock_matrix[dealers].astype(np.float32)
    sizes = stock_matrix[dealers].sum(axis=1)
    matches = Counter()
    for batch in np.array_split(np.arange(len(dealers)), 20):
        for row, overlap in zip(batch, vectors[batch] @ vectors.T):
            jaccard = overlap / (sizes[row] + sizes - overlap)
            jaccard[row] = 0
            candidates = np.flatnonzero(
                jaccard >= max(np.partition(jaccard, -n)[-n], threshold)
            )
            top_peers = candidates[np.argsort(-jaccard[candidates], kind="stable")[:n]]
            matches.update(
                (f"{dealers[row]:07}", f"{dealers[peer]:07}", jaccard[peer])
                for peer in top_peers
            )
    return matches


def to_dealer_part_pairs(stock_matrix: np.ndarray) -> list[tuple[str, str]]:
    return [
        (f"{dealer:07}", f"P{part}")
        for dealer, part in np.argwhere(stock_matrix).tolist()
    ]


def test_finds_all_peers_among_ten_thousand_dealers_with_shared_best_sellers(
    spark, tmp_path
):
    # Synthetic dealers and sales.
    stock_matrix = np.random.default_rng(0).random((10_000, 42)) < 0.7
    input_dir = write_tables(
        tmp_path,
        sales_ledger=[
            make_sale(*pair, None, 1) for pair in to_dealer_part_pairs(stock_matrix)
        ],
    )
    actual = bag(similar_dealers(spark, input_dir))
    expected = compute_exact_peers(stock_matrix, 5, 0.2, 20)
    missing_count = (expected - actual).total()
    unexpected_count = (actual - expected).total()
    assert (missing_count, unexpected_count) == (0, 0), f"of {expected.total()} peers"


def test_peers_are_exact_for_product_sets_with_few_or_many_best_sellers(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(similarity, "_TILE_SETS", 60)
    rng = np.random.default_rng(1)
    best_sellers = rng.random((400, 12)) < rng.random((400, 1))
    niche_mask = rng.integers(20, size=(400, 1)) == np.arange(1_200) % 20
    stock_matrix = np.hstack(
        [
            best_sellers,
            niche_mask & (rng.random((400, 1_200)) < rng.random((400, 1)) ** 2),
        ]
    )
    stock_matrix = np.vstack([stock_matrix, stock_matrix[:30]])
    dealer_parts_df = make_df(
        spark, to_dealer_part_pairs(stock_matrix), "dealer string, part_number string"
    )
    assert bag(
        find_nearest_peers(dealer_parts_df, 10, 0.15, min_products=1)
    ) == compute_exact_peers(stock_matrix, 10, 0.15, 1)


def test_lsh_candidates_scale_linearly_for_dealers_with_shared_best_sellers(
    spark, record_property
):
    stock_matrix = np.random.default_rng(0).random((2_000, 42)) < 0.7
    members_df = spark.createDataFrame(
        pa.table(dict(zip(("id", "item"), np.nonzero(stock_matrix))))
    ).repartition(4)
    small_count, large_count = (
        similarity.find_lsh_candidate_pairs(members_df.where(f"id < {n}"), 0.2).count()
        for n in (500, 2_000)
    )
    recall = compute_recall(
        stock_matrix,
        similarity.find_most_similar(members_df, 0.2, 5, exact=False).collect(),
    )
    record_property("candidates_and_hits", (small_count, large_count, recall))
    assert large_count <= 6 * small_count and recall >= 0.9


@pytest.mark.parametrize(("exact", "required"), [(True, 1), (False, 0.9)])
def test_peer_search_meets_required_recall_on_provided_dataset(
    spark, data_dir, record_property, exact, required
):
    dealer_parts = run_sql(
        data_dir / "sf0.1",
        "SELECT DISTINCT dealernumber, part_number FROM sales_ledger",
    )
    pairs_pdf = dealer_parts.to_pandas().dropna()
    pairs_pdf = pairs_pdf[
        pairs_pdf.groupby("dealernumber")["part_number"].transform("size") >= 20
    ]
    (rows, dealers), (columns, parts) = pd.factorize(
        pairs_pdf["dealernumber"]
    ), pd.factorize(pairs_pdf["part_number"])
    stock_matrix = np.zeros((len(dealers), len(parts)), bool)
    stock_matrix[rows, columns] = True
    matches = similar_dealers(spark, data_dir / "sf0.1", exact=exact).collect()
    recall = compute_recall(
        stock_matrix,
        [
            (dealers.get_loc(dealer), dealers.get_loc(peer), score)
            for dealer, peer, score in matches
        ],
    )
    record_property("hits", recall)
    assert recall >= required


def test_exact_search_matches_reference_sql(spark, data_dir, messy_dir):
    for input_dir in (data_dir / "sf0.01", messy_dir):
        assert assert_matches_definition(
            similar_dealers(spark, input_dir, exact=True),
            "exact_similar_dealers",
            input_dir,
        )


def test_dense_peer_search_runs_without_package_installed_on_executors(tmp_path):
    stock_matrix = np.random.default_rng(2).random((1_600, 42)) < 0.7
    write_tables(
        tmp_path,
        sales_ledger=[
            make_sale(*pair, "2024-01-01", 1)
            for pair in to_dealer_part_pairs(stock_matrix)
        ],
    )
    command = [
        sys.executable,
        "-c",
        NO_PACKAGE_ON_EXECUTORS_SCRIPT,
        Path(forecourt.__file__).parents[1],
    ]
    subprocess.run(
        command, cwd=tmp_path, env={**os.environ, "PYTHONPATH": ""}, check=True
    )
    assert Counter(
        pd.read_parquet(tmp_path / "peers").itertuples(index=False)
    ) == compute_exact_peers(stock_matrix, 5, 0.2, 20)
    for output_name in ("advice", "advice_of_peers"):
        assert (
            len(pd.read_parquet(tmp_path / output_name))
            == np.minimum(10, (~stock_matrix).sum(axis=1)).sum()
        )


def test_size_filter_prunes_tiles_without_missing_peers(spark, monkeypatch):
    size_ranges = [(1, 2), (3, 10), (10, 10), (11, 50), (51, 900)]
    assert candidate_tile_ranges(size_ranges, Fraction(1, 5)) == [
        [0, 2],
        [0, 3],
        [0, 3],
        [1, 4],
        [3, 4],
    ]

    monkeypatch.setattr(similarity, "_TILE_SETS", 4)
    # The product sets are nested, so each pair's similarity equals the upper bound implied by their sizes.
    stock_matrix = np.tri(60, dtype=bool)
    dealer_parts_df = make_df(
        spark, to_dealer_part_pairs(stock_matrix), "dealer string, part_number string"
    )
    assert bag(
        find_nearest_peers(dealer_parts_df, 50, 0.5, min_products=1)
    ) == compute_exact_peers(stock_matrix, 50, 0.5, 1)


def test_dealer_pairs_with_incidental_overlap_are_not_shuffled(spark):
    # Synthetic data: 1,500 dealers each sell about 40 of 500 products, and the last 20 have a close peer.
    stock_matrix = np.random.default_rng(3).random((1_500, 500)) < 0.08
    stock_matrix[-20:] |= stock_matrix[:20]
    dealer_parts_df = make_df(
        spark, to_dealer_part_pairs(stock_matrix), "dealer string, part_number string"
    )
    with shuffled(spark) as shuffle_metrics:
        actual = bag(find_nearest_peers(dealer_parts_df))
    assert (
        actual == compute_exact_peers(stock_matrix, 5, 0.2, 20) and actual.total() >= 40
    )
    assert shuffle_metrics.rows < 5 * stock_matrix.sum()


@pytest.mark.parametrize("threshold", [0.1, 1 / 3])
def test_prefix_filter_finds_all_peers_across_many_groups_steps_and_blocks(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_TILE_SETS", 70)
    for name, value in {
        "_GROUP_MEMBERS": 500,
        "_STEP_PAIRS": 300,
        "_BLOCK_SETS": 16,
    }.items():
        monkeypatch.setattr(prefixes, name, value)
    rng = np.random.default_rng(4)
    stock_matrix = rng.random((200, 150)) < rng.random((200, 1)) ** 2 * np.linspace(
        1.5, 0, 150
    )
    dealer_parts_df = make_df(
        spark, to_dealer_part_pairs(stock_matrix), "dealer string, part_number string"
    )
    expected = compute_exact_peers(stock_matrix, 150, threshold, 1)
    assert (
        bag(find_nearest_peers(dealer_parts_df, 150, threshold, min_products=1))
        == expected
    )
