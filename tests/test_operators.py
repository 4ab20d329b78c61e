"""Test the generic operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from forecourt.operators import similarity
from forecourt.operators.apportion import apportion
from forecourt.operators.balancing import ConvergenceError, with_fitted_values
from forecourt.operators.chains import resolve_chain_ends
from forecourt.operators.discontinuity import estimate_discontinuity
from forecourt.operators.joins import (
    lookup_join,
    with_membership_flag,
    with_group_totals,
)
from forecourt.operators.ranking import (
    compute_lower_medians,
    with_running_totals,
    get_top_n_values,
    with_dense_rank,
)
from forecourt.operators.sampling import sample_stratified
from tests.builders import bag, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, id, value) rows with one hot key and one heavily repeated value."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 8 + [f"k{n}" for n in range(12)]
    return [
        (rng.choice(keys), n, rng.choice([5] * 9 + list(range(-4, 20))))
        for n in range(900)
    ]


SKEWED_SCHEMA = "key string, id int, value int"


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, [("a",), ("",), (None,)], "key string")
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, found int")
    assert bag(lookup_join(df, lookup_df, ["key"], "left")) == Counter(
        [("a", 1), ("", None), (None, None)]
    )
    assert bag(lookup_join(df, lookup_df, ["key"], nulls_match=True)) == Counter(
        [("a", 1), (None, 2)]
    )
    flagged_df = with_membership_flag(df, "known", lookup_df.union(lookup_df), ["key"])
    assert bag(flagged_df) == Counter([("a", True), ("", False), (None, False)])


def test_lookup_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    df = make_df(spark, [("a",), ("b",)], "key string")
    lookup_df = make_df(spark, [("a", 1)], "key string, found int")
    assert bag(lookup_join(df, lookup_df, ["key"], "left")) == Counter(
        [("a", 1), ("b", None)]
    )


def test_group_totals(spark, skewed):
    group_sizes = Counter(key for key, _, _ in skewed)
    result = with_group_totals(
        make_df(spark, skewed, SKEWED_SCHEMA), ["key"], size=F.count("*")
    )
    assert bag(result) == Counter((*row, group_sizes[row[0]]) for row in skewed)


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, skewed, by):
    totals, running_totals = defaultdict(int), {}
    for key, row_id, value in sorted(skewed, key=lambda row: (-row[2], row[1])):
        totals[by and key or None] += value
        running_totals[row_id] = totals[by and key or None]
    result = with_running_totals(
        make_df(spark, skewed, SKEWED_SCHEMA),
        by,
        [desc("value"), "id"],
        value=col("value"),
    )
    assert bag(result) == Counter(
        (*row, running_totals[row[1]], totals[by and row[0] or None]) for row in skewed
    )


def test_dense_rank_and_top_n_sort_nulls_first(spark):
    values = [9, 9, None, 8, 7, None, 7]
    df = make_df(spark, [(None, value) for value in values], "key string, value int")
    ranks = {None: 1, 9: 2, 8: 3, 7: 4}
    assert bag(with_dense_rank(df, ["key"], "value", "rank")) == Counter(
        (None, v, ranks[v]) for v in values
    )
    assert bag(get_top_n_values(df, ["key"], "value", 3), "value") == Counter(
        [(None,), (9,), (8,)]
    )


def test_lower_medians(spark, skewed):
    groups = defaultdict(list)
    for key, row_id, _ in skewed:
        groups[key].append(row_id // 3)
    result = compute_lower_medians(
        make_df(spark, skewed, SKEWED_SCHEMA).selectExpr("key", "id div 3 AS value"),
        ["key"],
        "value",
    )
    assert bag(result) == Counter(
        (key, median_low(values), len(values)) for key, values in groups.items()
    )


def test_apportion_preserves_totals_using_largest_remainder(spark):
    rows = [("even", name, 1) for name in "abc"] + [
        ("odd", "a", 1),
        ("odd", "b", 10**20),
        ("none", "a", 1),
    ]
    amounts_df = make_df(
        spark, [("even", 101), ("odd", 7)], "key string, amount decimal(38,0)"
    )
    weights_df = make_df(spark, rows, "key string, name string, weight decimal(38,0)")
    shares_df = apportion(weights_df, amounts_df, ["key"], col("weight"), ties=["name"])
    expected = [
        ("even", "a", 34),
        ("even", "b", 34),
        ("even", "c", 33),
        ("odd", "a", 0),
        ("odd", "b", 7),
    ]
    assert bag(shares_df, "key", "name", "share") == Counter(expected)


def test_resolves_long_merging_and_cyclic_chains(spark):
    rng = random.Random(2)
    edges = {f"r{n}": f"r{rng.randrange(130)}" for n in range(120)}
    edges |= {f"long{n}": f"long{n + 1}" for n in range(150)}
    edges |= {f"ring{n}": f"ring{(n + 1) % 37}" for n in range(37)}
    edges |= {f"a{n}": f"a{n + 1}" for n in range(70)} | {"a70": "ring20"}

    expected = []
    for node in edges:
        path = [node]
        while path[-1] in edges and edges[path[-1]] not in path:
            path.append(edges[path[-1]])
        has_cycle = path[-1] in edges
        end = min(path[path.index(edges[path[-1]]) :]) if has_cycle else path[-1]
        expected.append((node, end, None if has_cycle else len(path) - 1))
    assert bag(
        resolve_chain_ends(
            make_df(spark, list(edges.items()), "node string, target string")
        )
    ) == Counter(expected)


@pytest.mark.parametrize("threshold", [0.2, 0.55])
def test_similarity_search_is_exact_with_frequent_items_and_duplicate_sets(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_TILE_SETS", 16)
    rng = random.Random(3)
    sets = {
        n: {int(rng.paretovariate(0.5)) % 90 for _ in range(rng.randrange(2, 70))}
        for n in range(120)
    }
    sets |= {n: set(range(1, 9)) for n in range(120, 180)}

    matches = defaultdict(list)
    for set_id, peer_id in permutations([n for n in sets if len(sets[n]) >= 3], 2):
        jaccard = len(sets[set_id] & sets[peer_id]) / len(sets[set_id] | sets[peer_id])
        if jaccard >= threshold:
            matches[set_id].append((-jaccard, peer_id))
    expected = [
        (set_id, peer_id, -neg_jaccard)
        for set_id, peers in matches.items()
        for neg_jaccard, peer_id in sorted(peers)[:4]
    ]
    members_df = make_df(
        spark,
        [(n, item) for n, items in sets.items() for item in items],
        "id int, item int",
    )
    assert bag(
        similarity.find_most_similar(members_df, threshold, 4, min_items=3, exact=True)
    ) == Counter(expected)


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    items = ["bulk"] * 12 + ["pair"] * 2 + list("abcde") + [None]
    df = make_df(
        spark,
        [(n, item) for n in range(1500) for item in items],
        "stratum int, item string",
    )
    sample = bag(sample_stratified(df, ["stratum"], 5, seed=1))
    assert all(
        count <= items.count(item) and size == 20
        for (_, item, size), count in sample.items()
    )
    assert set(Counter(stratum for stratum, _, _ in sample.elements()).values()) == {5}
    for item, count in Counter(item for _, item, _ in sample.elements()).items():
        assert count == pytest.approx(1500 * items.count(item) / 4, rel=0.03, abs=80)

    assert bag(sample_stratified(df.repartition(5), ["stratum"], 5, seed=1)) == sample
    assert bag(sample_stratified(df, ["stratum"], 5, seed=2)) != sample


CELLS_SCHEMA = "table string, row string, column int, amount double"


def test_fitted_values_preserve_both_margins_on_sparsely_connected_tables(spark):
    rng = random.Random(4)
    cell_keys = [
        ("chain", f"c{n}", n + offset) for n in range(30) for offset in range(3)
    ]
    cell_keys += [
        ("islands", f"i{n}", column)
        for n in range(8)
        for column in range(n % 2 * 10, n % 2 * 10 + 3 + n % 3)
    ]
    cell_keys += [
        ("sparse", f"s{n}", column)
        for n in range(25)
        for column in rng.sample(range(20), 3)
    ]
    cells = [
        (*cell_key, 10 ** rng.uniform(-1, 4))
        for cell_key in [*cell_keys, ("single", "only", 3)]
    ]
    fitted_pdf = with_fitted_values(make_df(spark, cells, CELLS_SCHEMA)).toPandas()

    for margin in (["row"], ["table", "column"]):
        sums = fitted_pdf.groupby(margin)[["amount", "fitted"]].sum()
        np.testing.assert_allclose(sums["fitted"], sums["amount"], rtol=1e-8)
    # The fit is a product of row and column factors if and only if its log is a sum of row and column effects.
    row_keys = fitted_pdf["row"]
    column_keys = fitted_pdf["table"] + fitted_pdf["column"].astype(str)
    design_matrix = np.column_stack(
        [keys == key for keys in (row_keys, column_keys) for key in keys.unique()]
    ).astype(float)
    effects = np.linalg.lstsq(design_matrix, np.log(fitted_pdf["fitted"]))[0]
    np.testing.assert_allclose(
        design_matrix @ effects, np.log(fitted_pdf["fitted"]), atol=1e-8
    )


def test_fit_raises_when_not_converged(spark):
    cells_df = make_df(spark, [("t", "a", 1, 1.0), ("t", "a", 2, 5.0)], CELLS_SCHEMA)
    with pytest.raises(ConvergenceError):
        with_fitted_values(cells_df, max_passes=1)


def test_discontinuity_estimate_distinguishes_jump_from_slope(spark):
    rng = random.Random(5)
    rows = []
    for case, jump in (("jump", 0.3), ("smooth", 0.0)):
        for i in range(4000):
            x = rng.uniform(-1, 1)
            outcome = 2 * x + (jump + x if x > 0 else 0) + rng.gauss(0, 0.1)
            rows.append((case, i % 200, x, x > 0, outcome, 0.5))
    rows += [("one_sided", n, n / 10, True, 1.0, 0.5) for n in range(4)]
    schema = "name string, unit int, distance double, treated boolean, outcome double, bandwidth double"
    estimates = {
        row.name: row
        for row in estimate_discontinuity(
            make_df(spark, rows, schema), ["name"], "unit"
        ).collect()
    }

    assert estimates["jump"].effect == pytest.approx(0.3, abs=0.03)
    assert estimates["smooth"].effect == pytest.approx(0.0, abs=0.03)
    # For this design the standard error is 0.1 * sqrt(2 * 4.8 / 1000).
    assert estimates["jump"].standard_error == pytest.approx(0.0098, rel=0.25)
    assert estimates["one_sided"].effect is None
