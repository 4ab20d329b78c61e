import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.corpus import read_documents
from forecourt.llm.periodic import PeriodicRunSearch, collapse_runs, z_function
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    sort_rows,
    prose,
    read_rows,
    make_texts_df,
)


def reference_runs(words: list[str], min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each run by comparing the text with itself at every shift."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1].astype(np.int32)
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_words, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(text: str | None, min_words: int = 12) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(words, min_words)
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for index, word in enumerate(words) if index not in dropped_indices
        ),
    )


def collect_collapsed_rows(
    documents, search: PeriodicRunSearch = PeriodicRunSearch()
) -> list[tuple]:
    rows = collapse_runs(documents, search).collect()
    return sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.kept) for row in rows
    )


def make_repetitive_texts() -> list[str]:
    """Generate texts with nested repetitions, overlapping repetitions and repetitions just below the minimum length."""
    rng, fibonacci = random.Random(5), ["a", "a b"]
    while len(fibonacci[-1]) < 2_000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        fibonacci[-1],
        "x " * 11,
        "x " * 12,
        "x " * 700,
        "a b c d e f " * 2,
        "a b c d e f g a b c d e f",
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(10, 400))) for _ in range(40)]
    for period in (*range(1, 20), 31, 32, 33, 63, 64, 127, 128, 129, 300):
        lengths = rng.choices(
            [2 * period - 1, 2 * period, 2 * period + 13, 5 * period], k=3
        )
        repetitions = [
            (prose(period, period).split() * 30)[:length] for length in lengths
        ]
        texts.append(
            " ".join(
                f"{prose(rng.random(), rng.randint(0, 40))} {' '.join(repetition)}"
                for repetition in repetitions
            )
        )
    return texts


def test_runs_match_brute_force_reference(spark, corpus):
    expected = [
        (doc_id, *reference_collapse(text)) for doc_id, text in read_rows(corpus)
    ]
    assert collect_collapsed_rows(read_documents(spark, corpus)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("min_words", "tile_words"), [(12, 8192), (12, 16), (12, 50), (2, 1), (31, 8)]
)
def test_runs_are_independent_of_tile_size(spark, min_words, tile_words):
    texts = list(enumerate(make_repetitive_texts()))
    expected = [
        (doc_id, *reference_collapse(text, min_words)) for doc_id, text in texts
    ]
    assert collect_collapsed_rows(
        make_texts_df(spark, texts), PeriodicRunSearch(min_words, tile_words)
    ) == sort_rows(expected)


def test_merges_runs_spanning_many_tiles(spark):
    block = " ".join(f"w{n}" for n in range(70_000))
    text = f"start {'ha ' * 100_000}middle {block} {block} w0 w1 end"
    runs = [(1, 100_000, 1), (100_002, 140_002, 70_000)]
    assert collect_collapsed_rows(make_texts_df(spark, [(1, text)])) == [
        (1, 240_005, runs, f"start ha middle {block} end")
    ]


def test_single_repeated_word_yields_one_fragment_per_tile():
    search = PeriodicRunSearch(tile_words=256)
    batch = pa.record_batch(
        {"doc_key": [1], "text_key": [0], "content": [b"ha " * 4_096]}
    )
    tiles = list(search.explode([batch]))
    assert (
        max(
            len(tile["codes"].flatten())
            for tile in tiles
            if tile["shortest"][0].as_py() == 1
        )
        <= 1.5 * 256
    )
    assert pa.Table.from_batches(search.solve(tiles))["period"].to_pylist() == [1] * 16


def test_other_columns_pass_through(spark, odd_corpus):
    documents = read_documents(spark, odd_corpus)
    row = collapse_runs(documents).filter("doc_id = 67").first()
    assert (row.kept, row.n_words) == ("to be", 800)
    assert {
        row[name] for name in CONFLICTING_COLUMNS if name not in ("kept", "n_words")
    } == {"extra"}


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 45))
def test_z_function_returns_common_prefix_lengths(symbols, num_shifts):
    def common_prefix_length(shift: int) -> int:
        return [*(a == b for a, b in zip(symbols, symbols[shift:])), False].index(False)

    assert z_function(symbols, num_shifts) == [
        0,
        *map(common_prefix_length, range(1, num_shifts)),
    ]
