from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.queries import repeated_byte_removal
from forecourt.llm.suffix_array import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    SuffixSorter,
    equal_windows,
    remove_repeated_bytes,
)
from tests.llm.samples import sort_rows, prose, read_rows, make_texts_df

# A small alphabet and repeated chunks produce suffixes with common prefixes longer than the cover period.
_CHUNK_STRATEGY = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=12
).map(bytes)
REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(_CHUNK_STRATEGY, st.integers(1, 90)), min_size=1, max_size=4
).map(lambda chunks: b"".join(chunk * repeats for chunk, repeats in chunks) * 2)


def reference_substring_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, byte length, remaining bytes and removed spans."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[start : start + window_size])
        for _, text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[hash(text[start : start + window_size])] > 1:
                removed_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), remaining, list(zip(boundaries[::2], boundaries[1::2])))
        )
    return results


def collect_removal_rows(result_df) -> list[tuple]:
    rows = result_df.collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, database=None, max_examples=40)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(20, 400))
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= bucket_size


@settings(deadline=None, database=None, max_examples=40)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 100))
def test_equal_window_runs_span_bucket_boundaries(text, window_size):
    window_size = min(window_size, len(text))
    starts = np.arange(len(text) - window_size + 1)
    expected = {}
    for start in starts.tolist():
        expected.setdefault(text[start : start + window_size], []).append(start)
    actual = [
        sorted(run.tolist())
        for suffixes, is_run_start, _ in equal_windows(
            np.frombuffer(text, np.uint8), starts, window_size, bucket_size=50
        )
        for run in np.split(suffixes, np.flatnonzero(is_run_start))[1:]
    ]
    assert sorted(actual) == sorted(run for run in expected.values() if len(run) > 1)


def test_removal_matches_brute_force_reference(spark, corpus):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, remaining, spans in reference_substring_removal(
            read_rows(corpus), 200
        )
    ]
    assert sort_rows(repeated_byte_removal(spark, corpus).collect()) == sort_rows(
        expected
    )


def test_matches_can_overlap_but_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "xabcdy"),
        (2, "zabcd"),
        (3, "ab"),
        (4, "cd"),
        (5, "qqqqq"),
        (6, "rrrr"),
        (7, "abc!"),
    ]
    assert collect_removal_rows(
        remove_repeated_bytes(make_texts_df(spark, rows), min_bytes=4)
    ) == [
        (1, 6, b"xy", [(1, 5)]),
        (2, 5, b"z", [(1, 5)]),
        (3, 2, b"ab", []),
        (4, 2, b"cd", []),
        (5, 5, b"", [(0, 5)]),
        (6, 4, b"rrrr", []),
        (7, 4, b"abc!", []),
    ]


def test_skewed_anchors_and_small_blocks_do_not_affect_results(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = [
        (n, f"{prose(n, 8)} {prose('common', 9 + n % 9)} {prose(n + 100, 8)}")
        for n in range(40)
    ]
    result_df = remove_repeated_bytes(
        make_texts_df(spark, rows), min_bytes=64, block_bytes=500, passages_per_anchor=1
    )
    assert collect_removal_rows(result_df) == sort_rows(
        reference_substring_removal(rows, 64)
    )
