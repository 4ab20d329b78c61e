"""Tests for operator memory, disk and shuffle usage on very long or highly similar texts."""

import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

import forecourt
from forecourt.llm import passages, words
from forecourt.llm.classifier import SubwordFeaturizer
from forecourt.llm.corpus import read_documents
from forecourt.llm.licenses import NOTICES, NoticeScanner
from forecourt.llm.minhash import MinHash
from forecourt.llm.mixing import materialize_mix
from forecourt.llm.queries import standard_mix
from forecourt.llm.rules import _measure_text
from forecourt.llm.simhash import SimHash, drop_near_duplicates
from forecourt.llm.suffix_array import remove_repeated_bytes
from forecourt.llm.suffix_tree import remove_copied_words
from tests.llm.samples import make_edge_case_texts, make_texts_df

PER_TEXT = {
    "simhash": SimHash().fingerprint,
    "minhash": MinHash().sketch,
    "classifier": lambda text: [
        part.tolist() for part in SubwordFeaturizer().bag(text)
    ],
    "rules": _measure_text,
    "licenses": NoticeScanner(NOTICES).scan,
}
PEAK_MEMORY_SCRIPT = """
import re, sys
from tests.llm.samples import prose
from tests.llm.test_scale import PER_TEXT

def kilobytes(name):
    return int(re.search(name + r":\\s*(\\d+)", open("/proc/self/status").read())[1])

text = f"{prose(1, 130_000)} MIT License\\n".encode() * 20
before = kilobytes("VmRSS")
PER_TEXT[sys.argv[1]](text)
print((kilobytes("VmHWM") - before) * 1024 / len(text))
"""


@pytest.mark.skipif(
    not Path("/proc/self/status").exists(), reason="reads Linux's memory figures"
)
@pytest.mark.parametrize("name", PER_TEXT)
def test_peak_memory_for_20mb_text_is_at_most_10x_input_size(name):
    repo_root = Path(forecourt.__file__).parents[1]
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", PEAK_MEMORY_SCRIPT, name], cwd=repo_root
            )
        )
        <= 10
    )


@pytest.mark.parametrize("name", PER_TEXT)
def test_results_are_independent_of_slice_size(monkeypatch, name):
    texts = [(text or "").encode()[:5_000] for _, text in make_edge_case_texts()]
    expected = list(map(PER_TEXT[name], texts))
    monkeypatch.setattr(words, "_SLICE_BYTES", 3)
    assert list(map(PER_TEXT[name], texts)) == expected


@pytest.mark.parametrize(
    ("operator", "expected"),
    [(drop_near_duplicates, 1), (lambda df: materialize_mix(df, standard_mix(df)), 2)],
)
def test_text_column_is_shuffled_once_for_deduplication_and_twice_for_mixing(
    spark, odd_corpus, capsys, operator, expected
):
    operator(read_documents(spark, odd_corpus)).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(bool(re.search(r"\btext#", columns)) for columns in exchange_inputs)
        == expected
    )


@pytest.mark.parametrize("unit", ["bytes", "words"])
def test_index_group_size_and_text_volume_are_bounded_with_many_near_duplicates(
    spark, monkeypatch, unit
):
    rng = random.Random(9)
    original = [f"{rng.getrandbits(24):x}" for _ in range(150)]
    texts = []
    for _ in range(1_500):
        edits = {
            position: f"{rng.getrandbits(24):x}"
            for position in rng.sample(range(150), 3)
        }
        texts.append(
            " ".join(
                edits.get(position, word) for position, word in enumerate(original)
            )
        )

    original_index, indexed_dfs = passages._index, []
    monkeypatch.setattr(
        passages,
        "_index",
        lambda search, df: (indexed_dfs.append(df), original_index(search, df))[1],
    )
    remove_fn, window_size = (
        (remove_repeated_bytes, 200) if unit == "bytes" else (remove_copied_words, 50)
    )
    actual = (
        remove_fn(
            make_texts_df(spark, list(enumerate(texts))),
            window_size,
            passages_per_anchor=128,
        )
        .sort("doc_id")
        .collect()
    )

    sequences = texts if unit == "bytes" else [tuple(text.split()) for text in texts]
    window_hashes = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in sequences
    ]
    hash_counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    seen = set()
    for row, doc_hashes in zip(actual, window_hashes, strict=True):
        starts = [
            start
            for start, h in enumerate(doc_hashes)
            if (hash_counts[h] > 1 if unit == "bytes" else h in seen)
        ]
        _, expected = passages.remove_spans(
            "",
            [boundary for start in starts for boundary in (start, start + window_size)],
        )
        assert row.removed == expected
        seen.update(doc_hashes)

    anchor_stats = [
        df.groupBy("anchor").agg(count("*"), F.sum(length("passage"))).collect()
        for df in indexed_dfs
    ]
    _, group_sizes, text_lengths = zip(*anchor_stats[0], *anchor_stats[1])
    assert max(group_sizes) <= 128 and sum(text_lengths) <= 4 * sum(map(len, texts))
