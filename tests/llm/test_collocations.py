import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import hat_trie, phrases
from forecourt.llm.collocations import mine_collocations, score_phrases
from forecourt.llm.corpus import read_documents
from forecourt.llm.hat_trie import HatTrie, TrieNode
from forecourt.llm.phrases import PhraseCounter, frequent_phrases
from forecourt.llm.queries import top_collocations
from tests.llm.samples import run_reference_sql, sort_rows, prose, read_rows

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "head_count",
    "tail_count",
    "all_words",
    "score",
)


def reference_ngram_counts(rows, max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def reference_frequent_ngrams(rows, counter: PhraseCounter) -> list[tuple]:
    counts = reference_ngram_counts(rows, counter.max_words).items()
    return sort_rows(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= counter.min_count
    )


def reference_collocations(rows, min_count: int, percent: int = 100) -> list[tuple]:
    counts = reference_ngram_counts(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested_phrases = {
        (lang, words[start:stop])
        for (lang, words), parent_count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * parent_count >= percent * counts[lang, words[start:stop]]
    }
    scored_rows = []
    for (lang, words), count in candidates.items():
        if (lang, words) not in nested_phrases:
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                1000 * count * counts[lang, ()] // (head_count * tail_count)
                for head_count, tail_count in split_counts
            ]
            scored_rows.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *split_counts[scores.index(min(scores))],
                    counts[lang, ()],
                    min(scores),
                )
            )
    rank_by_lang, ranked_rows = Counter(), []
    for lang, *rest in sorted(
        scored_rows, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        ranked_rows.append((lang, rank_by_lang[lang], *rest))
    return sort_rows(ranked_rows)


def make_random_texts(seed: int, num_texts: int) -> list[tuple]:
    """Generate small-vocabulary texts with mixed delimiters, skewed so one bigram makes up a third of all bigrams."""
    rng = random.Random(seed)
    tokens = ["of the"] * 12 + [
        "New York",
        "a",
        "B",
        "é",
        "É",
        "\U0001f697",
        "～",
        "x\ty",
        "\0",
        ".",
        ",",
        "\r",
        "?!",
    ]
    return [
        (
            rng.choice(["en", "en", "und", "", None]),
            " ".join(rng.choices([*tokens, prose(n, 1)], k=rng.randint(0, 60))),
        )
        for n in range(num_texts)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_top_collocations_matches_python_and_sql_references(spark, corpus):
    actual = sort_rows(top_collocations(spark, corpus).collect())
    assert actual == reference_collocations(read_rows(corpus, "lang", "text"), 100)
    assert actual == sort_rows(run_reference_sql(corpus, "top_collocations"))


def test_returns_top_n_per_language_with_bigint_metrics(spark, given_corpus):
    top_df = top_collocations(spark, given_corpus, places=3)
    assert [
        dtype for name, dtype in top_df.dtypes if name not in ("lang", "phrase")
    ] == ["bigint"] * 6
    expected = reference_collocations(read_rows(given_corpus, "lang", "text"), 100)
    assert sort_rows(top_df.collect()) == [row for row in expected if row[1] <= 3]


def test_ranking_handles_edge_case_rows_and_tied_scores(spark, odd_corpus):
    actual_df = mine_collocations(
        read_documents(spark, odd_corpus), PhraseCounter(min_count=3)
    ).select(*COLUMNS)
    assert sort_rows(actual_df.collect()) == reference_collocations(
        read_rows(odd_corpus, "lang", "text"), 3
    )


@pytest.mark.parametrize("percent", [100, 40])
def test_drops_phrases_nested_in_longer_phrases(spark, percent):
    rows = [
        *make_random_texts(1, 200),
        *[("en", "one two three four five six. two three")] * 9,
    ]
    actual_df = mine_collocations(
        make_df(spark, rows), PhraseCounter(min_count=5), percent
    ).select(*COLUMNS)
    assert sort_rows(actual_df.collect()) == reference_collocations(rows, 5, percent)


def test_skewed_bigram_is_split_across_partitions_without_losing_counts(
    spark, monkeypatch
):
    counter = PhraseCounter(
        min_count=4, container_keys=16, trie_keys=300, merge_keys=400, fan_out=4
    )
    original_count_partition = PhraseCounter.count_partition

    def count_with_size_check(self, packed):
        assert sum(packed["keys"].to_pylist()) <= self.merge_keys
        return original_count_partition(self, packed)

    monkeypatch.setattr(PhraseCounter, "count_partition", count_with_size_check)
    rows = make_random_texts(2, 400)
    assert sort_rows(
        frequent_phrases(make_df(spark, rows), counter).collect()
    ) == reference_frequent_ngrams(rows, counter)


def test_counts_phrases_across_chunks_of_long_undelimited_text(spark):
    rows = [("en", " ".join(random.Random(3).choices("abc", k=300_000)))]
    counter = PhraseCounter(max_words=3)
    assert sort_rows(
        frequent_phrases(make_df(spark, rows), counter).collect()
    ) == reference_frequent_ngrams(rows, counter)


def test_hash_collisions_do_not_merge_distinct_words(monkeypatch):
    monkeypatch.setattr(hat_trie, "xxh32_intdigest", lambda word: len(word) % 3 << 29)
    rows = [("en", text) for _, text in make_random_texts(4, 100)]
    counter = PhraseCounter(min_count=1, container_keys=32, fan_out=4)
    batches = [
        pa.record_batch({"lang": [lang], "content": [text.encode()]})
        for lang, text in rows
    ]
    runs = pa.Table.from_batches(
        [*counter.count_texts(batches[:50]), *counter.count_texts(batches[50:])]
    )
    actual_counts = Counter()
    for lower_bound in runs["low"].unique():
        for row in counter.count_partition(
            runs.filter(pa.compute.equal(runs["low"], lower_bound))
        ).to_pylist():
            actual_counts[
                row["lang"], tuple(word.decode() for word in row["phrase"].split())
            ] += row["count"]
    assert actual_counts == reference_ngram_counts(rows)


def test_containers_burst_on_frequent_words_and_spill_in_hash_order():
    def iter_container_stats(node: TrieNode, depth: int = 1):
        for child in node.children:
            yield from (
                iter_container_stats(child, depth + 1)
                if isinstance(child, TrieNode)
                else [(depth, len(child))]
            )

    words = " ".join(f"of the {prose(n, 1)}" for n in range(3_000)).encode().split()
    trie = HatTrie(width=3, capacity=64)
    for offset in range(0, len(words), 500):
        trie.add(
            pa.array(words[offset : offset + 502]),
            len(words) - np.arange(offset, offset + 500),
        )
    depths, sizes = zip(*iter_container_stats(trie.root))
    assert max(depths) == 3 and max(sizes) <= 64 and sum(sizes) == trie.size

    run = trie.spill()
    vocabulary = run.words.to_pylist()
    key_hashes = run.hashes[run.codes].tolist()
    keys = [tuple(vocabulary[code] for code in codes if code) for codes in run.codes]
    assert dict(zip(keys, run.counts)) == Counter(
        tuple(words[start : start + 3]) for start in range(len(words))
    )
    assert key_hashes == sorted(key_hashes)


def test_task_spills_when_tries_reach_key_limit():
    counter = PhraseCounter(trie_keys=1_000, fan_out=2)
    batches = [
        pa.record_batch({"lang": ["en"], "content": [prose(n, 100).encode()]})
        for n in range(100)
    ]
    spills = list(counter.count_texts(batches))
    assert len(spills) >= 9 and all(
        sum(spill["keys"].to_pylist()) <= 1_100 for spill in spills
    )
    assert phrases.merge_runs(pa.Table.from_batches(spills)).counts.sum() == 10_000


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    total_words = 10**17 - 3
    head_count = 3 * 10**15 + 1
    tail_count = 7 * 10**15 + 9
    phrase_count = 2 * 10**15 + 7
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, head_count),
        ("en", "y", 1, tail_count),
        ("en", "x y", 2, phrase_count),
    ]
    scored_df = score_phrases(
        spark.createDataFrame(
            counts, "lang string, phrase string, n_words int, count long"
        )
    )
    assert [row.score for row in scored_df.collect()] == [
        1000 * phrase_count * total_words // (head_count * tail_count)
    ]
