import math
from collections import Counter
from statistics import pvariance

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.corpus import read_documents
from forecourt.llm.mixing import (
    assign_blocks_to_shards,
    compute_document_sizes,
    sample_mix,
    sample_hypergeometric,
    materialize_mix,
    compute_source_targets,
)
from forecourt.llm.queries import source_mix
from tests.llm.samples import sort_rows, read_rows


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * rate > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(weights.pop(source) * rate, 2 * sizes[source])
    return targets


def test_each_source_meets_target_word_count(spark, corpus):
    documents = read_rows(corpus, "doc_id", "source", "text")
    rows = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in documents
    ]
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for _, source, _ in rows
    }
    targets = {
        sizes[source]: target for source, target in reference_targets(sizes).items()
    }
    mix = source_mix(spark, corpus).collect()

    assert sort_rows(row[:3] for row in mix) == sort_rows(
        (doc_id, size, sizes[source]) for doc_id, source, size in rows
    )
    for row in mix:
        assert row.target == pytest.approx(targets[row.source_size])
        assert 0 <= row.taken <= 2 * row.size
        assert (row.shard is None) == (row.taken == 0)
    for source_size, target in targets.items():
        assert sum(
            row.taken for row in mix if row.source_size == source_size
        ) == pytest.approx(target, abs=0.501)


def test_shards_contain_each_sample_once_regardless_of_partitioning(
    spark, odd_corpus, configure
):
    documents = read_documents(spark, odd_corpus)
    sizes = compute_document_sizes(documents)
    weights = spark.createDataFrame(
        pa.table({"source": ["a", "b", None, "é", "gone"], "weight": [1, 9, 3, 0, 4]})
    )
    targets = compute_source_targets(sizes, weights, share=1.2, max_epochs=3)
    mix = sample_mix(sizes, targets, block_words=100, shard_blocks=20)
    rows = mix.collect()
    sampled = [row for row in rows if row.taken]

    assert {row.source for row in sampled} == {"a", "b", None}
    assert max(row.epoch for row in sampled) == 2
    shard_sizes = Counter(row.shard for row in sampled)
    assert len(shard_sizes) > 5
    assert {(row.shard, row.position) for row in sampled} == {
        (s, p) for s, count in shard_sizes.items() for p in range(count)
    }

    mixed = materialize_mix(documents, mix).collect()
    assert set(mixed) <= set(documents.collect())
    expected = [
        (row.doc_id, row.source) for row in sampled if 2 * row.taken >= row.size
    ]
    assert sort_rows((row.doc_id, row.source) for row in mixed) == sort_rows(expected)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_mix = sample_mix(
        sizes.repartition(5), targets, block_words=100, shard_blocks=20
    )
    assert sort_rows(repartitioned_mix.collect()) == sort_rows(rows)


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (lit(number).cast("long") for number in (12, 20, 11))
    histogram_df = (
        spark.range(40_000)
        .groupBy(
            sample_hypergeometric(successes, population, draws, col("id")).alias("hits")
        )
        .count()
    )
    expected = {
        k: math.comb(12, k) * math.comb(8, 11 - k) / math.comb(20, 11)
        for k in range(3, 12)
    }
    actual = dict.fromkeys(expected, 0) | {
        k: count / 40_000 for k, count in histogram_df.collect()
    }
    assert actual == pytest.approx(expected, abs=0.008)


def test_shard_assignment_meets_exact_quotas_with_full_shuffle_variance(spark):
    quotas = {"hot": 5_000, "b": 3_000, None: 1_999, "rare": 1, "none": 0}
    quotas_df = spark.createDataFrame(
        pa.table({"source": list(quotas), "blocks": list(quotas.values())})
    )
    assignments = assign_blocks_to_shards(quotas_df, shard_blocks=100).collect()
    assert sort_rows(row[:2] for row in assignments) == sort_rows(
        (s, b) for s in quotas for b in range(quotas[s])
    )
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(100), 100)
    # Sampling 100 of 10,000 blocks, half of them from the "hot" source, gives a variance of just under 25.
    assert (
        15
        < pvariance(
            Counter(row.shard for row in assignments if row.source == "hot").values()
        )
        < 37
    )


def test_shards_are_balanced_with_thousands_of_sources(spark):
    quotas_df = spark.range(3_000).selectExpr(
        "CAST(id AS STRING) AS source", "id % 3 + 1 AS blocks"
    )
    assignments = assign_blocks_to_shards(quotas_df, shard_blocks=1_200).collect()
    assert len({row[:2] for row in assignments}) == len(assignments) == 6_000
    assert Counter(row.shard for row in assignments) == pytest.approx(
        dict.fromkeys(range(5), 1_200), abs=24
    )
