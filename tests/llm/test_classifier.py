import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from xxhash import xxh32_intdigest

from forecourt.llm.classifier import (
    QualityModel,
    SubwordFeaturizer,
    run_sgd,
    score_documents,
    train_classifier,
)
from forecourt.llm.corpus import read_documents, read_labels
from forecourt.llm.queries import quality_scores
from tests.llm.samples import sort_rows, junk, prose, read_rows, make_texts_df


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_recall_meets_per_class_thresholds(spark, given_corpus):
    labels = dict(read_rows(given_corpus, "doc_id", "quality", table="labels"))
    scored_rows = quality_scores(spark, given_corpus).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_all_edge_case_rows_without_leaking_held_out_labels(
    spark, odd_corpus, tmp_path
):
    scored_rows = quality_scores(spark, odd_corpus).collect()
    assert sort_rows(row[:1] for row in scored_rows) == sort_rows(
        read_rows(odd_corpus, "doc_id")
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)

    held_out = col("doc_id").isin([row.doc_id for row in scored_rows if row.held_out])
    flipped_quality = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    read_labels(spark, odd_corpus).withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = read_documents(spark, odd_corpus).select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sort_rows(quality_scores(spark, str(tmp_path)).collect()) == sort_rows(
        scored_rows
    )


def test_reloaded_model_scores_new_texts_by_mean_embedding(spark, tmp_path):
    documents_df = make_texts_df(
        spark, [(n, (junk, prose)[n % 2](n, 40)) for n in range(60)]
    )
    labels_df = spark.range(80).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("label")
    )
    trained_model = train_classifier(
        documents_df,
        labels_df,
        SubwordFeaturizer(table_bits=12),
        max_examples=20,
        min_steps=200,
    )
    trained_model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.examples == 20

    scored_df = score_documents(
        make_texts_df(spark, [(1, prose(100, 50)), (0, junk(101, 50))]), loaded_model
    )
    for label, text, score in scored_df.collect():
        mean_embedding = trained_model.embeddings[
            np.concatenate(list(trained_model.subwords.rows(text.encode())))
        ].mean(axis=0)
        exp_logits = np.exp(trained_model.output @ mean_embedding)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-3)
        assert round(score) == label


def test_scores_default_to_half_without_training_examples(spark, empty_corpus):
    assert quality_scores(spark, empty_corpus).collect() == []
    documents_df = make_texts_df(spark, [(1, "some words"), (2, None)])
    model = train_classifier(
        documents_df, documents_df.select("doc_id", lit(7).alias("label"))
    )
    assert [row.score for row in score_documents(documents_df, model).collect()] == [
        0.5,
        0.5,
    ]


def reference_bag_of_words(text: str, table_bits: int) -> dict[int, float]:
    word_hashes = [xxh32_intdigest(word.encode()) for word in text.split()]
    features = [
        xxh32_intdigest(b"\n"),
        *word_hashes,
        *(second - first for first, second in zip(word_hashes, word_hashes[1:])),
    ]
    padded_text = f" {' '.join(text.split())} " if word_hashes else ""
    for ngram in (
        padded_text[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(padded_text) - size + 1)
    ):
        features.append(
            sum(
                ord(char) * 0x01000193**power
                for power, char in enumerate(reversed(ngram))
            )
        )
    bucket_counts = Counter(
        feature * 0x9E3779B1 % 2**32 >> 32 - table_bits for feature in features
    )
    return {bucket: count / len(features) for bucket, count in bucket_counts.items()}


@pytest.mark.parametrize(
    "text", ["", "a", "so so\n語 \U0001f697", prose(1, 400)], ids=len
)
def test_features_are_unigrams_bigrams_and_char_ngrams(text):
    assert dict(
        zip(*SubwordFeaturizer(table_bits=10).bag(text.encode()))
    ) == pytest.approx(reference_bag_of_words(text, 10))


def test_sgd_step_matches_numerical_gradient():
    featurizer, first_example, second_text = (
        SubwordFeaturizer(table_bits=4, dimensions=3),
        (b"plain words", 1),
        "### $$$ junk",
    )
    weights_before = [
        weights.astype(float)
        for weights in run_sgd([first_example], 4, featurizer, 0.5, 0)
    ]
    weights_after = run_sgd(
        [first_example, (second_text.encode(), 0)], 4, featurizer, 0.5, 0
    )
    features = np.array(
        [reference_bag_of_words(second_text, 4).get(bucket, 0) for bucket in range(16)]
    )

    def compute_loss() -> float:
        logits = weights_before[1] @ (features @ weights_before[0])
        return np.log(np.exp(logits).sum()) - logits[0]

    # Step 2 of 4 uses 75% of the learning rate, divided per layer by its input's squared norm (+1 for the output layer).
    mean_embedding = features @ weights_before[0]
    for old, new, normalizer in zip(
        weights_before,
        weights_after,
        (features @ features, 1 + mean_embedding @ mean_embedding),
    ):
        for index in np.ndindex(old.shape):
            base_loss = compute_loss()
            old[index] += 1e-7
            gradient = (compute_loss() - base_loss) / 1e-7
            old[index] -= 1e-7
            assert new[index] == pytest.approx(
                old[index] - 0.5 * 0.75 * gradient / normalizer, abs=1e-5
            )
