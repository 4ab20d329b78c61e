"""A supervised quality classifier over subword embeddings.

As in Joulin et al., "Bag of tricks for efficient text classification" (2016), words, word bigrams and character
n-grams are hashed into an embedding table. A document is represented by the mean of its embeddings, which a softmax
layer maps to the probabilities of the two labels. Both layers are trained with stochastic gradient descent.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, xxhash64
from xxhash import xxh32_intdigest

from forecourt.llm.batches import apply_arrow_udf, iter_column_chunks
from forecourt.llm.corpus import IDENTITY_COLUMNS, identity_columns, stored, text_bytes
from forecourt.llm.words import iter_words

_NUM_LABELS = 2
_WORDS_PER_CHUNK = 1 << 15
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_END_OF_TEXT_HASH = np.array([xxh32_intdigest(b"\n")], np.uint32)


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts hashed text features and defines the shape of the embedding table they index."""

    min_chars: int = 2
    max_chars: int = 4
    table_bits: int = 18
    dimensions: int = 8

    def rows(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the embedding index of every feature, in chunks. Every text has an end-of-text feature."""
        yield self._row(_END_OF_TEXT_HASH)
        word_iter, words = iter_words(text), []
        # Chunks overlap by one word so that bigrams spanning a chunk boundary are included.
        while words := [
            *words[_WORDS_PER_CHUNK:],
            *islice(word_iter, _WORDS_PER_CHUNK + (not words)),
        ]:
            hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32)
            # Hash a bigram as the difference of its word hashes, so any repeated word maps to the same feature.
            features = [hashes[:_WORDS_PER_CHUNK], hashes[1:] - hashes[:-1]]
            padded_text = b" ".join([b"", *words[:_WORDS_PER_CHUNK], b""])
            ngram_hashes = code_points = np.frombuffer(
                padded_text.decode(errors="replace").encode("utf-32-le"), "<u4"
            )
            for length in range(1, self.max_chars + 1):
                if length >= self.min_chars:
                    features.append(ngram_hashes)
                ngram_hashes = (
                    ngram_hashes[:-1] * _ROLLING_HASH_PRIME + code_points[length:]
                )
            yield self._row(np.concatenate(features))

    def bag(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct embedding indices of a text and their relative frequencies."""
        if len(text) < 1 << self.table_bits:
            indices, counts = np.unique(
                np.concatenate(list(self.rows(text))), return_counts=True
            )
        else:
            # A long text has more features than the table has rows, so accumulate counts in a dense array.
            histogram = np.zeros(1 << self.table_bits, np.int64)
            for chunk in self.rows(text):
                np.add.at(histogram, chunk, 1)
            indices = np.flatnonzero(histogram).astype(np.uint32)
            counts = histogram[histogram > 0]
        return indices, (counts / counts.sum()).astype(np.float32)

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        return hashes * _HASH_MULTIPLIER >> np.uint32(32 - self.table_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier. Its size depends on ``subwords``, not on the training data."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray
    examples: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        row = {
            **asdict(self.subwords),
            "weights": _serialize_weights(self.embeddings, self.output),
            "examples": self.examples,
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.parquet(path).first().asDict()
        weights = row.pop("weights")
        num_examples = row.pop("examples")
        return _deserialize_model(SubwordFeaturizer(**row), weights, num_examples)


def _serialize_weights(embeddings: np.ndarray, output_weights: np.ndarray) -> bytes:
    return np.concatenate([embeddings, output_weights]).astype("<f4").tobytes()


def _deserialize_model(
    subwords: SubwordFeaturizer, weights: bytes, num_examples: int
) -> QualityModel:
    vectors = np.frombuffer(weights, "<f4").reshape(-1, subwords.dimensions)
    return QualityModel(
        subwords, vectors[:-_NUM_LABELS], vectors[-_NUM_LABELS:], num_examples
    )


def run_sgd(
    examples: Iterable[tuple[bytes, int]],
    num_steps: int,
    subwords: SubwordFeaturizer,
    learning_rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one SGD step per example with linear learning rate decay, and return the embeddings and output weights."""
    embeddings = np.zeros((1 << subwords.table_bits, subwords.dimensions), np.float32)
    output_weights = np.random.default_rng(seed).normal(
        0, subwords.dimensions**-0.5, (_NUM_LABELS, subwords.dimensions)
    )
    output_weights = output_weights.astype(np.float32)
    for step, (text, label) in enumerate(examples):
        indices, frequencies = subwords.bag(text)
        vectors = embeddings.take(indices, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(output_weights @ doc_embedding)
        error[label] -= 1
        error *= learning_rate * (1 - step / num_steps)
        # Normalise the update so the document embedding moves the same distance regardless of feature count.
        embeddings[indices] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), error @ output_weights
        )
        output_weights -= np.outer(error, doc_embedding) / (
            1 + doc_embedding @ doc_embedding
        )
    return embeddings, output_weights


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    subwords: SubwordFeaturizer = SubwordFeaturizer(),
    max_examples: int = 5_000,
    epochs: int = 1,
    min_steps: int = 3_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict ``labels`` (``doc_id``, and ``label`` 0 or 1) from document text only.

    The model is fitted in a single task on a seeded random sample of at most ``max_examples`` full texts, for
    ``epochs`` epochs, or more if needed to reach ``min_steps``. Labels that are null, out of range or have no
    matching document are ignored, and duplicate rows count once. With no valid labels, every score is 0.5.
    """
    valid_labels = labels.filter("label IN (0, 1)").select(
        col("doc_id").alias("doc_key"), col("label").cast("int")
    )
    texts = documents.filter(col("doc_id").isNotNull()).select(
        *identity_columns(), text_bytes()
    )
    matched_labels = valid_labels.distinct().join(
        texts.select("doc_key"), "doc_key", "left_semi"
    )
    sampling_hash = xxhash64(lit(seed), "doc_key")
    # At most ``max_examples`` labels are broadcast, so only the sampled texts are shuffled.
    sampled_labels = broadcast(
        matched_labels.orderBy(sampling_hash, "label").limit(max_examples)
    )
    sample_df = stored(texts.join(sampled_labels, "doc_key").distinct())
    num_examples = sample_df.count()

    epochs = max(epochs, math.ceil(min_steps / max(1, num_examples)))
    train_df = sample_df.coalesce(1).withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    )
    train_df = train_df.sortWithinPartitions(
        "epoch", xxhash64(lit(seed), "epoch", *IDENTITY_COLUMNS), "label"
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            example
            for batch in batches
            for columns in iter_column_chunks(batch.columns)
            for example in zip(*columns)
        )
        yield pa.record_batch(
            {
                "weights": [
                    _serialize_weights(
                        *run_sgd(
                            examples,
                            num_examples * epochs,
                            subwords,
                            learning_rate,
                            seed,
                        )
                    )
                ]
            }
        )

    [(weights,)] = (
        train_df.select("content", "label").mapInArrow(fit, "weights binary").collect()
    )
    return _deserialize_model(subwords, weights, num_examples)


def _score_text(subwords: SubwordFeaturizer, logits: np.ndarray, text: bytes) -> float:
    logit_sum, num_features = np.zeros(_NUM_LABELS), 0
    for indices in subwords.rows(text):
        logit_sum += logits.take(indices, axis=1).sum(axis=1, dtype=np.float64)
        num_features += len(indices)
    return float(_softmax(logit_sum / num_features)[1])


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text only. Null and empty texts are scored too.

    Ids are ignored, so duplicate rows get the same score. Long texts are processed in chunks, here and in training,
    with a memory overhead of a few tens of megabytes.
    """
    # The output layer is linear, so per-feature logits can be precomputed once and averaged for each document.
    logits = model.output @ model.embeddings.T
    return documents.withColumn(
        "score",
        apply_arrow_udf(
            partial(_score_text, model.subwords, logits), "double", text_bytes()
        ),
    )
