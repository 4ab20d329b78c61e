"""Queries that run each operator on the full ``documents`` table with production settings.

Results are intended for comparing runs, so texts and token ids are reduced to counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from forecourt.llm import minhash
from forecourt.llm.classifier import QualityModel, score_documents, train_classifier
from forecourt.llm.collocations import mine_collocations
from forecourt.llm.corpus import read_documents, read_labels
from forecourt.llm.encoding import tokenizer_path
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.lines import apply_bitmaps, build_keep_bitmaps
from forecourt.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    sample_mix,
    compute_source_targets,
)
from forecourt.llm.packing import (
    assemble_sequences,
    compute_lane_count,
    pack_pieces,
    tokenize_pieces,
)
from forecourt.llm.phrases import PhraseCounter
from forecourt.llm.rules import (
    BASE_POLICY,
    WEB_POLICY,
    ablate_rules,
    apply_policy,
    write_rule_metrics,
)
from forecourt.llm.simhash import SimHash, near_duplicate_groups
from forecourt.llm.suffix_array import remove_repeated_bytes
from forecourt.llm.suffix_tree import remove_copied_words

SIMHASH = SimHash(shingle_words=3, radius=2, seed=42)
MINHASH = minhash.MinHash(shingle_words=5, percent=85)
PHRASE_COUNTER = PhraseCounter(max_words=5, min_count=100)
QUALITY_THRESHOLD = 0.7
BOILERPLATE_MIN_DOCUMENTS = 10
SEQUENCE_TOKENS = 2048
# License phrases treated as high-confidence when matched exactly.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def _kept_sha256() -> Column:
    return sha2("kept", 256).alias("kept_sha256")


def _n_removed() -> Column:
    return aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def _is_held_out() -> Column:
    """Return a predicate selecting the 25% of ids held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the holdout set."""
    labels = (
        read_labels(spark, data_dir)
        .filter(~_is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    return train_classifier(read_documents(spark, data_dir), labels)


def standard_mix(documents: DataFrame) -> DataFrame:
    """Sample 1.5x the corpus word count, using cyclic source weights of 5, 2 and 1 and at most two epochs."""
    sizes = compute_document_sizes(documents)
    return sample_mix(
        sizes,
        compute_source_targets(
            sizes, assign_cyclic_weights(sizes, (5, 2, 1)), share=1.5, max_epochs=2
        ),
    )


def _standard_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_pieces(
        documents, tokenizer, end_id=1, capacity=SEQUENCE_TOKENS, by_word=True
    )


def standard_packing(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing layout for 2,048-token sequences, with each piece's token ids replaced by a checksum."""
    pieces = _standard_pieces(documents, tokenizer_dir)
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, compute_lane_count(documents), capacity=SEQUENCE_TOKENS)


def standard_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the token id sequences for the :func:`standard_packing` layout, padded with id 0."""
    packed = pack_pieces(
        _standard_pieces(documents, tokenizer_dir),
        compute_lane_count(documents),
        capacity=SEQUENCE_TOKENS,
    )
    return assemble_sequences(packed, pad_id=0, capacity=SEQUENCE_TOKENS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), SIMHASH)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all 200-byte substrings that occur more than once."""
    deduplicated = remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200)
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", _n_removed().alias("n_removed"), n_spans, _kept_sha256()
    )


def copied_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all 50-word sequences that appear in an earlier document."""
    deduplicated = remove_copied_words(read_documents(spark, data_dir), min_words=50)
    return deduplicated.select(
        "doc_id", "n_words", _n_removed().alias("n_removed"), _kept_sha256()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first shard and position in the mix."""
    per_document = standard_mix(read_documents(spark, data_dir)).groupBy(
        "doc_id", "size", "source_size", "target", "source", "turn"
    )
    totals = per_document.agg(
        F.sum("taken").alias("taken"), F.min(struct("shard", "position")).alias("first")
    )
    return totals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "first.shard",
        "first.position",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return standard_packing(read_documents(spark, data_dir), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_documents(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing boilerplate lines that appear in ten or more documents."""
    documents = read_documents(spark, data_dir)
    cleaned = apply_bitmaps(
        documents, build_keep_bitmaps(documents, BOILERPLATE_MIN_DOCUMENTS)
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_sha256())


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and pass/fail results under the base and web policies."""
    evaluated = apply_policy(
        write_rule_metrics(read_documents(spark, data_dir)), WEB_POLICY
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (BASE_POLICY.breaches != 0).alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_columns, base_failed, "kept", "failures", "policy_version"
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per quality rule, the failing documents and the documents and words removed by that rule alone."""
    return ablate_rules(write_rule_metrics(read_documents(spark, data_dir)), WEB_POLICY)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels (high-confidence and overall), best score, and notices with their spans."""

    def join_labels(notices_column: str) -> Column:
        return array_join(sort_array(array_distinct(col(notices_column)["label"])), ",")

    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        "notices",
    )


def top_collocations(
    spark: SparkSession, data_dir: str, places: int = 2000
) -> DataFrame:
    """Return the top collocations per language with phrase (``a``), head (``l``), tail (``r``) and total word (``n``) counts."""
    ranked = mine_collocations(
        read_documents(spark, data_dir), PHRASE_COUNTER, nested_percent=100
    )
    count_exprs = ("count AS a", "head_count AS l", "tail_count AS r", "all_words AS n")
    return ranked.filter(col("rank") <= places).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component (similarity >= 85%)."""
    groups = minhash.near_duplicate_groups(read_documents(spark, data_dir), MINHASH)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
