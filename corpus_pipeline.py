"""Five-stage pipeline from raw documents to the packed layout of training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last returns exactly the five ``documents`` columns. Empty input produces empty output. Each text is processed whole in
a single task, which needs up to ten times the text's size in memory; packing needs whatever the tokenizer uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from forecourt.llm.classifier import score_documents
from forecourt.llm.lines import apply_bitmaps, build_keep_bitmaps
from forecourt.llm.mixing import materialize_mix
from forecourt.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    QUALITY_THRESHOLD,
    SIMHASH,
    train_quality_model,
    standard_mix,
    standard_packing,
    standard_sequences,
)
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.stages import run_stages

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality classifier, scoring each on its own text, even if empty.

    The classifier is trained on the labelled documents in ``sf_dir``. If there are none, all rows are kept.
    Scoring ignores ids, so rows with a null id and duplicate rows are filtered like any other.
    """
    model = train_quality_model(spark, sf_dir)
    threshold = QUALITY_THRESHOLD if model.examples else 0.0
    return (
        score_documents(docs.select(*COLUMNS), model)
        .filter(col("score") >= threshold)
        .select(*COLUMNS)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, and recompute ``n_chars`` for modified texts.

    No rows are dropped, even if their text becomes empty. Rows with no removed lines, including null texts, are
    unchanged. Rows are keyed by id and text, so a null id is a valid key and duplicate rows get the same result.
    """
    docs = docs.select(*COLUMNS)
    cleaned_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, BOILERPLATE_MIN_DOCUMENTS)
    )
    cleaned_text = when(col("n_dropped") > 0, col("kept"))
    updates = {
        "text": coalesce(cleaned_text, "text"),
        "n_chars": coalesce(length(cleaned_text), "n_chars"),
    }
    return cleaned_df.withColumns(updates).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster.

    All texts without words form one cluster. Null ids sort last, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, returning each zero, one or two times under the same id.

    A null source is treated as a separate source, and texts without words are excluded. Rows with a null id and
    duplicate rows are each sampled like any other row.
    """
    docs = docs.select(*COLUMNS)
    return materialize_mix(docs, standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 tokens and return the layout.

    A document sampled twice is packed twice, and a null or empty text is packed as just the end-of-text token.
    Segments of a row with a null id also have a null id.
    """
    return standard_packing(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like :func:`pack_sequences`, but return one row per sequence, with its padded token ids."""
    return standard_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet and reading it back.

    Results are written to ``output_dir``, from which an interrupted run can resume, or by default to a new
    subdirectory of the shared directory.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)


def training_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`run`, but return training-ready token ids instead of the packing layout.

    Given the ``output_dir`` of a completed :func:`run`, it reuses the mixed documents and reruns only the packing.
    """
    return run_stages(
        spark, [*STAGES[:-1], ("sequences", fill_sequences)], sf_dir, output_dir
    )
