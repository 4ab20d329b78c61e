"""Run a pipeline of stages over a corpus, with checkpoints so an interrupted run resumes after its last completed stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.corpus import corpus_signature, freeing_shuffles, read_documents
from forecourt.sources.store import Store, Table
from forecourt.sources.workspace import scratch_scope

_log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the named stages in order to the documents in ``input_dir`` and return the final result.

    Each result is written as Parquet to ``output_dir/<name>`` and read back as the next stage's input. A stage's
    scratch tables are deleted right after the write, so only one stage's scratch data is on disk at a time.

    A rerun with the same ``output_dir`` reuses completed stages up to the first name mismatch. If the input files
    have changed, all stages rerun. Changes to a stage's code or settings are not detected: rename it to force a rerun.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("Every stage needs a name of its own")
    store = Store(spark, output_dir)
    input_signature = corpus_signature(spark, input_dir)
    checkpoint = store.position
    completed = (
        checkpoint[1:] if checkpoint and checkpoint[0] == input_signature else []
    )

    documents = read_documents(spark, input_dir)
    for index, (name, stage) in enumerate(stages):
        if index < len(completed) and completed[index][0] == name:
            _log.info("Reusing the result of stage %s", name)
        else:
            with scratch_scope():
                result = stage(spark, documents, input_dir)
                completed[index:] = [[name, result.schema.toNullable().toDDL()]]
                with freeing_shuffles(spark), store.update(
                    [input_signature, *completed]
                ) as update:
                    update.replace(Table(*completed[index]), result)
        documents = store.read(Table(*completed[index]))
    return documents
