import pytest

from forecourt.llm.corpus import stored
from forecourt.llm.stages import run_stages
from forecourt.sources import files
from tests.llm.samples import write_corpus

TEXTS = [(doc_id, "some text") for doc_id in range(5)]


class StageRecorder:
    """Builds stages that each drop one document and records which stages run."""

    def __init__(self):
        self.ran = []
        self.scratch_files = []
        self.stop_at = None

    def stages(self, *doc_ids: int) -> list[tuple]:
        return [(f"without_{doc_id}", self._without(doc_id)) for doc_id in doc_ids]

    def _without(self, doc_id: int):
        def stage(spark, documents, corpus_dir):
            if doc_id == self.stop_at:
                raise InterruptedError
            self.ran.append(doc_id)
            filtered_df = stored(documents.filter(f"doc_id != {doc_id}"))
            self.scratch_files += filtered_df.inputFiles()
            return filtered_df

        return stage


def ids(documents) -> list[int]:
    return sorted(row.doc_id for row in documents.collect())


def test_interrupted_run_resumes_after_last_completed_stage_and_deletes_scratch_files(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, TEXTS)
    recorder = StageRecorder()
    recorder.stop_at = 1
    with pytest.raises(InterruptedError):
        run_stages(spark, recorder.stages(0, 1, 2), corpus_dir, tmp_path / "out")
    recorder.stop_at = None
    for _ in range(2):
        assert ids(
            run_stages(spark, recorder.stages(0, 1, 2), corpus_dir, tmp_path / "out")
        ) == [3, 4]
    assert recorder.ran == [0, 1, 2]
    assert recorder.scratch_files and not any(
        files.exists(spark, file) for file in recorder.scratch_files
    )


def test_changed_stage_or_input_invalidates_checkpoints(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS)
    recorder = StageRecorder()
    run_stages(spark, recorder.stages(0, 1, 2), corpus_dir, tmp_path / "out")
    assert ids(
        run_stages(spark, recorder.stages(0, 3, 2), corpus_dir, tmp_path / "out")
    ) == [1, 4]
    write_corpus(tmp_path, [*TEXTS, (9, None)])
    assert ids(run_stages(spark, recorder.stages(0), corpus_dir, tmp_path / "out")) == [
        1,
        2,
        3,
        4,
        9,
    ]
    assert recorder.ran == [0, 1, 2, 3, 2, 0]


def test_rejects_duplicate_stage_names(spark, empty_corpus):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, StageRecorder().stages(1, 1), empty_corpus)
