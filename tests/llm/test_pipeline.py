import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from forecourt.llm.corpus import read_documents, stored
from tests.llm.samples import sort_rows, read_rows
from tests.llm.test_lines import reference_line_removal
from tests.llm.test_simhash import reference_hamming_components, reference_fingerprint


def test_each_stage_processes_full_output_of_previous_stage(spark, given_corpus):
    documents = read_documents(spark, given_corpus)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == read_documents(spark, given_corpus).dtypes
        documents = stored(stage(spark, documents, given_corpus))
        results.append(documents.collect())
    filtered, line_deduped, near_deduped, mixed, packed = results

    labels = dict(read_rows(given_corpus, "doc_id", "quality", table="labels"))
    retained_counts = Counter(labels.get(row.doc_id) for row in filtered)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[1] >= 0.99 * label_counts[1]
        and retained_counts[0] <= 0.05 * label_counts[0]
    )

    expected = [
        (doc_id, text, len(text))
        for doc_id, _, _, text in reference_line_removal(
            [row[:2] for row in filtered], 10
        )
    ]
    assert sort_rows(
        (row.doc_id, row.text, row.n_chars) for row in line_deduped
    ) == sort_rows(expected)

    fingerprints = {row: reference_fingerprint(row.text) for row in line_deduped}
    components = reference_hamming_components(fingerprints.values(), 2)
    representatives = {
        min(components[fingerprints[row]]): row
        for row in sorted(line_deduped, reverse=True)
    }
    assert sorted(near_deduped) == sorted(representatives.values()) and len(
        near_deduped
    ) < len(line_deduped)

    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows(spark, odd_corpus, name):
    input_rows = Counter(read_rows(odd_corpus, *corpus_pipeline.COLUMNS))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, odd_corpus), odd_corpus
    )
    output_rows = Counter(map(tuple, result_df.collect()))
    id_counts = Counter(row[0] for row in output_rows.elements())
    if name == "packing":
        assert result_df.filter("start = 0").count() == input_rows.total()
    elif name == "line_dedup":
        assert (
            sorted(row[0] for row in output_rows - input_rows) == list(range(12))
            and output_rows.total() == input_rows.total()
        )
    else:
        assert set(output_rows) < set(input_rows)
        expected = {
            "quality_classifier": {50: 0, 70: 3},
            "simhash_near_dedup": {61: 0, 70: 1},
            "mix_sources": {60: 0},
        }
        assert {doc_id: id_counts[doc_id] for doc_id in expected[name]} == expected[
            name
        ]


def test_quality_filter_keeps_all_documents_without_labels(
    spark, odd_corpus, empty_corpus
):
    documents = read_documents(spark, odd_corpus)
    assert (
        corpus_pipeline.filter_quality(spark, documents, empty_corpus).count()
        == documents.count()
    )


def test_training_sequences_match_packing_layout(spark, odd_corpus, tmp_path):
    layout = corpus_pipeline.run(spark, odd_corpus, tmp_path).collect()
    sequences = corpus_pipeline.training_sequences(
        spark, odd_corpus, tmp_path
    ).collect()
    token_ids = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences}
    assert layout and set(token_ids) == {chunk.sequence_id for chunk in layout}
    for chunk in layout:
        assert (
            zlib.crc32(
                token_ids[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
            )
            == chunk.ids_crc32
        )
    assert sum(row.tokens for row in sequences) == sum(chunk.length for chunk in layout)
    assert not any(token_ids[row.sequence_id][row.tokens :].any() for row in sequences)
    assert len(list((tmp_path / "mix_sources").glob("write=*"))) == 1


def test_empty_input_produces_no_sequences(spark, empty_corpus):
    assert (
        corpus_pipeline.fill_sequences(
            spark, read_documents(spark, empty_corpus), empty_corpus
        ).collect()
        == []
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
