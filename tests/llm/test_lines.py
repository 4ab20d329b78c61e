import re
from hashlib import sha256

import pytest

from forecourt.llm.lines import apply_bitmaps, build_keep_bitmaps
from forecourt.llm.queries import shared_line_removal
from tests.llm.samples import run_reference_sql, sort_rows, read_rows, make_texts_df


def reference_line_removal(
    rows: list[tuple], min_documents: int, min_chars: int = 1, keep_first: bool = False
) -> list[tuple]:
    """Return each row's ID, line count, dropped line count and remaining text. Earlier rows take precedence."""

    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    docs_by_line, seen, results = {}, set(), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line.setdefault(normalize(line), set()).add((doc_id, text))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            is_shared = (
                len(normalize(line)) >= min_chars
                and len(docs_by_line[normalize(line)]) >= min_documents
            )
            if not is_shared or (keep_first and normalize(line) not in seen):
                retained_lines.append(line)
            seen.add(normalize(line))
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_line_removal_matches_python_reference(spark, corpus):
    expected = [
        (*fields, sha256(cleaned_text.encode()).hexdigest())
        for *fields, cleaned_text in reference_line_removal(read_rows(corpus), 10)
    ]
    assert sort_rows(shared_line_removal(spark, corpus).collect()) == sort_rows(
        expected
    )


def test_line_removal_matches_sql_reference(spark, given_corpus):
    expected = run_reference_sql(given_corpus, "shared_line_removal")
    assert sort_rows(shared_line_removal(spark, given_corpus).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rule", [(10, 1, False), (3, 2, True), (1, 0, True)])
def test_removes_shared_lines_across_batches_and_partitions(
    spark, configure, many_partitions, rule
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (
            n,
            "\n".join(
                [f"in {k} documents" for k in range(n + 1, 13)]
                + ["Hot\r", "é", "", f"own {n}"] * 3
            ),
        )
        for n in range(30)
    ]
    documents_df = make_texts_df(spark, rows)
    cleaned_df = apply_bitmaps(
        documents_df, build_keep_bitmaps(documents_df, *rule)
    ).drop("text")
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        reference_line_removal(rows, *rule)
    )


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = ["menu" if index in (1, 191) else f"line {index}" for index in range(300)]
    bitmaps_df = build_keep_bitmaps(
        make_texts_df(spark, [(1, "\n".join(lines)), (2, "menu"), (3, "alone")]),
        min_documents=2,
    )
    assert {row.doc_key: row.keep for row in bitmaps_df.collect()} == {
        1: {0: ~2, 2: 2**63 - 1},
        2: {0: ~1},
    }
