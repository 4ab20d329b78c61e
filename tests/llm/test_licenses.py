import re

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.licenses import NOTICES, LicenseNotice, NoticeScanner, scan_licenses
from forecourt.llm.queries import license_notices
from tests.llm.samples import sort_rows, read_rows, make_texts_df, write_corpus

BASE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def reference_base_matches(text: str) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))
    label_by_offset = {
        i: BASE_PHRASES[phrase]
        for i in range(len(words))
        for phrase in BASE_PHRASES
        if words[i : i + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(label_by_offset.values())))
    return (
        len(words),
        len(label_by_offset),
        min(label_by_offset, default=None),
        max(label_by_offset, default=None),
        labels,
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_exact_notices_match_reference_search(spark, corpus):
    actual = license_notices(spark, corpus).collect()
    expected = [
        (doc_id, *reference_base_matches(text or ""))
        for doc_id, text in read_rows(corpus)
    ]
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abé", min_size=1, max_size=4), max_size=10), st.integers(0, 3))
def test_seed_based_scan_matches_brute_force(words, max_edits):
    phrase = "ab baé a"
    spans = [(start, stop) for stop in range(len(words) + 1) for start in range(stop)]
    expected, matched_positions = [], set()
    for edits, start, stop in sorted(
        (edit_distance(phrase, " ".join(words[a:b])), a, b) for a, b in spans
    ):
        if not edits or (
            edits <= max_edits and matched_positions.isdisjoint(range(start, stop))
        ):
            matched_positions.update(range(start, stop))
            expected.append((start, " ".join(words[start:stop]), edits))
    text = " ".join(words)
    _, matches = NoticeScanner([LicenseNotice("x", phrase, max_edits)]).scan(
        text.encode()
    )
    assert [
        (word_index, text[start:stop], edits)
        for _, _, word_index, start, stop, edits, _ in matches
    ] == sorted(expected)


def test_reports_misspelled_notices_with_spans(spark):
    # The misspellings are intentional, synthetic test data.
    text = "Été: the MIT Licence, a Genral\nPubilc License, (ApacheLicense); admit license, it license. "
    text += "All rihts reserved!"
    [row] = scan_licenses(make_texts_df(spark, [(1, text)])).collect()
    assert [
        (notice.label, text[notice.start : notice.stop], notice.word, notice.edits)
        for notice in row.notices
    ] == [
        ("mit", "MIT Licence", 2, 1),
        ("apache", "ApacheLicense", 8, 1),
        ("reserved", "All rihts reserved", 13, 1),
    ]


def test_labels_scores_and_spans_match_brute_force(spark, tmp_path):
    # The notices and their intentional misspellings are synthetic test data.
    expected_by_text = {
        "// SPDX-License-Identifier: Apache-2.0": ("apache", 1),
        "# SPDX-Licence-Identifier: MIT": ("mit", 1 - 1 / 27),
        "Licensed under GPLv3 or the BSD 3-Clause License.": ("bsd,gpl", 1),
        "Photo: CC BY 4.0, al rights reserve": ("cc-by,reserved", 1),
        "Please cc by Friday": ("cc-by", 0.3),
        "The permit license ran out": ("", 0),
    }
    actual = sorted(
        license_notices(
            spark, write_corpus(tmp_path, list(enumerate(expected_by_text)))
        ).collect()
    )
    for row, (text, expected) in zip(actual, expected_by_text.items(), strict=True):
        words = re.findall("[a-z0-9]+", text.lower())
        spans = [
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        ]
        candidates = [
            (n, " ".join(span))
            for n in NOTICES
            for span in spans
            if n.verbatim in (None, *span)
        ]
        distances = [(n, edit_distance(n.phrase, span)) for n, span in candidates]
        scores = [
            (n.label, n.certainty * (1 - edits / len(n.phrase)))
            for n, edits in distances
            if edits <= n.max_edits
        ]
        reference = ",".join(sorted(dict(scores))), max(
            (score for _, score in scores), default=0
        )
        assert (row.labels, row.score) == reference == expected
        for notice in row.notices:
            matched_text = " ".join(
                re.findall("[a-z0-9]+", text[notice.start : notice.stop].lower())
            )
            assert edit_distance(notice.phrase, matched_text) == notice.edits
