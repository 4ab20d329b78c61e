import pytest
from pyspark.sql.functions import col, format_string, lit
from xxhash import xxh64_intdigest

from forecourt.llm.corpus import read_documents
from forecourt.llm.fingerprints import (
    format_sketch,
    containment,
    fingerprint_texts,
    merge,
    rescale_sketch,
    scaled_sketch,
)
from tests.llm.samples import sort_rows, prose, read_rows


def reference_sketch(text: str | None, scale: int = 8) -> list[int]:
    word_hashes = [
        xxh64_intdigest(word, 42).to_bytes(8, "little")
        for word in (text or "").encode().split()
    ]
    hashes = set()
    for start in range(max(len(word_hashes) - 4, bool(word_hashes))):
        shingle_hash = 42
        for word_hash in word_hashes[start : start + 5]:
            shingle_hash = xxh64_intdigest(word_hash, shingle_hash)
        hashes.add(shingle_hash >> 1)
    return (
        sorted(value for value in hashes if value * scale < 2**63) or sorted(hashes)[:1]
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark, corpus):
    sketches_df = fingerprint_texts(read_documents(spark, corpus)).select(
        "doc_id", "text_sketch"
    )
    assert sort_rows(sketches_df.collect()) == sort_rows(
        (doc_id, reference_sketch(text)) for doc_id, text in read_rows(corpus)
    )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    paragraph = prose("paragraph", 400)
    texts = {
        "text": paragraph,
        "book": f"{prose(1, 10_000)} {paragraph} {prose(2, 10_000)}",
        "half": " ".join(paragraph.split()[:200]),
        "other": prose(3, 400),
        "missing": None,
    }
    fingerprints_df = fingerprint_texts(
        spark.range(1).withColumns({k: lit(v) for k, v in texts.items()}),
        list(texts)[1:],
    )
    row = fingerprints_df.withColumn(
        "reverse", containment(col("book_sketch"), col("text_sketch"))
    ).first()
    assert (row.text_in_book, row.text_in_other, row.text_in_missing) == (1, 0, 0)
    assert row.text_in_half == pytest.approx(0.5, abs=0.15)
    assert row.reverse == pytest.approx(400 / 20_400, abs=0.01)


def test_short_texts_match_only_their_duplicates(spark):
    text = format_string("note %d", "id")
    other = format_string("memo %d", "id")
    texts_df = spark.range(100).withColumns(
        {"text": text, "copy": text, "other": other}
    )
    rows = fingerprint_texts(texts_df, ["copy", "other"]).collect()
    assert len({tuple(row.text_sketch) for row in rows}) == 100
    assert {(row.text_in_copy, row.text_in_other) for row in rows} == {(1, 0)}


def test_merge_drops_fallback_hash_when_lower_hash_exists(spark):
    low = lit([3, 5]).cast("array<long>")
    high = lit([2**61])
    higher = lit([2**62])
    merged_df = spark.range(1).select(
        merge(high, low), merge(higher, high), merge(high, scaled_sketch(lit("")))
    )
    assert tuple(merged_df.first()) == ([3, 5], [2**61], [2**61])


def test_sketch_merge_rescale_and_format(spark):
    left, right, empty = (
        scaled_sketch(lit(text)) for text in (prose(1, 300), prose(2, 300), "")
    )
    result_cols = [
        merge(left, right),
        rescale_sketch(left, 32),
        containment(empty, empty),
        containment(empty, left),
    ]
    result_df = spark.range(1).select(*result_cols)
    expected_merged = sorted(
        reference_sketch(prose(1, 300)) + reference_sketch(prose(2, 300))
    )
    assert tuple(result_df.first()) == (
        expected_merged,
        reference_sketch(prose(1, 300), 32),
        1,
        0,
    )
    assert (
        spark.range(1).select(format_sketch(lit([255]))).first()[0]
        == "8:00000000000000FF"
    )
