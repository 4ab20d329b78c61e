import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from forecourt.llm.corpus import read_documents
from forecourt.llm.encoding import tokenizer_path
from forecourt.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from forecourt.llm.queries import packed_pieces
from tests.llm.samples import sort_rows, read_rows


def reference_chunks(
    corpus_dir: str, tokenizer_name: str, eos_id: int, capacity: int
) -> list[tuple]:
    """Return the document ID, start offset, token IDs and document token count of each chunk."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    texts = read_rows(corpus_dir)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in texts
    ]
    return [
        (doc_id, start, ids[start : start + capacity], len(ids))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 20
        )

    packer, fill_levels = SumOfSquaresPacker(20), [0]
    for length in random.Random(0).choices(range(1, 21), k=300):
        candidates = {
            bin_id: [*fill_levels[:bin_id], level + length, *fill_levels[bin_id + 1 :]]
            for bin_id, level in enumerate(fill_levels)
            if level + length <= 20
        }
        bin_id, offset = packer.place(length)
        assert offset == fill_levels[bin_id]
        assert (sum_of_squares(candidates[bin_id]), -offset) == min(
            (sum_of_squares(new_levels), -fill_levels[b])
            for b, new_levels in candidates.items()
        )
        fill_levels = candidates[bin_id] + [0] * (offset == 0)
    with pytest.raises(ValueError):
        packer.place(21)


def test_every_token_is_packed_once_without_gaps(spark, corpus):
    packed = packed_pieces(spark, corpus).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
            doc_tokens,
        )
        for doc_id, start, ids, doc_tokens in reference_chunks(
            corpus, "word_bpe_49k.json", 1, 2048
        )
    ]
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)

    sequences = {}
    for row in sorted(packed, key=lambda row: row.offset):
        sequences.setdefault(row.sequence_id, []).append(row)
    for chunks in sequences.values():
        *offsets, num_tokens = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and num_tokens <= 2048
    assert sum(row.length for row in packed) >= 0.95 * 2048 * len(sequences)


def test_sequences_round_trip_to_chunks_regardless_of_partitioning(spark, odd_corpus):
    documents = read_documents(spark, odd_corpus)
    eos_id = 50_256
    pad_id = 70_000

    def build_sequences(df):
        chunks_df = tokenize_pieces(
            df, tokenizer_path("byte_bpe_50k.json"), eos_id, capacity=300
        )
        return assemble_sequences(
            pack_pieces(chunks_df, lanes=3, capacity=300), pad_id, capacity=300
        ).collect()

    sequences, chunks = build_sequences(documents), []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == (row.tokens if row.tokens.bit_count() == 1 else 300)
        assert set(ids[row.tokens :]) <= {pad_id}
        chunks += [
            chunk.tolist() for chunk in np.split(ids[: row.tokens], row.offsets[1:])
        ]
    assert sorted(chunks) == sorted(
        ids
        for _, _, ids, _ in reference_chunks(
            odd_corpus, "byte_bpe_50k.json", eos_id, 300
        )
    )
    assert sort_rows(build_sequences(documents.repartition(3))) == sort_rows(sequences)
