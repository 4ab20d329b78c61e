"""Tokenize documents and pack them into fixed-length training sequences.

Packing uses the online sum-of-squares rule of Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006):
each piece goes to the fill level that minimizes the sum of squared counts of partially filled bins per level. This
keeps a few bins open at many levels, so later pieces often fit exactly.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forecourt.llm.corpus import unused_column_name, text_bytes
from forecourt.llm.encoding import TOKEN_ID_DTYPE, Encoder, WordEncoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECE_ARROW_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)
_NO_WINDOW_SENTINEL = 1 << 30


def _tokenize(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = (WordEncoder if by_word else Encoder)(definition.value)
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded in encoder.encode(batch["content"]):
            pieces = []
            for token_bytes, doc_id in zip(encoded.to_pylist(), doc_ids):
                token_ids = np.frombuffer(token_bytes + eos_bytes, TOKEN_ID_DTYPE)
                for start in range(0, len(token_ids), capacity):
                    piece = token_ids[start : start + capacity]
                    pieces.append(
                        (doc_id, start, len(piece), len(token_ids), piece.tobytes())
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_ARROW_TYPE))


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces only where the tokens exceed ``capacity``.

    A piece has only ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers).
    A null or empty text yields just ``end_id``, and duplicate rows yield duplicate pieces. ``by_word`` produces the
    same ids many times faster for tokenizers that are compatible with :class:`WordEncoder`.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    return texts.mapInArrow(
        partial(_tokenize, definition, capacity, end_id, by_word), _PIECE_SCHEMA
    )


class SumOfSquaresPacker:
    """Online bin packer for one stream of pieces. Tracks partially filled bins (context windows) by fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._windows: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or enters each level. Empty and full bins are not counted.
        self._leaving = np.array([0] + [_NO_WINDOW_SENTINEL] * capacity, np.int32)
        self._entering = np.array([1] * capacity + [0], np.int32)

    def place(self, length: int) -> tuple[int, int]:
        """Assign the next piece to a bin and return the bin id and offset. Ties go to the highest fill level."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a window of {self._capacity}"
            )
        max_level = self._capacity - length
        level = max_level - int(
            (self._leaving[: max_level + 1] + self._entering[length:])[::-1].argmin()
        )
        if level:
            bin_id = self._windows[level].pop()
            self._recount(level)
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._windows[level + length].append(bin_id)
            self._recount(level + length)
        return bin_id, level

    def _recount(self, level: int) -> None:
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW_SENTINEL
        self._entering[level] = 1 + 2 * count


def _pack_lanes(
    capacity: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack pieces that are sorted by lane. The last column holds the lane and is overwritten with the sequence id."""
    current_lane, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for lane, length in zip(
            batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
        ):
            if lane != current_lane:
                current_lane = lane
                packer = SumOfSquaresPacker(capacity)
            bin_id, offset = packer.place(length)
            sequence_ids.append(bin_id * lanes + lane)
            offsets.append(offset)
        packed = batch.set_column(
            batch.num_columns - 1, "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield packed.append_column("offset", pa.array(offsets, pa.int64()))


def pack_pieces(
    pieces: DataFrame, lanes: int, capacity: int = 2048, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` columns.

    Pieces are hash-partitioned into ``lanes`` independent streams, each packed in a seeded random order, so the result
    doesn't depend on input partitioning or retries. Sequence ids are unique but not consecutive. Other columns are
    shuffled along with the pieces, so drop ``ids`` first if only the layout is needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_key = ["doc_id", "start", "length"]
    bucketed = pieces.withColumn(
        "sequence_id", pmod(xxhash64(lit(seed), *piece_key), lit(lanes))
    )
    # Salt the sort key with a row number so that duplicate pieces don't sort together and get packed side by side.
    salt_col = unused_column_name(bucketed)
    salted = bucketed.repartition(lanes, "sequence_id").withColumn(
        salt_col, xxhash64("*")
    )
    salted = salted.withColumn(
        salt_col,
        row_number().over(
            Window.partitionBy("sequence_id", *piece_key).orderBy(salt_col)
        ),
    )
    ordered = salted.sortWithinPartitions(
        "sequence_id", xxhash64(lit(seed), salt_col, *piece_key)
    ).drop(salt_col)
    return ordered.mapInArrow(
        partial(_pack_lanes, capacity, lanes),
        StructType(list(bucketed.schema)).add("offset", "long"),
    )


def compute_lane_count(documents: DataFrame, documents_per_lane: int = 25_000) -> int:
    """Return the number of lanes to pack in parallel. Each ends with some unfilled bins, so longer lanes pad less."""
    return max(1, math.ceil(documents.count() / documents_per_lane))


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its unpadded length in ``tokens``, its piece ``offsets`` and its ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), pieces
    )
    pad_length = (
        when(bit_count("tokens") > 1, capacity - col("tokens")).otherwise(0).cast("int")
    )
    tokens_hex = array_join(transform("pieces.ids", F.hex), "")
    padding_hex = repeat(
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length
    )
    token_ids = unhex(concat(tokens_hex, padding_hex))
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )
