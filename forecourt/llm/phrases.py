"""Compute exact counts of all frequent phrases (n-grams) in a single pass over the corpus.

Each word position produces one key: that word and the words following it, up to the maximum phrase length. A phrase's
count is the number of keys that have it as a prefix.

1. Each task counts keys in one :mod:`~forecourt.llm.hat_trie` subtree per language. When the key limit is exceeded, it
   spills the entire largest subtree as one sorted, compressed run per *prefix partition* (a range of first words).
2. The runs in each partition are merged. Keys with a common prefix are then adjacent, so one scan counts phrases of
   every length. Infrequent phrases, the vast majority, are pruned here and never materialized as rows.
3. A partition that is too large for one task is merged in buckets (*shares*) and split into narrower ranges at key
   quantiles. Split points can fall at any depth, so phrases under a hot word or bigram are distributed like any
   others. The few phrases whose keys straddle a split point get a partial count from each side, which Spark sums.

Each split has a bounded fan-out, so runs stay long and compress well regardless of corpus size.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from forecourt.llm.batches import iter_row_ranges
from forecourt.llm.corpus import stored, text_bytes
from forecourt.llm.hat_trie import (
    HASH_BITS,
    HatTrie,
    SortedRun,
    to_sort_keys,
    word_hashes,
)
from forecourt.llm.runs import run_bounds, run_start_mask, single_run_mask
from forecourt.llm.words import split_words, iter_text_chunks
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n_rows

UNKNOWN_LANGUAGE = "und"

# A partition contains the keys whose word hashes fall in [low, high).
_PARTITION_KEY = ["lang", "low", "high"]
_RUN_SCHEMA = "lang string, low binary, high binary, keys long, marks array<binary>, words binary, codes binary, counts binary"
_COUNT_SCHEMA = "lang string, phrase binary, n_words int, count long"
# Spark reads up to 4,096 rows of a row group at once, and that many runs would exhaust the heap. Runs are already
# compressed, so Parquet compression is disabled.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 21),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}
# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_DELIMITERS_TO_LINE_FEEDS = bytes.maketrans(
    _PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)
)
_LINE_FEED = re.compile(b"\n")
_KEYS_PER_CHUNK = 1 << 17
# Number of keys sampled per run and per partition to estimate a partition's quantiles.
_SAMPLES_PER_RUN = 4
_SAMPLES_PER_PARTITION = 1000


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping by significance helps because high-order bytes are mostly zero."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.copy().view(dtype).ravel()


def _join_words(words: pa.Array, words_per_text: int) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.arange(0, len(words) + 1, words_per_text), words),
        b" ",
    )


def _serialize_run(run: SortedRun, rows: slice) -> dict[str, bytes]:
    """Serialize a slice of a run, restricting the vocabulary to the words used in that slice."""
    encoded = pa.array(run.codes[rows].T.ravel()).dictionary_encode()
    words = _join_words(run.words.take(encoded.dictionary), len(encoded.dictionary))[
        0
    ].as_py()
    return {
        "words": zstandard.compress(words, 1),
        "codes": _compress(encoded.indices.to_numpy()),
        "counts": _compress(run.counts[rows]),
    }


def merge_runs(serialized_runs: pa.Table) -> SortedRun:
    """Merge serialized runs into one sorted run, summing the counts of duplicate keys."""
    texts = [b"", *map(zstandard.decompress, serialized_runs["words"].to_pylist())]
    vocabularies = pc.split_pattern(pa.array(texts, pa.binary()), b" ")
    encoded = vocabularies.flatten().dictionary_encode()
    hashes = word_hashes(encoded.dictionary.to_numpy(False))
    hash_order = np.argsort(hashes, kind="stable")
    new_codes = np.argsort(hash_order).astype(np.uint32)[encoded.indices.to_numpy()]

    counts = [
        _decompress(run, np.int64) for run in serialized_runs["counts"].to_pylist()
    ]
    runs = zip(
        vocabularies.offsets.to_numpy()[1:],
        serialized_runs["codes"].to_pylist(),
        map(len, counts),
    )
    codes = np.concatenate(
        [
            new_codes[offset + _decompress(run, np.int32)].reshape(-1, n).T
            for offset, run, n in runs
        ]
    )
    # The new codes preserve hash order, so each run is still sorted and the stable sort only needs to merge them.
    order = np.argsort(to_sort_keys(codes), kind="stable")
    codes = codes[order]
    group_starts = np.flatnonzero(run_start_mask(*codes.T))
    totals = np.add.reduceat(np.concatenate(counts)[order], group_starts)
    return SortedRun(
        encoded.dictionary.take(hash_order),
        hashes[hash_order],
        codes[group_starts],
        totals,
    )


def _iter_word_chunks(
    texts: pa.Array, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield bounded chunks of lowercased words, with each word's distance in words to the next delimiter."""
    for chunk in iter_text_chunks(
        b"\n".join(texts.to_pylist()).translate(_DELIMITERS_TO_LINE_FEEDS), _LINE_FEED
    ):
        words, segment_lengths = split_words(
            pc.split_pattern(pa.array([chunk.lower()]), b"\n").flatten()
        )
        remaining = np.repeat(
            np.cumsum(segment_lengths, dtype=np.int32), segment_lengths
        ) - np.arange(len(words), dtype=np.int32)
        for start in range(0, len(words), _KEYS_PER_CHUNK):
            yield words[start : start + _KEYS_PER_CHUNK + max_words - 1], remaining[
                start : start + _KEYS_PER_CHUNK
            ]


@dataclass(frozen=True)
class PhraseCounter:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The other four fields limit task memory and do not affect results.
    """

    max_words: int = 5
    min_count: int = 100
    container_keys: int = 1 << 14
    trie_keys: int = 1 << 20
    merge_keys: int = 1 << 21
    fan_out: int = 128

    def __post_init__(self):
        if (
            min(self.max_words, self.min_count, self.container_keys, self.merge_keys)
            < 1
            or self.fan_out < 2
        ):
            raise ValueError(
                f"The settings of {self} must be positive, and the fan-out at least 2"
            )

    def count_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tries: dict[str, HatTrie] = {}
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_row_ranges(batch["content"])
        ):
            for lang in chunk["lang"].unique().to_pylist():
                for words, lengths in _iter_word_chunks(
                    chunk["content"].filter(pc.equal(chunk["lang"], lang)),
                    self.max_words,
                ):
                    tries.setdefault(
                        lang, HatTrie(self.max_words, self.container_keys)
                    ).add(words, lengths)
                    while sum(trie.size for trie in tries.values()) > self.trie_keys:
                        largest_lang = max(tries, key=lambda name: tries[name].size)
                        yield self._spill(largest_lang, tries.pop(largest_lang))
        while tries:
            yield self._spill(*tries.popitem())

    def _spill(self, lang: str, trie: HatTrie) -> pa.RecordBatch:
        bounds = np.zeros((self.fan_out + 1, self.max_words), ">u4")
        bounds[:, 0] = np.linspace(0, 1 << HASH_BITS, len(bounds))
        return self._cut(lang, trie.spill(), [bound.tobytes() for bound in bounds])

    def narrow(self, share: pa.Table) -> pa.Table:
        """Merge one bucket of an oversized partition's runs and split the result at the partition's ``cuts``."""
        partition = share.select([*_PARTITION_KEY, "cuts"]).slice(0, 1).to_pylist()[0]
        bounds = [partition["low"], *partition["cuts"], partition["high"]]
        return pa.table(self._cut(partition["lang"], merge_runs(share), bounds))

    @staticmethod
    def _cut(lang: str, run: SortedRun, bounds: list[bytes]) -> pa.RecordBatch:
        """Range-partition a run by ``bounds`` and return one serialized run per non-empty partition."""
        key_hashes = run.hashes.astype(">u4")[run.codes]
        partition_ids = np.searchsorted(
            np.array(bounds), to_sort_keys(key_hashes), side="right"
        )
        rows = []
        for start, n_keys in zip(*run_bounds(run_start_mask(partition_ids))):
            serialized = _serialize_run(run, slice(start, start + n_keys))
            step = math.ceil(n_keys / _SAMPLES_PER_RUN)
            sample_indices = [
                *range(
                    start + zlib.crc32(serialized["words"]) % step, start + n_keys, step
                ),
                start + n_keys - 1,
            ]
            low, high = bounds[partition_ids[start] - 1 : partition_ids[start] + 1]
            sample_keys = [key.tobytes() for key in key_hashes[sample_indices]]
            rows.append(
                {
                    "lang": lang,
                    "low": low,
                    "high": high,
                    "keys": n_keys,
                    "marks": sample_keys,
                    **serialized,
                }
            )
        return pa.RecordBatch.from_pylist(rows)

    def count_partition(self, serialized_runs: pa.Table) -> pa.Table:
        """Count a full partition's frequent phrases, phrases that may straddle its bounds, and total words."""
        run = merge_runs(serialized_runs)
        bounds = np.array(
            [
                np.frombuffer(serialized_runs[column][0].as_py(), ">u4")
                for column in ("low", "high")
            ]
        )
        start_mask = single_run_mask(len(run.codes))
        on_boundary = np.ones((2, len(run.codes)), bool)
        results = [
            (pa.array([b""]), np.zeros(1, np.int32), run.counts.sum(keepdims=True))
        ]
        for length, codes in enumerate(run.codes.T, start=1):
            start_mask |= run_start_mask(codes)
            on_boundary &= run.hashes[codes] == bounds[:, length - 1, None]
            group_starts = np.flatnonzero(start_mask)
            counts = np.add.reduceat(run.counts, group_starts)
            keep_mask = (codes[group_starts] != 0) & (
                (counts >= self.min_count) | on_boundary.any(axis=0)[group_starts]
            )
            phrases = _join_words(
                run.words.take(run.codes[group_starts[keep_mask], :length].ravel()),
                length,
            )
            results.append(
                (phrases, np.full(len(phrases), length, np.int32), counts[keep_mask])
            )
        table = pa.concat_tables(
            pa.table(list(columns), ["phrase", "n_words", "count"])
            for columns in results
        )
        return table.add_column(
            0, "lang", pa.repeat(serialized_runs["lang"][0], len(table))
        )


def _find_oversized_partitions(runs: DataFrame, counter: PhraseCounter) -> DataFrame:
    """Return partitions too large to merge in one task, with a bucket count (``shares``) and split points (``cuts``)."""
    sizes = runs.groupBy(*_PARTITION_KEY).agg(
        ceil(F.sum("keys") / counter.merge_keys).alias("shares")
    )
    run_samples = lookup_join(
        runs.select(*_PARTITION_KEY, "marks"),
        sizes.filter("shares > 1"),
        _PARTITION_KEY,
    )
    candidates = run_samples.select(
        *_PARTITION_KEY, "shares", explode("marks").alias("mark")
    ).filter("mark > low")
    sample = get_top_n_rows(
        candidates, _PARTITION_KEY, [xxhash64("mark")], _SAMPLES_PER_PARTITION
    )
    sorted_samples = sample.groupBy(*_PARTITION_KEY, "shares").agg(
        sort_array(collect_list("mark")).alias("marks")
    )
    # Target one third of capacity for the new partitions, so that few of them need to be split again.
    n_partitions = least(3 * col("shares"), lit(counter.fan_out))
    step = size("marks") / n_partitions
    split_points = transform(
        sequence(lit(1), n_partitions - 1),
        lambda n: get("marks", (n * step).cast("int")),
    )
    return sorted_samples.select(
        *_PARTITION_KEY, "shares", array_distinct(split_points).alias("cuts")
    )


def frequent_phrases(
    documents: DataFrame, counter: PhraseCounter = PhraseCounter()
) -> DataFrame:
    """Return each ``phrase`` per ``lang`` with ``n_words <= max_words`` and an exact ``count >= min_count``.

    ASCII letters are lowercased, and phrases never span a line break or any of ``.,;:!?``. Overlapping occurrences and
    duplicate rows are counted; ids are ignored. The empty phrase holds the total word count for its language.
    A null language becomes ``und``, and null or empty texts contribute nothing. Long texts are processed in chunks, so
    a task needs about five times the text size in memory, in addition to the trie.
    """

    def count_partition(serialized_runs: pa.Table) -> pa.Table:
        return counter.count_partition(serialized_runs)

    def merge_and_split(share: pa.Table) -> pa.Table:
        return counter.narrow(share)

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    runs = documents.select(lang, text_bytes()).mapInArrow(
        counter.count_texts, _RUN_SCHEMA
    )
    partial_counts = []
    while True:
        runs = stored(
            runs.withColumn("run_id", monotonically_increasing_id()),
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        oversized = stored(_find_oversized_partitions(runs, counter))
        mergeable_runs = lookup_join(
            runs.drop("marks"),
            oversized.select(*_PARTITION_KEY),
            _PARTITION_KEY,
            "left_anti",
        )
        partial_counts.append(
            stored(
                mergeable_runs.groupBy(*_PARTITION_KEY).applyInArrow(
                    count_partition, _COUNT_SCHEMA
                )
            )
        )
        if oversized.isEmpty():
            break
        bucket_id = pmod(xxhash64("run_id"), "shares")
        bucketed_runs = lookup_join(
            runs.drop("marks"), oversized, _PARTITION_KEY
        ).withColumn("share", bucket_id)
        runs = bucketed_runs.groupBy(*_PARTITION_KEY, "share").applyInArrow(
            merge_and_split, _RUN_SCHEMA
        )

    phrases = reduce(DataFrame.union, partial_counts).withColumn(
        "phrase", col("phrase").cast("string")
    )
    totals = phrases.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return totals.filter(col("count") >= counter.min_count)
