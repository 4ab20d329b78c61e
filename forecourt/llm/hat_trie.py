"""Count word n-grams within a single task, using a HAT-trie (Askitis and Sinha, 2007) over word ids.

A key is a fixed-width, zero-padded row of word ids. Each trie node partitions the ids into ranges, and each range
maps to a hash container of keys and their counts. A container that exceeds its capacity *bursts* into several
containers with narrower ranges, and a word that starts many of its keys gets a child node for their suffixes. The trie
is therefore deep only under frequent words, and an in-order traversal never sorts more than one container at a time.

The high 32 bits of a word id hold a hash, so all tasks sort their keys in the same order. The low 32 bits hold the
word's *code*, its index in the task's vocabulary, so ids of different words never collide.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

HASH_BITS = 31
_CODE_BITS = 32


class SortedRun(NamedTuple):
    """Keys and counts, sorted by word hash. ``codes`` index into ``words`` and ``hashes``; code 0 is padding."""

    words: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Hash each word to :data:`HASH_BITS` bits. The empty word, used as padding, hashes to 0 so it sorts first."""
    hashes = np.fromiter(
        map(xxh32_intdigest, words), np.int64, len(words)
    ) ^ xxh32_intdigest(b"")
    return hashes % (1 << HASH_BITS)


def to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative integers as an order-preserving byte string."""
    big_endian = np.ascontiguousarray(rows, rows.dtype.newbyteorder(">"))
    return big_endian.view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def _to_hashable_keys(keys: np.ndarray) -> list[bytes]:
    return (
        np.ascontiguousarray(keys)
        .view(f"V{keys.shape[1] * keys.itemsize}")
        .ravel()
        .tolist()
    )


class TrieNode:
    """Counts keys of ``width`` ids. ``children[i]`` holds the keys whose first id is in ``[lows[i], lows[i + 1])``."""

    def __init__(self, width: int, capacity: int):
        self.width, self.capacity = width, capacity
        self.lows: list[int] = [0]
        self.children: list[Counter | TrieNode] = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, keys: np.ndarray) -> None:
        keys = keys[np.argsort(keys[:, 0])]
        keys_by_child = np.split(keys, np.searchsorted(keys[:, 0], self.lows[1:]))
        # Iterate in reverse because a burst inserts children, which shifts later indices.
        for index, child_keys in reversed(list(enumerate(keys_by_child))):
            child = self.children[index]
            if isinstance(child, TrieNode):
                child.add(child_keys[:, 1:])
                continue
            child.update(_to_hashable_keys(child_keys))
            if len(child) > self.capacity:
                self.burst(index, *self._content(child))

    def burst(self, place: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Replace the child at index ``place`` with new children that partition ``keys``, each at most half full."""
        order = np.argsort(keys[:, 0])
        pivots, pivot_counts = np.unique(
            keys[order[:: max(1, self.capacity // 4)], 0], return_counts=True
        )
        frequent_ids = pivots[pivot_counts > 1]
        lows = np.unique(
            np.concatenate(
                [[self.lows[place]], pivots[1:], frequent_ids, frequent_ids + 1]
            )
        )
        children = []
        for low, rows in zip(
            lows, np.split(order, np.searchsorted(keys[order, 0], lows[1:]))
        ):
            if low in frequent_ids:
                child = TrieNode(self.width - 1, self.capacity)
                child.burst(0, keys[rows, 1:], counts[rows])
            else:
                child = Counter(
                    dict(zip(_to_hashable_keys(keys[rows]), counts[rows].tolist()))
                )
            children.append(child)
        self.lows[place : place + 1], self.children[place : place + 1] = (
            lows.tolist(),
            children,
        )

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted keys and their counts one container at a time, freeing each container after it is read."""
        while self.children:
            low, child = self.lows.pop(0), self.children.pop(0)
            if isinstance(child, TrieNode):
                yield from (
                    (np.insert(keys, 0, low, axis=1), counts)
                    for keys, counts in child.drain()
                )
            elif child:
                keys, counts = self._content(child)
                order = np.argsort(to_sort_keys(keys))
                yield keys[order], counts[order]

    def _content(self, container: Counter) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(b"".join(container), np.int64).reshape(-1, self.width)
        return keys, np.fromiter(container.values(), np.int64, len(container))


class HatTrie:
    """Counts n-grams of up to ``width`` words, with at most ``capacity`` distinct keys per container."""

    def __init__(self, width: int, capacity: int):
        self.root = TrieNode(width, capacity)
        self.size = 0
        self._codes = {b"": 0}
        self._hashes = word_hashes([b""])

    def add(self, words: pa.Array, lengths: np.ndarray) -> None:
        """For each ``i``, count the n-gram of ``lengths[i]`` words starting at ``words[i]``, truncated to ``width``."""
        dict_array = words.dictionary_encode()
        vocab = self._codes
        codes = np.array(
            [
                vocab.setdefault(word, len(vocab))
                for word in dict_array.dictionary.to_numpy(False)
            ]
        )
        self._hashes = np.append(
            self._hashes, word_hashes(list(islice(vocab, len(self._hashes), None)))
        )
        ids = (self._hashes[codes] << _CODE_BITS | codes)[dict_array.indices.to_numpy()]

        offsets = np.arange(self.root.width)
        self.root.add(
            ids.take(np.arange(len(lengths))[:, None] + offsets, mode="clip")
            * (offsets < lengths[:, None])
        )
        self.size = len(self.root)

    def spill(self) -> SortedRun:
        """Drain all keys and counts into one sorted run. The trie cannot be reused afterwards."""
        codes, counts = zip(
            *((keys.astype(np.uint32), counts) for keys, counts in self.root.drain())
        )
        words = pa.array(list(self._codes), pa.binary())
        return SortedRun(
            words, self._hashes, np.concatenate(codes), np.concatenate(counts)
        )
