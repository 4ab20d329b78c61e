"""Detect short license notices with fuzzy matching.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all exact seed matches. Only the few word-aligned candidate spans around them are then verified
with the ``regex`` library's fuzzy matching.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from forecourt.llm.batches import apply_arrow_udf
from forecourt.llm.corpus import text_bytes, with_struct_fields
from forecourt.llm.words import iter_text_chunks


class LicenseNotice(NamedTuple):
    """A phrase that indicates a license, and the maximum edit distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int
    # A word that must match exactly, because a single edit would turn it into a common word or another license.
    verbatim: str | None = None
    # Confidence that the phrase refers to the license. Some phrases also occur in ordinary text.
    certainty: float = 1.0


# Names and boilerplate phrases of common licenses.
NOTICES = (
    LicenseNotice("mit", "mit license", 1, "mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "apache 2 0", 0, certainty=0.6),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("gpl", "gnu gpl", 0),
    *(
        LicenseNotice(name, f"{name}v{version}", 0)
        for name in ("gpl", "lgpl", "agpl")
        for version in (2, 3)
    ),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 1, "bsd"),
    *(LicenseNotice("bsd", f"bsd {clauses} clause", 0) for clauses in (2, 3, 4)),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("isc", "isc license", 1, "isc"),
    LicenseNotice("cc", "creative commons", 1),
    LicenseNotice("cc-by", "cc by", 0, certainty=0.3),
    *(LicenseNotice("cc-by", f"cc by {version} 0", 0) for version in (2, 3, 4)),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0", 0),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
    *(
        LicenseNotice(name, f"spdx license identifier {name}", 2, name)
        for name in (
            "mit",
            "apache",
            "gpl",
            "lgpl",
            "agpl",
            "mpl",
            "epl",
            "bsd",
            "isc",
            "unlicense",
        )
    ),
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_MATCH_FIELDS = "label: string, phrase: string, word: long, start: long, stop: long, edits: int, score: double"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class NoticeScanner:
    """Finds license notices in texts after normalizing them to words with a single space on each side."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = [
            n._replace(phrase=b" ".join(_words(n.phrase.encode())).decode())
            for n in notices
        ]
        if not notices or any(
            len(notice.phrase) <= notice.max_edits for notice in self._notices
        ):
            raise ValueError(
                "Give at least one notice, and to each more characters than edits"
            )
        # Compile one pattern per edit count, so that the first to match gives the edit distance.
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits, *_ in self._notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (_, phrase, max_edits, *_) in enumerate(self._notices):
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                self._seeds.add_word(
                    phrase[start:end],
                    [*self._seeds.get(phrase[start:end], []), (notice_idx, end)],
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a text and its matched notices, ordered by position."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        n_words, matches = self._matches(normalized)
        boundary_indices = {
            word_idx
            for _, first_word, last_word, _ in matches
            for word_idx in (first_word, last_word)
        }
        words = (
            regex.finditer("[^ ]+", normalized.decode(errors="replace"))
            if boundary_indices
            else ()
        )
        spans = {
            word_idx: word.span()
            for word_idx, word in enumerate(words)
            if word_idx in boundary_indices
        }

        results, covered_words = [], set()
        for edits, first_word, last_word, notice_idx in sorted(matches):
            match_words = {
                (notice_idx, word_idx) for word_idx in range(first_word, last_word + 1)
            }
            if not edits or covered_words.isdisjoint(match_words):
                covered_words |= match_words
                label, phrase, *_, certainty = self._notices[notice_idx]
                score = certainty * (1 - edits / len(phrase))
                results.append(
                    (
                        label,
                        phrase,
                        first_word,
                        spans[first_word][0],
                        spans[last_word][1],
                        edits,
                        score,
                    )
                )
        return n_words, sorted(results, key=lambda notice: (notice[2], notice[:2]))

    def _matches(
        self, normalized: bytes
    ) -> tuple[int, list[tuple[int, int, int, int]]]:
        """Return the word count and an ``(edits, first_word, last_word, notice_idx)`` tuple for each match."""
        chunks = (b" ".join(chunk.split()) for chunk in iter_text_chunks(normalized))
        text = b" ".join([b"", *filter(None, chunks), b""]).decode(errors="replace")
        matches, first_word, prev_start = [], -1, 0
        for edits, start, end, notice_idx in sorted(
            self._verified(text), key=lambda match: match[1]
        ):
            first_word = first_word + text.count(" ", prev_start, start)
            prev_start = start
            matches.append(
                (
                    edits,
                    first_word,
                    first_word + text.count(" ", start, end),
                    notice_idx,
                )
            )
        return text.count(" ") - 1, matches

    def _candidates(self, text: str) -> set[tuple[int, int, int]]:
        """Return word-aligned candidate spans around each seed match, letting each end shift by up to ``max_edits``."""
        candidates = set()
        for last_char_idx, seed_entries in self._seeds.iter(text):
            for notice_idx, seed_end in seed_entries:
                _, phrase, max_edits, *_ = self._notices[notice_idx]
                start = last_char_idx + 1 - seed_end
                left_spaces, ends = _find_nearby_spaces(
                    text, start - 1, max_edits
                ), _find_nearby_spaces(text, start + len(phrase), max_edits)
                candidates.update(
                    (notice_idx, left + 1, end)
                    for left in left_spaces
                    for end in ends
                    if left < end
                )
        return candidates

    def _verified(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        for notice_idx, start, end in self._candidates(text):
            candidate = text[start:end]
            if self._notices[notice_idx].verbatim in (None, *candidate.split(" ")):
                edit_counts = (
                    edits
                    for edits, pattern in enumerate(self._patterns[notice_idx])
                    if pattern.fullmatch(candidate)
                )
                if (edits := next(edit_counts, None)) is not None:
                    yield edits, start, end, notice_idx


def _find_nearby_spaces(text: str, position: int, radius: int) -> list[int]:
    return [
        i
        for i in range(max(0, position - radius), min(len(text), position + radius + 1))
        if text[i] == " "
    ]


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the matches ordered by position. A null or empty text has no words or matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matches are aligned to word
    boundaries. Each match has the notice's ``label`` and ``phrase``; ``word``, the zero-based index of its first word;
    ``start`` and ``stop``, code point offsets into the original text; ``edits``, the edit distance; and ``score``, the
    notice's certainty discounted by the edit distance.

    All exact matches are reported. A fuzzy match is dropped if it overlaps a closer or earlier match of the same
    notice. Rows are scanned independently, regardless of id. A long text can use up to ten times its size in memory.
    """
    scanner = NoticeScanner(notices)
    return with_struct_fields(
        documents,
        apply_arrow_udf(
            scanner.scan,
            f"n_words long, notices array<struct<{_MATCH_FIELDS}>>",
            text_bytes(),
        ),
    )
