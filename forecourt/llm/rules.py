"""Heuristic quality rules, with results stored in a metrics table.

Texts are read once. The metrics table holds each document's metrics and a bitmask of the rules it fails.
Applying or changing a policy and running rule ablations then require only bitwise operations on that small table.
"""

import itertools
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from forecourt.llm.batches import apply_arrow_udf
from forecourt.llm.corpus import stored, text_bytes, with_struct_fields
from forecourt.llm.runs import run_start_mask, non_singleton_mask
from forecourt.llm.words import iter_words, iter_text_chunks

# Failure condition for each rule. A rule's position is its bit in persisted bitmasks, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "dominant_word": "100 * n_top_word > 30 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


def _byte_class_mask(*byte_groups: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


# Characters are classified by their first UTF-8 byte. All non-ASCII characters count as letters.
_UTF8_LEAD_BYTES = range(0xC0, 0x100)
_CHARACTER_CLASSES = {
    "word_chars": _byte_class_mask(range(0x80), _UTF8_LEAD_BYTES)
    & ~_byte_class_mask(b" \t\n\v\f\r"),
    "n_symbols": _byte_class_mask(b"#*$%&|<>"),
    "n_letters": _byte_class_mask(
        range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), _UTF8_LEAD_BYTES
    ),
    "n_capitals": _byte_class_mask(range(ord("A"), ord("Z") + 1)),
}
_CLASS_MATRIX = np.array(list(_CHARACTER_CLASSES.values()), np.int64)
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))

MEASUREMENTS = (
    *("n_words", "n_top_word", "n_repeat_words"),
    *(
        "n_lines",
        "n_dup_lines",
        "n_dup_line_words",
        "n_bullet_lines",
        "n_ellipsis_lines",
    ),
    *_CHARACTER_CLASSES,
)


def rule_mask(*rules: str) -> int:
    """Return the failure bitmask for the given rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"No such rule: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def breaches(self) -> Column:
        """The ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(rule_mask(*self.rules))


BASE_POLICY = QualityPolicy(1, ("too_short", "repetitive"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "shouting",
        "dominant_word",
    ),
)
WEB_POLICY = QualityPolicy(
    3, (*PROSE_POLICY.rules, "duplicate_lines", "bullet_list", "trailing_off")
)


def _count_repeated_words(codes: np.ndarray) -> int:
    """Count the words covered by duplicate trigrams, given an integer code for each word."""
    if len(codes) <= 3:
        return 0
    trigram_columns = (codes[:-2], codes[1:-1], codes[2:])
    order = np.lexsort(trigram_columns)
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = non_singleton_mask(
        run_start_mask(*(column[order] for column in trigram_columns))
    )
    return np.count_nonzero(np.convolve(is_duplicate, [True] * 3))


def _measure_text(text: bytes) -> dict[str, int]:
    """Compute the :data:`MEASUREMENTS` for a text. Blank lines are not counted."""
    # Encode each word as the index of its first occurrence.
    codes = np.fromiter(
        map({}.setdefault, iter_words(text), itertools.count()), np.int32
    )
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    byte_counts = sum(
        np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
        for chunk in iter_text_chunks(text)
    )
    class_counts = _CLASS_MATRIX @ byte_counts
    return {
        "n_words": len(codes),
        "n_top_word": int(np.bincount(codes).max(initial=0)),
        "n_repeat_words": _count_repeated_words(codes),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_dup_line_words": sum(
            (count - 1) * len(line.split())
            for line, count in line_counts.items()
            if count > 1
        ),
        "n_bullet_lines": sum(
            count
            for line, count in line_counts.items()
            if line.lstrip().startswith(_BULLETS)
        ),
        "n_ellipsis_lines": sum(
            count
            for line, count in line_counts.items()
            if line.rstrip().endswith(_ELLIPSES)
        ),
        **dict(zip(_CHARACTER_CLASSES, class_counts.tolist())),
    }


def write_rule_metrics(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a metrics table containing only ``doc_id``, :data:`MEASUREMENTS` and ``failures``.

    The table is written to a new Parquet directory at ``path``, or to scratch space by default. Rows are processed
    independently, so duplicates are preserved. Null or empty texts get zero for every metric and fail only
    ``too_short``. Each text is processed whole, using about five times its size in memory plus 100 bytes per distinct
    word and line.
    """
    metrics_struct = apply_arrow_udf(
        _measure_text, ", ".join(f"{name} long" for name in MEASUREMENTS), text_bytes()
    )
    failures_sql = " | ".join(
        f"IF({condition}, {rule_mask(rule)}L, 0L)" for rule, condition in RULES.items()
    )
    metrics = with_struct_fields(
        documents.select("doc_id", "text"), metrics_struct
    ).drop("text")
    rule_metrics = metrics.withColumn("failures", expr(failures_sql))
    if path is None:
        return stored(rule_metrics)
    rule_metrics.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def apply_policy(
    rule_metrics: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for documents that pass the policy, and the ``policy_version`` applied."""
    return rule_metrics.withColumns(
        {"kept": policy.breaches == 0, "policy_version": lit(policy.version)}
    )


def ablate_rules(
    rule_metrics: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Count, per rule, the documents ``failing`` it and the documents and words whose outcome depends on it alone.

    The latter would be retained if the rule were removed from the policy or, for a rule not ``in_policy``, dropped if
    it were added. ``always_with`` is the bitmask of rules that all of the failing documents fail. The input is
    pre-aggregated to one row per distinct bitmask. Empty input returns no rows.
    """
    bitmask_counts = rule_metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_bits = array(
        *[
            struct(lit(rule).alias("rule"), lit(rule_mask(rule)).alias("bit"))
            for rule in RULES
        ]
    )
    fails_rule = col("failures").bitwiseAND(col("bit")) != 0
    is_sole_failure = fails_rule & (policy.breaches.bitwiseAND(bitwise_not("bit")) == 0)
    return (
        bitmask_counts.select("*", inline(rule_bits))
        .groupBy("rule", col("rule").isin(*policy.rules).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_sole_failure, col("documents")).otherwise(0)).alias(
                "decided_documents"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_and(when(fails_rule, col("failures"))).alias("always_with"),
        )
    )
