import re
from collections import Counter

import pytest

from forecourt.llm.queries import quality_rule_verdicts
from forecourt.llm.rules import (
    PROSE_POLICY,
    RULES,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    write_rule_metrics,
    rule_mask,
)
from tests.llm.samples import sort_rows, prose, read_rows, make_texts_df

# Synthetic texts that each fail exactly one rule.
FAILING_TEXTS = {
    "too_short": prose(1, 49),
    "repetitive": " ".join([prose(2, 30)] * 2),
    "symbol_heavy": prose(3, 60).replace(" ", "# ", 10),
    "odd_word_length": " ".join(prose(n, 4).replace(" ", "") for n in range(60)),
    "few_letters": " ".join(map(str, range(1_000, 1_060))),
    "shouting": prose(4, 60).upper(),
    "dominant_word": prose(5, 60).replace(" ", " buy "),
    "duplicate_lines": "\n".join([prose(6, 60), *[prose(7, 5)] * 9]),
    "bullet_list": "\n".join(f"- {prose(n, 12)}" for n in range(10, 16)),
    "trailing_off": "\n".join(f"{prose(n, 12)}…" for n in range(20, 26)),
}


def reference_measurements(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_indices = {
        i + k
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for k in range(3)
    }
    num_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def test_metrics_match_reference(spark, corpus):
    verdicts = quality_rule_verdicts(spark, corpus).collect()
    expected = [
        (doc_id, *reference_measurements(text or ""))
        for doc_id, text in read_rows(corpus)
    ]
    assert sort_rows(row[:7] for row in verdicts) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in verdicts)
    assert all(
        row.failures == rule_mask("too_short") for row in verdicts if not row.n_words
    )


def test_verdicts_match_labels_for_texts_meeting_min_length(spark, given_corpus):
    labels = dict(read_rows(given_corpus, "doc_id", "quality", table="labels"))
    verdicts = (
        quality_rule_verdicts(spark, given_corpus).filter("n_words >= 50").collect()
    )
    assert [
        row.doc_id for row in verdicts if row.kept != labels.get(row.doc_id, row.kept)
    ] == []


def test_policies_and_ablations_require_only_persisted_metrics(spark, tmp_path):
    texts = [*FAILING_TEXTS.values(), prose(8, 80), prose(9, 20).upper()]
    write_rule_metrics(
        make_texts_df(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    expected_failures = [*map(rule_mask, RULES), 0, rule_mask("too_short", "shouting")]
    assert [
        row.failures for row in metrics_df.orderBy("doc_id").collect()
    ] == expected_failures

    def get_passing_ids(policy: QualityPolicy) -> list[int]:
        return sorted(
            row.doc_id
            for row in apply_policy(metrics_df, policy).filter("kept").collect()
        )

    assert get_passing_ids(PROSE_POLICY) == [7, 8, 9, 10]
    assert get_passing_ids(QualityPolicy(9, ("shouting",))) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
    ablation = {
        row.rule: row[1:] for row in ablate_rules(metrics_df, PROSE_POLICY).collect()
    }
    assert ablation["too_short"] == (True, 2, 1, 49, rule_mask("too_short"))
    assert ablation["shouting"] == (True, 2, 1, 60, rule_mask("shouting"))
    assert ablation["trailing_off"] == (False, 1, 1, 72, rule_mask("trailing_off"))
    with pytest.raises(ValueError, match="no_such_rule"):
        rule_mask("no_such_rule")
