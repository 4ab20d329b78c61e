"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from forecourt.llm.corpus import stored
from forecourt.llm.phrases import PhraseCounter, frequent_phrases
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_row_number

_PHRASE_KEY = ["lang", "phrase"]


def _widen_count(count_col: str) -> Column:
    """Cast a count to a decimal wide enough to keep this module's products exact for up to 10^17 words."""
    return col(count_col).cast("decimal(38,0)")


def _subphrase(num_words: Column) -> Column:
    """Return ``num_words`` words from the start of ``phrase``, or from its end if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases for which a single containing phrase accounts for at least ``nested_percent`` of the count.

    A phrase occurs at least as often as any phrase containing it, so only phrases one word longer need checking.
    """
    subphrases = array(_subphrase(col("n_words") - 1), _subphrase(1 - col("n_words")))
    nested_df = candidates.filter("n_words > 2").select(
        "lang", explode(subphrases).alias("phrase"), "count"
    )
    max_parent_counts = nested_df.groupBy(*_PHRASE_KEY).agg(
        F.max("count").alias("around")
    )
    is_standalone = col("around").isNull() | (
        _widen_count("around") * 100 < _widen_count("count") * nested_percent
    )
    return (
        candidates.join(max_parent_counts, _PHRASE_KEY, "left")
        .filter(is_standalone)
        .drop("around")
    )


def score_phrases(phrase_counts: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in the output of :func:`~forecourt.llm.phrases.frequent_phrases`.

    Each split point (``cut``) divides a phrase into a head and a tail, whose expected count under independence is
    ``head_count * tail_count / all_words``. ``score`` is ``1000 * count / expected``, rounded down. The lowest-scoring
    split is used, with ties going to the first, so a phrase scores high only if the association is strong at every split.
    """
    splits = _drop_nested_phrases(
        phrase_counts.filter("n_words > 1"), nested_percent
    ).withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    splits = splits.withColumns(
        {
            "head": _subphrase(col("cut")),
            "tail": _subphrase(col("cut") - col("n_words")),
        }
    )
    for side in ("head", "tail"):
        splits = lookup_join(
            splits,
            phrase_counts.selectExpr(
                "lang", f"phrase AS {side}", f"count AS {side}_count"
            ),
            ["lang", side],
        )
    splits = lookup_join(
        splits,
        phrase_counts.filter("n_words = 0").selectExpr("lang", "count AS all_words"),
        ["lang"],
    )

    observed = _widen_count("count") * _widen_count("all_words")
    expected = _widen_count("head_count") * _widen_count("tail_count")
    score = call_function("div", observed * 1000, expected)
    weakest_split = F.min(
        struct(score.alias("score"), "cut", "head_count", "tail_count")
    ).alias("weakest")
    group_cols = [*_PHRASE_KEY, "n_words", "count", "all_words"]
    return (
        splits.groupBy(*group_cols).agg(weakest_split).select(*group_cols, "weakest.*")
    )


def mine_collocations(
    documents: DataFrame,
    counter: PhraseCounter = PhraseCounter(),
    nested_percent: int = 100,
) -> DataFrame:
    """Return all collocations in the documents, scored by :func:`score_phrases`, with a per-language ``rank``.

    Score ties are broken by higher count, then by UTF-8 phrase order. Ranking is distributed, so no single task
    processes a whole language. See :func:`~forecourt.llm.phrases.frequent_phrases` for how nulls, duplicate rows and
    long texts are counted. Only ``text`` and ``lang`` are read; other input columns are not passed through.
    """
    scored_df = stored(
        score_phrases(stored(frequent_phrases(documents, counter)), nested_percent)
    )
    return with_row_number(
        scored_df, ["lang"], [desc("score"), desc("count"), "phrase"], "rank"
    )
