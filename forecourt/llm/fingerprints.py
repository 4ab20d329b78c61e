"""Threshold-scaled sketches of texts, in DataFrame operations alone.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the range. Unlike a signature of a fixed size it
grows with its text, and whether a shingle is kept doesn't depend on the rest. So the union of two sketches is the
sketch of both texts, and a paragraph's sketch is a subset of that of any book that holds it.

A text of a few words may have no hash that low. Its lowest hash then stands in, so that unrelated short texts don't
all share the empty sketch. Such a text is recognised in its copies, but not inside a much longer text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    concat,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.corpus import WORD_PATTERN, text_or_empty

_MAX_HASH = 2**63 - 1


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. As a lambda's argument the value is worked out once, however often ``use`` refers to it."""
    return transform(array(value), use)[0]


def scaled_sketch(text: Column, scale: int = 8, shingle_words: int = 5) -> Column:
    """The sorted, distinct hashes that a text's word shingles have below the threshold, or else the lowest.

    Words compare exactly. A text with too few words is one shingle, and only one with none has an empty sketch.
    """

    def of_words(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*[get(words, start + step) for step in range(shingle_words)]),
                1,
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = when(size(words) > 0, transform(starts, shingle)).otherwise(
            array().cast("array<long>")
        )
        return sort_array(array_distinct(rescale_sketch(hashes, scale)))

    word_hashes = transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: xxhash64(word)
    )
    return _evaluate_once(word_hashes, of_words)


def rescale_sketch(sketch: Column, scale: int) -> Column:
    """The sketch that the same text has at a larger ``scale``."""

    def lowest(hashes: Column) -> Column:
        threshold = greatest(lit(_MAX_HASH // scale), array_min(hashes))
        return _evaluate_once(
            threshold, lambda highest: F.filter(hashes, lambda value: value <= highest)
        )

    return _evaluate_once(sketch, lowest)


def merge(left: Column, right: Column, scale: int = 8) -> Column:
    """The sketch of the shingles of two texts together, given their sketches at that ``scale``."""
    return sort_array(rescale_sketch(array_union(left, right), scale))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too, however much longer it is.

    A text without words gives 1 with another such text, and 0 with any other.
    """
    both_empty = (size(whole) == 0).cast("double")
    return when(
        size(part) > 0, size(array_intersect(part, whole)) / size(part)
    ).otherwise(both_empty)


def format_sketch(sketch: Column, scale: int = 8) -> Column:
    """A sketch for printing: its scale, a colon, and sixteen hexadecimal digits for each hash."""
    return concat(
        lit(f"{scale}:"),
        array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""),
    )


def fingerprint_texts(
    rows: DataFrame,
    compare_with: Sequence[str] = (),
    scale: int = 8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``text_sketch``, and for each further text column ``c`` both ``c_sketch`` and ``text_in_c``.

    The latter is the :func:`containment` of ``text`` in ``c``. Every row stands alone and nothing is shuffled, so
    equal texts get equal sketches. Null texts are empty.
    """
    columns = ["text", *compare_with]
    sketched = rows.withColumns(
        {
            f"{c}_sketch": scaled_sketch(text_or_empty(c), scale, shingle_words)
            for c in columns
        }
    )
    own = col("text_sketch")
    return sketched.withColumns(
        {f"text_in_{c}": containment(own, col(f"{c}_sketch")) for c in compare_with}
    )
