"""Parsing of numeric strings and handling of malformed values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_string, raise_error, trim, when

NUMBER_SCALE = 13
NUMBER_TYPE = f"decimal(28,{NUMBER_SCALE})"

_MANTISSA_PATTERN = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}([eE][+-]?0*[0-9]{{1,4}})?\z"
# Spark's cast fails on extreme exponents even when the value rounds to zero, as in 0e99 or 1e-99999.
_UNDERFLOW_PATTERN = (
    rf"\A(?=[^1-9]*[eE]|.*[eE]-0*+[0-9]{{5}}){_MANTISSA_PATTERN}[eE][+-]?[0-9]++\z"
)


def parse_number(text: Column | str) -> Column:
    """Parse a string such as ``7``, ``.61`` or ``1.5e3`` as a decimal; null if malformed or too large.

    Only spaces may surround the number. A plain cast would also accept tabs and non-ASCII digits.
    """
    trimmed = trim(text)
    number = when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast(NUMBER_TYPE))
    return coalesce(number, when(trimmed.rlike(_UNDERFLOW_PATTERN), 0))


def is_malformed(text: str, parsed_col: str) -> Column:
    """Check whether parsing failed: the column ``text`` is non-null but ``parsed_col`` is null."""
    return col(text).isNotNull() & col(parsed_col).isNull()


def raise_if_malformed(result: Column, source_columns: dict[str, str]) -> Column:
    """Return ``result``, or raise an error reporting the row's ``dealer`` and its first malformed value.

    ``source_columns`` maps each parsed column to its raw string column.
    """
    for parsed_col, raw_col in reversed(source_columns.items()):
        message = format_string(
            f"Malformed {raw_col} '%s' for dealer '%s'", raw_col, "dealer"
        )
        result = when(
            is_malformed(raw_col, parsed_col), raise_error(message)
        ).otherwise(result)
    return result
