"""Exact arithmetic on monetary amounts.

Spark silently reduces a decimal's scale when the result precision would exceed 38 digits. These helpers work
in integer cents to avoid that precision loss.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

MONEY_TYPE = "decimal(28,2)"
PAYOUT_TYPE = "decimal(38,17)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"

_LOW_DIGITS_MODULUS = 10**9


def to_cents(dollars: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (dollars * 100).cast(WHOLE_NUMBER_TYPE)


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(28,0)") * lit(Decimal("0.01"))).cast(MONEY_TYPE)


def line_value_cents() -> Column:
    """Return the value of a sale line in cents, which always fits in 64 bits."""
    return (col("value") * 100).cast("bigint")


def sum_value(times: Column | int = 1) -> Column:
    """Sum the ``value`` of sale lines exactly, weighted by ``times``; null if no line contributes.

    Lines with a null ``times`` are skipped. Spark sums high-precision decimals with ``BigDecimal``, which costs
    more than the rest of a ledger scan, so the high and low digits of the cents are summed as two 64-bit integers.
    Neither sum can overflow until a group's gross volume reaches 90 quadrillion dollars.
    """
    cents = line_value_cents()
    high_sum = F.sum(call_function("div", cents, lit(_LOW_DIGITS_MODULUS)) * times)
    low_sum = F.sum(cents % _LOW_DIGITS_MODULUS * times)
    return from_cents(high_sum.cast("decimal(19,0)") * _LOW_DIGITS_MODULUS + low_sum)


def sum_value_where(condition: Column) -> Column:
    """Sum the ``value`` of the sale lines matching ``condition``; 0 if none match."""
    return coalesce_zero(sum_value(when(condition, 1)))


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def whole_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers of any precision exactly, truncating toward zero."""
    dividend = dividend.cast(WHOLE_NUMBER_TYPE)
    return ((dividend - dividend % divisor) / divisor).cast(WHOLE_NUMBER_TYPE)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive integer exactly, rounding half away from zero."""
    dividend = dividend.cast(WHOLE_NUMBER_TYPE)
    divisor = divisor.cast(WHOLE_NUMBER_TYPE)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return whole_quotient(dividend * 2 + rounding_offset, divisor * 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division may keep only six decimal places. Never returns negative zero."""
    return numerator.cast("double") / denominator.cast("double") + 0.0
