"""Calendar month helpers. Jobs represent a month by its first day and format it as a string only on output."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_format,
    last_day,
    lit,
    make_date,
    raise_error,
    regexp_extract,
    rlike,
    rtrim,
    substring,
    trunc,
    try_to_date,
    when,
)

_MONTH_LABEL_FORMAT = "yyyy MMMM"
_YEAR_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z"
_MONTH_YEAR_PATTERN = r"\A *(0?[1-9]|1[0-2])[^0-9]+(?!0000)[0-9]{4} *\z"


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    year, month_offset = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_offset + 1, 1)


@dataclass(frozen=True)
class Period:
    """A set of inclusive month ranges. With no spans, the period is unbounded and also matches null dates."""

    spans: tuple[tuple[date, date], ...] = ()

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a month (``2024-12``) or a range (``2024-10..2024-12``). An empty string means unbounded."""
        if not text:
            return cls()
        start, separator, end = text.partition("..")
        try:
            start, end = (
                date.fromisoformat(f"{month}-01")
                for month in (start, end if separator else start)
            )
        except ValueError:
            raise ValueError(
                f"{text!r} is no period like 2024-12 or 2024-10..2024-12"
            ) from None
        if end < start:
            raise ValueError(f"The period {text} ends before it begins")
        return cls(((start, end),))

    def months(self) -> list[date]:
        months = set()
        for month, end in self.spans:
            while month <= end:
                months.add(month)
                month = add_months(month, 1)
        return sorted(months)

    def with_year_before(self) -> "Period":
        """Return this period extended with the same months of the prior year."""
        return Period(
            self.spans
            + tuple(
                (add_months(start, -12), add_months(end, -12))
                for start, end in self.spans
            )
        )

    def holds(self, day: Column) -> Column:
        """Check whether ``day`` is in the period, using range predicates that allow partition and row-group pruning."""
        predicates = [
            (day >= start) & (day < add_months(end, 1)) for start, end in self.spans
        ]
        return reduce(or_, predicates) if predicates else lit(True)

    def folder_in(self, base_dir: str) -> str:
        """Return the period's report directory under ``base_dir``, so outputs of different periods never collide."""
        span_labels = [
            f"{start:%Y-%m}" + f"..{end:%Y-%m}" * (end > start)
            for start, end in self.spans
        ]
        return f"{base_dir}/period={'+'.join(span_labels)}" if span_labels else base_dir


def month_start(day: Column | str = "calendardate") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index that increases by one each month."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: Column | str) -> Column:
    """Format a date as a report month label, such as ``2023 April``."""
    return date_format(day, _MONTH_LABEL_FORMAT)


def parse_month_label(text: Column | str) -> Column:
    """Parse a :func:`month_label` string into a date; null if invalid. Plain reports contain only the label."""
    return try_to_date(text, _MONTH_LABEL_FORMAT)


def parse_year_month(text: Column | str) -> Column:
    """Parse an objective's month, formatted exactly like ``202304``; null if invalid."""
    year = substring(text, 1, 4).try_cast("int")
    month = substring(text, 5, 2).try_cast("int")
    return when(rlike(text, lit(_YEAR_MONTH_PATTERN)), make_date(year, month, lit(1)))


def parse_month_year(text: Column | str) -> Column:
    """Parse a penetration score's month, formatted like ``04 2023``, ``4 2023`` or ``04/2023``; null if invalid."""
    year = substring(rtrim(text), -4, 4)
    month = regexp_extract(text, _MONTH_YEAR_PATTERN, 1)
    return make_date(year.try_cast("int"), month.try_cast("int"), lit(1))


def received_at() -> Column:
    """Return a sale line's arrival timestamp, raising an error if it is null. The reports do not require it."""
    return coalesce("received_at", raise_error("A sale line has no received_at")).alias(
        "received_at"
    )


def arrived_on_time(closing_day: int) -> Column:
    """Check whether a sale line was received before its month closed; null if its date is null."""
    cutoff_date = date_add(last_day("calendardate"), closing_day)
    return received_at() < cutoff_date.cast("timestamp_ntz")
