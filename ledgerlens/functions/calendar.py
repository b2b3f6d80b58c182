"""Calendar buckets and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def day_bit(date: Column) -> Column:
    """A number with one bit set, for the date's day of the month (lowest bit: the 1st)."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(date) - 1)


def iso_week_start(date: Column) -> Column:
    """Monday of the date's ISO week."""
    return F.date_trunc("week", date).cast("date")


def iso_week_label(date: Column) -> Column:
    """ISO week-year, a space, 'W' and the two-digit ISO week: '2022 W52' for 2023-01-01."""
    year = F.extract(F.lit("YEAROFWEEK"), date)
    return F.format_string("%d W%02d", year, F.weekofyear(date))


def month_label(date: Column) -> Column:
    """Year and month as '2024-06'."""
    return F.date_format(date, "yyyy-MM")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(date).isin(1, 7)


def iso_weekday(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")
