"""Parsing of delivered text into typed values, as Spark column expressions.

All expressions stay inside the JVM (regular expressions, ``try_`` casts), so they run in
whole-stage code generation and never raise on bad input: unparseable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event day as year-month-day with dashes; month and day take one or two digits and may be
# followed by a time after a space or 'T'.
EVENT_DATE_PATTERN = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
DAY_PART_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A plain decimal number, optionally signed; no grouping commas, words or exponents.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
SPACED_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# The first number inside formatted text: optional minus, digits with optional comma grouping,
# optional decimal part ('PHP 12,345.7 (est.)' gives 12,345.7).
FIRST_NUMBER_PATTERN = r"-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?|-?[0-9]+(\.[0-9]+)?"

# Product-flag text that counts as "has the product", compared after lower-casing.
TRUTHY_FLAG_TEXT = ("1", "true", "yes", "y", "active")


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def event_date(text: Column) -> Column:
    """Parse an event day; impossible days ('2023-02-30') and other text give NULL.

    The day part is the text before the first space or 'T'; month and day take one or two digits.
    A cast reads it several times faster than a date format does.
    """
    day_part = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    return F.when(day_part.rlike(DAY_PART_PATTERN), day_part.try_cast("date"))


def decimal_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Read trimmed text as an exact decimal; grouping commas, words and empty text give NULL."""
    return F.when(text.rlike(SPACED_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def decimal_text_to_double(text: Column) -> Column:
    """Read trimmed text as a number ('7' and '7.0' are 7); anything else is NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), trimmed.try_cast("double"))


def first_number(text: Column) -> Column:
    """The first number contained in formatted text, ignoring grouping commas."""
    found = F.regexp_extract(text, FIRST_NUMBER_PATTERN, 0)
    return F.when(found != "", F.regexp_replace(found, ",", "").try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Keep finite doubles; NaN and infinities become NULL."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; infinities are kept."""
    return F.when(~F.isnan(value), value)


def missing_text_to_null(text: Column) -> Column:
    """Empty text and the exact text 'NA' are missing."""
    return F.when(~text.isin("", "NA"), text)


def is_truthy_flag(text: Column) -> Column:
    """True when a product flag's lower-cased text means the product is held."""
    return F.coalesce(F.lower(text).isin(*TRUTHY_FLAG_TEXT), F.lit(False))
