"""Strict conversions of dirty text fields: dates, flags and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of date text: one- or two-digit day and month, four-digit year.
_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"

# A decimal number with optional sign, fraction and exponent, and outer spaces.
_NUMBER_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = MONTH_FIRST) -> Column:
    """Parse slash-separated date text; anything else or an invalid calendar
    date gives NULL. ``fmt`` is ``M/d/yyyy`` (month first) or ``d/M/yyyy``."""
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, fmt))


def to_flag(c: Column | str) -> Column:
    """True exactly when the upper-cased text is ``TRUE``; never NULL."""
    return F.coalesce(F.upper(_col(c).cast("string")) == "TRUE", F.lit(False))


def is_flag(c: Column | str) -> Column:
    """Whether the text says true or false in any case; NULL for NULL."""
    return F.upper(_col(c)).isin("TRUE", "FALSE")


def is_count(c: Column | str) -> Column:
    """Whether the text is a decimal number; NULL for NULL."""
    return _col(c).rlike(_NUMBER_SHAPE)


def to_count(c: Column | str) -> Column:
    """Decimal text truncated toward zero; unreadable or missing gives 0."""
    c = _col(c).cast("string")
    as_double = F.when(c.rlike(_NUMBER_SHAPE), F.trim(c).try_cast("double"))
    return F.coalesce(as_double.try_cast("long"), F.lit(0).cast("long"))


def days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier)).cast("long")
