"""Strict parsers for text fields.

Spark's own casts are lenient in ways the feeds must not be: ``'NaN'`` casts
to a double, ``'2024-1-5'`` and ``'2024'`` cast to dates.  Each parser first
checks the text against the accepted shape, then casts with ``try_cast`` so an
out-of-range value (an overflowing integer, 30 February) is rejected instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMERIC_TEXT_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_RE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_whole(c: Column) -> Column:
    """Whole number text to bigint; NULL when it is not one."""
    return F.when(c.rlike(WHOLE_RE), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """Plain decimal text (``-12.50``, ``3``, ``.5``) to double; NULL otherwise."""
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when malformed or not a calendar day."""
    return F.when(c.rlike(ISO_DATE_RE), c.try_cast("date"))


def parse_numeric_text(c: Column) -> Column:
    """Numeric text, exponent allowed and blanks around it ignored, to double."""
    return F.when(c.rlike(NUMERIC_TEXT_RE), F.trim(c).try_cast("double"))


def is_whole_number(c: Column) -> Column:
    return parse_whole(c).isNotNull()


def is_decimal_number(c: Column) -> Column:
    return parse_decimal(c).isNotNull()


def is_iso_date(c: Column) -> Column:
    return parse_iso_date(c).isNotNull()
