"""Cleaning rules for point-of-sale rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislehouse.functions.parse import CLOCK_RE


def clamp_positive(c: Column) -> Column:
    """Keep values above 0; negative, zero and NULL become 0."""
    return F.when(c > 0, c).otherwise(0)


def clamp_non_negative(c: Column) -> Column:
    """Keep values of 0 or more; negative and NULL become 0."""
    return F.when(c >= 0, c).otherwise(0)


def payment_code(c: Column) -> Column:
    """Credit and debit card become ``CC`` and ``DC`` ignoring case; the rest is unchanged."""
    folded = F.upper(c)
    return (F.when(folded == "CREDIT CARD", F.lit("CC"))
            .when(folded == "DEBIT CARD", F.lit("DC"))
            .otherwise(c))


def line_total(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """``q*p - q*p*d/100`` from the values as parsed, before any clamping."""
    gross = quantity * unit_price
    return gross - gross * discount_pct / 100


def transaction_timestamp(day: Column, clock: Column) -> Column:
    """Join a date and an ``HH:mm:ss`` time into a timestamp; NULL if either is missing or invalid."""
    text = F.concat(day.cast("string"), F.lit(" "), clock)
    return F.when(clock.rlike(CLOCK_RE), text.try_cast("timestamp_ntz"))
