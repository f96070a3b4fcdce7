"""Text clean-up applied to every field of a landed line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the sales feed uses to mean "no value", after trimming.
# The lower-case "n/a" is deliberately not one of them: the loader keeps it as text.
NULL_TOKENS: tuple[str, ...] = ("NULL", "null", "N/A", "")


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing blanks (spaces)."""
    return F.trim(c)


def null_if_token(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly (case-sensitive)."""
    return F.when(~c.isin(list(tokens)), c)


def clean_text(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim, then turn null tokens into NULL."""
    return null_if_token(trim_blanks(c), tokens)
