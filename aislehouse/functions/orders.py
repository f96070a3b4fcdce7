"""Purchase-order status rules and the load order of order versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Progress rank of an order status (trimmed, lower-cased).  Unknown statuses rank 0,
# so within one file they count as the earliest version.
STATUS_RANKS: dict[str, int] = {"pending": 1, "shipped": 2, "delivered": 3, "delayed": 3}


def status_key(c: Column) -> Column:
    """Order status trimmed and lower-cased."""
    return F.lower(F.trim(c))


def status_rank(c: Column, unranked: int = 0) -> Column:
    key = status_key(c)
    expr = None
    for name, rank in STATUS_RANKS.items():
        expr = (F.when(key == name, F.lit(rank)) if expr is None
                else expr.when(key == name, F.lit(rank)))
    return expr.otherwise(F.lit(unranked))


def load_order(landed_at: Column, source_file: Column, status: Column | None = None,
               record_index: Column | None = None) -> Column:
    """Sort key of a version in load order: landing time, file, status rank, position in the file."""
    parts = [landed_at.alias("landed_at"), source_file.alias("source_file")]
    if status is not None:
        parts.append(status_rank(status).alias("rank"))
    if record_index is not None:
        parts.append(record_index.alias("record_index"))
    return F.struct(*parts)
