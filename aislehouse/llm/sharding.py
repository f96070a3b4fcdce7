"""Reproducible global shuffle into shards.

Every row gets a global row number, a Feistel network permutes the numbers, and
the permuted number names shard and slot: ``shard = p % shards`` and
``slot = p // shards``.  The place of a row can thus be computed from its number
and the key alone, and the inverse permutation finds the row of a place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets that carry the row numbers: at least so many, and more for tables with more rows than these hold.
#: One bucket is sorted by one task.
BUCKETS, BUCKET_ROWS = 4096, 50_000
ROUNDS = 6


def _mix(values: np.ndarray, key: int, round_: int) -> np.ndarray:
    """A keyed 64-bit mixing function (multiply and xor-shift)."""
    seed = (key * 0x9E3779B97F4A7C15 + round_ * 0xD1B54A32D192ED03) & 0xFFFFFFFFFFFFFFFF
    with np.errstate(over="ignore"):
        x = values + np.uint64(seed)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _half_bits(size: int) -> int:
    return max(1, ((size - 1).bit_length() + 1) // 2)


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of ``numbers`` under a permutation of ``0 .. size - 1``.

    The network permutes the next power of four; numbers that leave the range
    walk on along their cycle until they are back in it.
    """
    half = _half_bits(size)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> shift, x & mask
        for round_ in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key, round_) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def restore(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """The inverse of `permute`: the row numbers that stand at ``places``."""
    half = _half_bits(size)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> shift, x & mask
        for round_ in reversed(range(ROUNDS)):
            left, right = right ^ (_mix(left, key, round_) & mask), left
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shuffle_into_shards(
    df: DataFrame, id_column: str, tie_breaks: list[Column], shards: int = 16, key: int = 1
) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` and ``slot``.

    Row numbers run without gaps: rows fall into hash buckets of the id, are
    ordered inside each bucket by id and ``tie_breaks``, and start where the
    buckets before end.  The same rows give the same places, however the input
    is partitioned.  Shard sizes differ by one row at most.

    Rows equal in id and tie breaks share their set of places in any order.
    Null ids count as one more id.  An empty table gives an empty result.
    Columns of ``df`` called like a new one are replaced.
    """
    spark = df.sparkSession
    total = df.count()
    buckets = max(BUCKETS, total // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")
    names = [F.col(f"`{c}`") for c in df.columns if c not in ("row_number", "shard", "slot")]
    # The columns of ``df`` travel in one, so none of them can meet a name used here.
    rows = df.select(F.struct(*names).alias("row"), F.col(id_column).alias("id"), F.struct(*tie_breaks).alias("ties"))
    counts = dict(rows.groupBy(bucket).count().collect())  # one row for each bucket
    starts, start = [], 0
    for b in range(buckets):
        starts.append((b, start))
        start += counts.get(b, 0)
    offsets = F.broadcast(spark.createDataFrame(starts, "bucket int, start long"))

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    in_bucket = F.row_number().over(Window.partitionBy("bucket").orderBy("id", "ties"))
    return (
        rows.select("row", "id", "ties", bucket)
        .withColumn("in_bucket", in_bucket)
        .join(offsets, "bucket")
        .withColumn("row_number", F.col("start") + F.col("in_bucket") - 1)
        .withColumn("place", place("row_number"))
        .select(
            "row.*",
            "row_number",
            F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
            F.floor(F.col("place") / shards).cast("long").alias("slot"),
        )
    )


def document_shards(docs: DataFrame, shards: int = 16, key: int = 1) -> DataFrame:
    """Size, checksum, shard and slot of every document.

    ``size`` is the text's UTF-8 length plus one; a null text has length 0 and
    the checksum of an empty one.  The law ``rows`` holds: the shards' row counts
    differ by one at most.  It promises nothing for a grown number of shards, so
    ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shuffle_into_shards(narrow, "doc_id", [F.col("text_crc32"), F.col("size")], shards, key)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
