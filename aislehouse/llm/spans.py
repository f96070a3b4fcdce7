"""Text spans as rows of (kind, start, end), and their digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Spans found in a text.  Offsets count code points; ``end`` is exclusive.
#: ``base`` marks matches of the fixed patterns, ``code`` what else is known.
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.IntegerType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("base", T.BooleanType()),
            T.StructField("code", T.IntegerType()),
        ]
    )
)


def apart_from(
    taken: list[tuple[int, int, int]], more: list[tuple[int, int, int]], length: int
) -> list[tuple[int, int, int]]:
    """Those of ``more`` (kind, start, end) that overlap nothing before them in either list.

    ``length`` is that of the text.  The time grows with the text, not with pairs of spans.
    """
    if not more:
        return []
    covered, kept = bytearray(length), []
    for _, start, end in taken:
        covered[start:end] = b"x" * (end - start)
    for span in more:
        _, start, end = span
        if covered.find(b"x", start, end) < 0:
            kept.append(span)
            covered[start:end] = b"x" * (end - start)
    return kept


def joined(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    names = F.array(*map(F.lit, kinds))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(text, ",")


def digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the joined spans, in lower-case hex."""
    return F.sha2(joined(spans, kinds).cast("binary"), 256)


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
