"""Benchmark passages in training text, found by spaced seeds.

A seed is a window of words of which a fixed mask compares only some, so a word
replaced at an ignored place does not hide the match.  Hashes of the compared
words are joined between benchmark items and documents.  Around each hit the
two texts are laid side by side, and the overlap counts when enough of the
words in one of its windows agree.  An item too short for a seed is found where
all its words stand in a row.  Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.tables import stored

#: Places compared in each seed, from its first word on.  Five words each; at
#: every distance between two replaced words one of the masks still fits.
MASKS: tuple[tuple[int, ...], ...] = ((0, 1, 2, 4, 7), (0, 3, 5, 6, 7))
SPAN = 8

#: Words in the window that is verified, and the share of them that must agree.
WINDOW, AGREE = 13, 0.8

#: Tables of up to this many rows, of some 20 bytes each, are sent to every executor.
SENT_ROWS = 2_000_000


def _sent(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, sent to every executor if there are at most ``most``; joined by a shuffle otherwise."""
    return F.broadcast(rows) if rows.count() <= most else rows


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(rows: DataFrame, words: str, position: str) -> DataFrame:
    """``rows`` with one more row for each place and mask: ``position`` and ``seed``.

    Texts shorter than a seed have none; see ``runs``.
    """
    at = F.posexplode(F.slice(F.col(words), 1, F.greatest(F.size(words) - SPAN + 1, F.lit(0)))).alias(position, "_first")
    word = lambda place: F.get(F.col(words), F.col(position) + place)
    return rows.select("*", at).select(
        *rows.columns,
        position,
        F.explode(F.array(*[F.xxhash64(F.lit(m), *map(word, mask)) for m, mask in enumerate(MASKS)])).alias("seed"),
    )


def runs(rows: DataFrame, words: str, position: str, lengths: Column) -> DataFrame:
    """Like ``seeds``, with a hash of all words of each run whose length is in the array ``lengths``."""
    length = F.col("_length")
    at = F.posexplode(F.slice(F.col(words), 1, F.greatest(F.size(words) - length + 1, F.lit(0)))).alias(position, "_first")
    return rows.select("*", F.explode(lengths).alias("_length")).select("*", at).select(
        *rows.columns, position, F.xxhash64(length, F.slice(F.col(words), F.col(position) + 1, length)).alias("seed")
    )


def _aligned() -> Column:
    """For each word of the item: whether the document has it at the same place of the alignment."""
    return F.transform("item_words", lambda w, i: F.coalesce(w == F.get("beside", i), F.lit(False)).cast("int"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it repeats.

    ``matched_words`` of the item's ``item_length`` words stand in the document
    in place, from its word ``start`` on.  Of several alignments the best counts,
    then the first.  Items under ``SPAN`` words must stand in the document whole;
    null and empty texts match nothing.  Repeated rows give one row.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "item_words"))
    length = F.size("item_words")
    short = items.where(length.between(1, SPAN - 1))
    item_seeds = seeds(items, "item_words", "item_at").union(runs(short, "item_words", "item_at", F.array(length)))
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    text_seeds = seeds(texts, "words", "at")
    if lengths := [n for (n,) in short.select(length).distinct().collect()]:
        text_seeds = text_seeds.union(runs(texts, "words", "at", F.array(*map(F.lit, lengths))))
    # Seeds carry no words: those of the few texts with hits are looked up afterwards.
    hits = text_seeds.select("doc_id", "at", "seed").join(_sent(item_seeds.select("item", "item_at", "seed"), SENT_ROWS), "seed")
    start = F.col("at") - F.col("item_at")
    hits = stored(hits.select("doc_id", "item", start.alias("start")).distinct(), "benchmark-hits")
    hits = hits.withColumnRenamed("doc_id", "hit_id")
    found = docs.select("doc_id", "text").join(_sent(hits, SENT_ROWS), F.col("doc_id").eqNullSafe(F.col("hit_id")))
    hits = found.select("doc_id", "item", "start", words_of(F.col("text")).alias("words")).join(items, "item")
    # The part of the document that lies beside the item; before its first word, nulls.
    start = F.col("start")
    beside = F.concat(
        F.array_repeat(F.lit(None).cast("string"), F.greatest(-start, F.lit(0))),
        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("item_words") + F.least(start, F.lit(0))),
    )
    width = F.least(F.lit(WINDOW), F.size("item_words"))
    sums = F.transform(
        F.sequence(F.lit(1), F.size("same") - F.col("width") + 1),
        lambda i: F.aggregate(F.slice("same", i, F.col("width")), F.lit(0), lambda a, b: a + b),
    )
    compared = (
        hits.select("doc_id", "item_id", "start", "item_words", beside.alias("beside"))
        .select("doc_id", "item_id", "start", _aligned().alias("same"), width.alias("width"))
        .select("*", F.array_max(sums).alias("best"), F.aggregate("same", F.lit(0), lambda a, b: a + b).alias("matched"))
        .where(F.col("best") >= F.ceil(AGREE * F.col("width")))
    )
    best = F.max_by(F.struct("matched", "start", F.size("same").alias("length")), F.struct("matched", -F.col("start")))
    return compared.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", F.col("b.start").alias("start"),
        F.col("b.matched").alias("matched_words"), F.col("b.length").alias("item_length"),
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with their own columns.

    The few leaking ids are joined away.  Rows with a null id are kept.
    """
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
