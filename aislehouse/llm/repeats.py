"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some repeated string of ``LENGTH`` bytes covers it.  The search
narrows down in three steps, each exact:

1. Equal texts are settled at once: all of them is repeated.
2. Of the short grams in each ``LENGTH``-byte string, one is chosen by content
   alone.  Where that gram is unique in the corpus, so is the string.
3. Strings that remain are cut into a middle part, again placed by content, and
   what stands beside it.  Strings with one middle part meet in one task; there
   the part becomes a single symbol, and a suffix array over all of them shows
   which starts begin with a repeated string.

Middle parts that very many documents share are counted string by string
instead, in an ordinary aggregation, so no task has to hold them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.llm.near_dedup import groups
from aislehouse.llm.suffixes import suffix_array
from aislehouse.llm.tables import stored

LENGTH = 400
#: Bytes of the gram that is looked up first, and of the one that places the middle part.
COARSE, FINE = 64, 16
#: Starts that can share one middle part, which all their strings contain.
REACH = 32
MIDDLE = LENGTH - REACH + 1
#: Rows of one middle part that a task compares.
MOST_ROWS = 50_000
#: Grams, and middle parts with the same on both sides everywhere, are crowded when more rows have them.
CROWD = 5_000
#: Crowded keys are sent to every executor up to this many, of 8 to 16 bytes each.
SENT_KEYS = 1_000_000
#: Symbols sorted at a time.
BATCH = 100_000
#: Rows that a task hands on at a time; a text gives one for every few of its bytes.
PIECE = 20_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def gram_hashes(data: bytes, width: int) -> np.ndarray:
    """A hash of every ``width`` bytes in a row, modulo 2^64."""
    values = _BYTES[np.frombuffer(data, np.uint8)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(data)), dtype=np.uint64)])
    found = (sums[width:] - sums[:-width]) * _powers(pow(_BASE, -1, 2**64), len(data) - width + 1)
    found ^= found >> np.uint64(29)
    return found * np.uint64(0xBF58476D1CE4E5B9)


def chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` of hashes the place of its least one, the first of equals."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(keys) // window) * window, 2**64 - 1, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, window)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - window + 1
    return (np.minimum(from_right[:count], from_left[window - 1 : window - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start and end."""
    cuts = np.flatnonzero(places[1:] != places[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(places)]])


def outline(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings choose one gram: first start, end, and the gram's hash."""
    hashes = gram_hashes(data, COARSE)
    places = chosen(hashes, LENGTH - COARSE + 1)
    first, end = runs(places)
    return first, end, hashes[places[first]]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _outlines(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        data = _bytes(text)
        grams = outline(data)[2].view(np.int64) if len(data) >= LENGTH else None
        rows.append((len(data), hashlib.sha256(data).hexdigest(), grams))
    return pd.DataFrame(rows, columns=["n_bytes", "sha", "grams"])


def _in_pieces(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of up to ``PIECE`` rows, so that a task never holds all that a batch of texts gives."""
    rows = iter(rows)
    while piece := list(itertools.islice(rows, PIECE)):
        yield pd.DataFrame(piece, columns=columns)


def _strings_of(doc: int, text: str | None, shared: Iterable[int]) -> Iterator[tuple]:
    data = _bytes(text)
    first, end, _ = outline(data)
    wanted = np.zeros(end[-1], bool)
    for i in shared:
        wanted[first[i] : end[i]] = True
    places = chosen(gram_hashes(data, FINE), REACH)[: len(wanted)]
    for lo, hi in zip(*runs(np.where(wanted, places, -1))):
        if wanted[lo]:
            at = int(places[lo])
            middle = xxhash.xxh3_64_intdigest(data[at : at + MIDDLE]) - 2**63
            left, right = data[lo:at], data[at + MIDDLE : hi - 1 + LENGTH]
            beside = xxhash.xxh3_64_intdigest(b"%d:" % len(left) + left + right) - 2**63
            yield middle, beside, left, right, doc, int(lo), int(hi)


def _strings(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Middle parts with what stands beside them, where the chosen grams are repeated."""
    texts = (row for batch in batches for row in zip(batch["doc"], batch["text"], batch["shared"]))
    rows = (row for text in texts for row in _strings_of(*text))
    yield from _in_pieces(rows, ["middle", "beside", "left", "right", "doc", "start", "end"])


def repeated_starts(strings: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
    """For each distinct (middle, left, right): which of its starts begin a repeated string.

    Start ``i`` of a string has ``len(left) - i`` bytes before the middle part.  Each
    string of ``LENGTH`` bytes is ``REACH`` symbols long here.
    """
    names = {m: 257 + i for i, m in enumerate(dict.fromkeys(m for m, _, _ in strings))}
    text: list[int] = []
    begins = []
    for middle, left, right in strings:
        begins.append(len(text))
        text += [b + 2 for b in left] + [names[middle] + 2] + [b + 2 for b in right] + [1]
    text.append(0)
    order = np.array(suffix_array(text))
    symbols = np.array(text + [0] * REACH, np.int32)
    counts = [len(left) + len(right) + 2 - REACH for _, left, right in strings]  # starts with a whole string
    valid = np.zeros(len(text), bool)
    for begin, count in zip(begins, counts):
        valid[begin : begin + count] = True
    order = order[valid[order]]
    rows = np.lib.stride_tricks.sliding_window_view(symbols, REACH)
    same = np.concatenate([(rows[order[a : a + BATCH][:-1]] == rows[order[a : a + BATCH][1:]]).all(axis=1) for a in range(0, max(1, len(order) - 1), BATCH - 1)])
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [repeated[b : b + c] for b, c in zip(begins, counts)]


def _sorted_out(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of repeated starts, by suffix arrays over many middle parts at a time.

    Where all that stands beside a middle part is ``alike``, every start is repeated.
    """
    alike: list[pd.DataFrame] = []

    def mixed() -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike.append(batch.loc[batch["alike"], ["doc", "start", "end"]])
            yield batch[~batch["alike"]]

    waiting: list[tuple[dict, np.ndarray, list]] = []
    size = 0

    def settle() -> pd.DataFrame:
        flags = iter(repeated_starts([s for _, _, strings in waiting for s in strings]))
        found = []
        for part, which, strings in waiting:
            own = [next(flags) for _ in strings]
            often = np.bincount(which, minlength=len(strings)) > 1
            for doc, start, w in zip(part["doc"], part["start"], which):
                flag = np.ones(len(own[w]), bool) if often[w] else own[w]
                if flag.any():
                    first, end = runs(flag)
                    found += [(doc, start + a, start + b) for a, b in zip(first, end) if flag[a]]
        waiting.clear()
        return pd.DataFrame(found, columns=["doc", "start", "end"])

    for part in groups(mixed(), "middle"):
        while alike:
            yield alike.pop()
        strings: dict[tuple, int] = {}
        which = np.array([strings.setdefault(s, len(strings)) for s in zip(part["middle"], part["left"], part["right"])])
        waiting.append((part, which, list(strings)))
        size += sum(len(left) + len(right) + 2 for _, left, right in strings)
        if size >= BATCH:
            yield settle()
            size = 0
    yield from alike
    if waiting:
        yield settle()


def _starts_of(middle: int, left: bytes, right: bytes, doc: int, start: int) -> Iterator[tuple]:
    for i in range(len(left) + len(right) + 2 - REACH):
        before = left[i:]
        string = b"%d:%d:" % (middle, len(before)) + before + right[: REACH - 1 - len(before)]
        yield xxhash.xxh3_128_digest(string), doc, start + i


def _single(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every start of strings around much-shared middle parts, with a digest of its string."""
    columns = ["middle", "left", "right", "doc", "start"]
    parts = (part for batch in batches for part in batch[columns].itertuples(index=False))
    yield from _in_pieces((row for part in parts for row in _starts_of(*part)), ["string", "doc", "start"])


def _cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text without the strings that begin at the given starts."""
    for batch in batches:
        rows = []
        for doc, sha, text, starts in zip(batch["id"], batch["sha"], batch["text"], batch["starts"]):
            data = np.frombuffer(_bytes(text), np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            for s in starts:
                edges[s["start"]] += 1
                edges[s["end"] - 1 + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((doc, sha, int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        yield pd.DataFrame(rows, columns=["id", "sha", "n_removed", "n_spans", "kept_sha256"])


def _matched(rows: DataFrame, keys: DataFrame, key: str, is_crowded: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a key in ``keys``: first those of crowded keys, then the others.

    Thousands of rows share each crowded key.  Unless there are too many such keys,
    every executor gets them and their rows stay where they are; otherwise they are
    shuffled like the others, and adaptive execution splits the large ones.
    """
    crowded, others = keys.where(is_crowded).drop("count"), keys.where(~is_crowded).drop("count")
    if crowded.count() > SENT_KEYS:
        return rows.join(crowded, key), rows.join(others, key)
    crowded = F.broadcast(crowded)
    return rows.join(crowded, key), rows.join(crowded, key, "left_anti").join(others, key)


def remove_repeats(docs: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Bytes in all, bytes and spans removed, and the digest of the rest, for every document.

    Texts are UTF-8 bytes; a null one is empty.  Strings are judged on the input, so
    every copy of a repeated string goes, also inside one document.  Texts under
    ``LENGTH`` bytes stay whole.  Rows that repeat an id, or have none, are separate
    documents.
    """
    outlines = F.pandas_udf(_outlines, "n_bytes long, sha string, grams array<long>").asNondeterministic()
    own_id = F.coalesce("doc_id", F.lit(0)).alias("id")
    rows = stored(docs.select("doc_id", own_id, outlines("text").alias("o")).select("doc_id", "id", "o.*"), "outlines")
    long = rows.where(f"n_bytes >= {LENGTH}")
    copies = long.groupBy("sha").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # Each distinct text goes by the least id it has, or by a hash where another text has that id too.
    firsts = long.drop("doc_id").join(copies, ["sha", "id"]).dropDuplicates(["sha"])
    place = F.row_number().over(Window.partitionBy("id").orderBy("sha"))
    firsts = firsts.withColumn("place", place)
    firsts = stored(firsts.withColumn("doc", F.when(F.col("place") == 1, F.col("id")).otherwise(F.xxhash64("id", "sha"))), "distinct-texts")

    grams = firsts.select("doc", F.posexplode("grams").alias("place", "gram"))
    common = stored(grams.groupBy("gram").count().where("count > 1"), "common-grams")
    crowd, others = _matched(grams, common, "gram", F.col("count") > CROWD)
    # Texts with copies go whole; they only have to stay for others to be compared with.
    shared = crowd.union(others).groupBy("doc").agg(F.collect_set("place").alias("shared"))
    shared = shared.join(firsts.select("doc", "id", "sha"), "doc")
    sha = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha")
    texts = docs.select(own_id, sha, "text").join(shared, ["id", "sha"])
    texts = stored(texts.dropDuplicates(["doc"]), "texts-with-repeats")
    schema = "middle long, beside long, left binary, right binary, doc long, start long, end long"
    strings = stored(texts.mapInPandas(_strings, schema), "strings")

    alike = (F.min("beside") == F.max("beside")).alias("alike")
    sizes = stored(strings.groupBy("middle").agg(F.count("*").alias("count"), alike).where("count > 1"), "middle-parts")
    is_crowded = F.col("count") > F.when(F.col("alike"), min(CROWD, most_rows)).otherwise(most_rows)
    met, few = _matched(strings.drop("beside"), sizes, "middle", is_crowded)
    few = few.repartition("middle").sortWithinPartitions("middle")
    ranges = few.mapInPandas(_sorted_out, "doc long, start long, end long")
    ranges = ranges.union(met.where("alike").select("doc", "start", "end"))
    single = stored(met.where("NOT alike").mapInPandas(_single, "string binary, doc long, start long"), "crowded-strings")
    often = stored(single.groupBy("string").count().where("count > 1"), "repeated-strings")
    for found in _matched(single, often, "string", F.col("count") > CROWD):
        ranges = ranges.union(found.select("doc", "start", (F.col("start") + 1).alias("end")))

    starts = ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("starts"))
    cut = texts.select("doc", "id", "sha", "text").join(starts, "doc").mapInPandas(
        _cut, "id long, sha string, n_removed long, n_spans long, kept_sha256 string"
    )
    whole = F.coalesce(F.col("copies") > 1, F.lit(False))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        rows.select("doc_id", "id", "n_bytes", "sha")
        .join(copies.where("copies > 1").select("sha", "copies"), "sha", "left")
        .join(cut, ["id", "sha"], "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(whole, nothing).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        )
    )
