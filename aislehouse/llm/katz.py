"""Katz backoff: scores of texts under a language model of their own corpus.

A word is predicted from the words before it.  If the corpus has the whole
n-gram, its probability is the discounted share of its count; otherwise it is
that of the n-gram without its first word, times the backoff weight of what
stands before the word.  Counts are discounted by Good-Turing estimates.  A
backoff weight is what the discounts of its context leave over, divided by the
lower-order probability of all words that never follow there.  So the
probabilities of all words, with one more for unknown ones, add up to 1 in every
context.

Documents are dealt into portions of equal size.  A portion knows its n-grams by
position; it sends the key of each distinct one, with its count, to the part of
the key space it belongs to, and gets the corpus-wide count back.  Backoff
weights take the same way.  An n-gram that stands in every document is sent once
for each portion, so no task has to hold what one n-gram or one word has, and
both tables, kept in parts, grow with the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.tables import stored_lean

#: Words before a word that predict it, and that word.
ORDER = 2
#: Bytes of text in a portion, and keys that one part of a table receives.
PORTION_BYTES, PART_KEYS = 8 << 20, 2_000_000
#: Counts with an estimate of their own; greater ones follow the line through these.
OWN_ESTIMATES = 5

_PRIMES = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_START = np.uint64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class Discounts:
    """What is left of a count: ``own`` for the smallest counts, then a power law."""

    own: tuple[float, ...] = ()
    slope: float = -1.5

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        left = (1 + 1 / np.maximum(counts, 1)) ** (self.slope + 1)
        for count, value in enumerate(self.own, 1):
            left[counts == count] = value
        return left


def good_turing(types: dict[int, int]) -> Discounts:
    """Discounts from the number of n-grams that have each (small) count.

    The estimate for count r is (r + 1) n[r + 1] / (r n[r]).  Where that is no
    share, as in corpora full of copies, the power law that fits the counts holds.
    """
    seen = sorted(r for r, n in types.items() if n > 0)
    slope = -1.5
    if len(seen) > 1:
        slope = min(-1.1, float(np.polyfit(np.log(seen), np.log([types[r] for r in seen]), 1)[0]))
    line = Discounts((), slope)
    own = []
    for r in range(1, OWN_ESTIMATES + 1):
        turing = (r + 1) * types.get(r + 1, 0) / (r * types[r]) if types.get(r) else 0
        own.append(turing if 0 < turing < 1 else float(line(np.array([r]))[0]))
    return Discounts(tuple(own), slope)


@dataclass(frozen=True)
class Model:
    """Everything about the corpus that does not grow with it."""

    tokens: int = 0
    words: int = 0
    documents: int = 0
    #: Share of the tokens left for words that the training texts lack.
    unknown: float = 1.0
    discounts: tuple[Discounts, ...] = field(default_factory=tuple)


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place of each code among them, in 32 bits."""
    order = np.argsort(codes)
    codes = codes[order]
    is_new = np.append(True, codes[1:] != codes[:-1])
    place = np.empty(len(codes), np.int32)
    place[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return codes[is_new], place


class Portion:
    """The n-grams of some texts: for each order their keys, and which one ends at each token."""

    def __init__(self, texts: list[str | None], trains: np.ndarray, order: int):
        names: dict[bytes, int] = {b"\n": 0}  # the end of a text, which no word equals
        ids = array("i")
        ends = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both touch ASCII only
            ids.extend([names.setdefault(w, len(names)) for w in words])
            ids.append(0)
            ends.append(len(ids))
        self.tokens = np.frombuffer(ids, np.int32)
        self.starts = np.array([0, *ends[:-1]], np.int64)
        self.trains = np.repeat(trains, np.diff([0, *ends]))
        word_keys = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
        #: For each order: the keys of the distinct n-grams, and the n-gram and the context of each token.
        #: The context of a first word has a place of its own, after those of all other contexts.
        self.keys, self.grams, self.contexts = [word_keys], [self.tokens], [np.zeros(0, np.int32)]
        for _ in range(1, order):
            context = np.roll(self.grams[-1], 1)
            context[self.starts] = len(self.keys[-1])
            codes, gram = _numbered(context.astype(np.int64) * len(names) + self.tokens)
            before, word = np.divmod(codes, len(names))
            keys = np.append(self.keys[-1], _START)[before] * _PRIMES[0] + word_keys[word]
            keys = (keys ^ (keys >> np.uint64(32))) * _PRIMES[1]
            self.keys.append(keys ^ (keys >> np.uint64(29)))
            self.grams.append(gram)
            self.contexts.append(context)

    def trained(self, n: int) -> np.ndarray:
        """How often each n-gram of order ``n + 1`` ends in a training text."""
        return np.bincount(self.grams[n], self.trains, len(self.keys[n]))


def _deal(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of the key space with the places of its keys."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), order[edges[i] : edges[i + 1]]


def _collected(keys: np.ndarray, parts: int, found: dict[int, np.ndarray]) -> np.ndarray:
    """The answers of all parts, in the order of ``keys``."""
    out = np.zeros(len(keys))
    for part, places in _deal(keys, parts):
        out[places] = found[part]
    return out


def _answers(rows: pd.DataFrame) -> dict[int, dict[int, np.ndarray]]:
    found: dict[int, dict[int, np.ndarray]] = {}
    for n, part, values in zip(rows["n"], rows["part"], rows["answers"]):
        found.setdefault(n, {})[part] = values
    return found


QUESTIONS = "portion long, n int, part int, keys array<long>, a array<double>, b array<double>"
ANSWERS = "portion long, n int, part int, answers array<double>, counts array<long>, types array<long>"


def _questions(portion: int, n: int, keys: np.ndarray, parts: int, *values: np.ndarray) -> Iterator[tuple]:
    for part, places in _deal(keys, parts):
        a, b = (*(v[places] for v in values), None)[:2]
        yield portion, n, part, keys[places].view(np.int64), a, b


def _ask_counts(order: int, parts: int) -> Callable:
    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        portion = Portion(list(rows["text"]), rows["trains"].to_numpy(), order)
        name = rows["portion"].iloc[0]
        asked = [q for n in range(order) for q in _questions(name, n, portion.keys[n], parts, portion.trained(n))]
        return pd.DataFrame(asked, columns=["portion", "n", "part", "keys", "a", "b"])

    return ask


def _shared(rows: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many distinct keys ``rows`` have, the place of each key among them, and where rows end."""
    distinct, place = np.unique(np.concatenate(list(rows["keys"])), return_inverse=True)
    return len(distinct), place, np.cumsum([len(k) for k in rows["keys"]])[:-1]


def _answer_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """The count of each key in the whole corpus; the first row also has how many keys have each count."""
    size, place, ends = _shared(rows)
    totals = np.bincount(place, np.concatenate(list(rows["a"])), size)
    out = rows[["portion", "n", "part"]].assign(answers=np.split(totals[place], ends), counts=None, types=None)
    counts, types = np.unique(totals[totals > 0].astype(np.int64), return_counts=True)
    out["counts"], out["types"] = [counts] + [None] * (len(out) - 1), [types] + [None] * (len(out) - 1)
    return out


def _shares(portion: Portion, counts: list[np.ndarray], model: Model) -> list[np.ndarray]:
    """The discounted share of each n-gram in its context; 0 where the training texts lack it."""
    shares = [model.discounts[0](counts[0]) * counts[0] / max(model.tokens, 1)]
    for n in range(1, len(counts)):
        context = np.zeros(len(counts[n]), np.int32)
        context[portion.grams[n]] = portion.contexts[n]
        whole = np.append(counts[n - 1], model.documents)[context]
        shares.append(model.discounts[n](counts[n]) * counts[n] / np.maximum(whole, 1))
    return shares


def _ask_weights(order: int, parts: int, model: Model) -> Callable:
    def ask(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """For each context: this portion's part of what discounts leave, and of what the seen words have below."""
        portion = Portion(list(rows["text"]), rows["trains"].to_numpy(), order)
        found = _answers(answers)
        counts = [_collected(portion.keys[n], parts, found[n]) for n in range(order)]
        shares = _shares(portion, counts, model)
        asked: list[tuple] = []
        for n in range(1, order):
            gram, context = portion.grams[n], portion.contexts[n]
            # An n-gram's share is spread over its occurrences, wherever they are.
            part = (portion.trains / np.maximum(counts[n], 1)[gram])
            kept = model.discounts[n](counts[n])
            size = len(portion.keys[n - 1]) + 1
            left = np.bincount(context, part * (shares[n] / kept * (1 - kept))[gram], size)
            below = np.bincount(context, part * shares[n - 1][portion.grams[n - 1]], size)
            keys = np.append(portion.keys[n - 1], _START)
            asked += _questions(rows["portion"].iloc[0], order + n, keys, parts, left, below)
        return pd.DataFrame(asked, columns=["portion", "n", "part", "keys", "a", "b"])

    return ask


def _answer_weights(rows: pd.DataFrame) -> pd.DataFrame:
    """The backoff weight of each context; 1 where the training texts lack it."""
    size, place, ends = _shared(rows)
    left, below = (np.bincount(place, np.concatenate(list(rows[c])), size) for c in "ab")
    weights = np.where(left > 0, left / np.maximum(1 - below, 1e-300), 1.0)
    return rows[["portion", "n", "part"]].assign(answers=np.split(weights[place], ends), counts=None, types=None)


def _score(order: int, parts: int, model: Model) -> Callable:
    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        portion = Portion(list(rows["text"]), rows["trains"].to_numpy(), order)
        found = _answers(answers)
        counts = [_collected(portion.keys[n], parts, found[n]) for n in range(order)]
        shares = _shares(portion, counts, model)
        chance = np.where(counts[0] > 0, shares[0], model.unknown)[portion.tokens]
        for n in range(1, order):
            weights = _collected(np.append(portion.keys[n - 1], _START), parts, found[order + n])
            share = shares[n][portion.grams[n]]
            chance = np.where(share > 0, share, weights[portion.contexts[n]] * chance)
        known = counts[0][portion.tokens]
        plain = np.log10((known + 1) / (model.tokens + model.words + 1))
        sums = lambda values: np.add.reduceat(values, portion.starts)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "held_out": ~rows["trains"], "n_tokens": sums(np.ones(len(known), np.int64)),
            "n_known": sums((known > 0).astype(np.int64)), "train_tokens": model.tokens,
            "base_score": sums(plain), "score": sums(np.log10(chance)),
        })

    return score


def _summary(counts: DataFrame, order: int) -> Model:
    """The numbers that all tasks need, from how many n-grams have each count."""
    types = counts.where("types is not null").select("n", F.explode(F.arrays_zip("counts", "types")).alias("t"))
    types = types.groupBy("n", F.col("t.counts").alias("count")).agg(F.sum("t.types").alias("types"))
    small: dict[int, dict[int, int]] = {n: {} for n in range(order)}
    for r in types.where(F.col("count") <= 4 * OWN_ESTIMATES).collect():
        small[r["n"]][r["count"]] = r["types"]
    discounts = tuple(good_turing(small[n]) for n in range(order))
    line = F.pow(1 + 1 / F.col("count"), F.lit(discounts[0].slope + 1))
    kept = F.coalesce(F.get(F.array(*map(F.lit, discounts[0].own)), (F.col("count") - 1).cast("int")), line)
    totals = types.where("n = 0").agg(
        F.sum(F.col("count") * F.col("types")).alias("tokens"), F.sum("types").alias("words"),
        F.sum(F.col("count") * F.col("types") * (1 - kept)).alias("left"),
    ).first()
    if not totals["tokens"]:
        return Model(discounts=discounts)
    return Model(totals["tokens"], totals["words"], 0, totals["left"] / totals["tokens"], discounts)


def katz_scores(docs: DataFrame, trains: Column, order: int = ORDER) -> DataFrame:
    """log10 probability of every text under a model of those for which ``trains`` holds.

    Words are runs of anything but ASCII white space, with A-Z in lower case; the
    end of a text is one more token.  For each row: ``doc_id``, ``held_out`` (not
    trained on), ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (add-one word frequencies, for comparison) and
    ``score``.  A null or empty text is only its end.  Repeated rows are separate
    documents.  Without training texts every token is unknown and has probability 1.
    """
    # As text, since pandas turns whole numbers beside a null into inexact ones.
    texts = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    sizes = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if("trains").alias("documents")).first()
    portions = 1 + (sizes["bytes"] or 0) // PORTION_BYTES
    # An average word has six bytes; each gives one key for each order.
    parts = 1 + order * (sizes["bytes"] or 0) // (6 * PART_KEYS)
    dealt = texts.withColumn("portion", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(portions)))
    by_portion = lambda df: df.groupBy("portion")

    asked = by_portion(dealt).applyInPandas(_ask_counts(order, parts), QUESTIONS)
    counts = stored_lean(asked.groupBy("n", "part").applyInPandas(_answer_counts, ANSWERS), "ngram-counts")
    model = _summary(counts, order)
    model = Model(model.tokens, model.words, sizes["documents"], model.unknown, model.discounts)
    counts = counts.select("portion", "n", "part", "answers")
    answers = counts
    if order > 1:
        asked = by_portion(dealt).cogroup(by_portion(counts)).applyInPandas(_ask_weights(order, parts, model), QUESTIONS)
        weights = stored_lean(asked.groupBy("n", "part").applyInPandas(_answer_weights, ANSWERS), "backoff-weights")
        answers = counts.union(weights.select("portion", "n", "part", "answers"))
    schema = "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = by_portion(dealt).cogroup(by_portion(answers)).applyInPandas(_score(order, parts, model), schema)
    return scores.withColumn("doc_id", F.col("doc_id").cast("long"))
