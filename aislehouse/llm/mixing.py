"""Sampling a corpus towards target mixes of source, language and topic.

Token counts are summed for each combination (cell) of the three.  Iterative
proportional fitting scales the cells in turn until the totals by source, by
language and by topic all meet their targets.  A document is then drawn with a
probability in proportion to its cell's factor, so the expected token mix of
the sample is the target mix.  The probabilities are scaled to keep a wanted
share of all tokens.  A cell too small for its part is kept whole, and the
others make up for what it lacks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")

#: Exponent of each margin's observed token shares.  Below 1 it lifts the small
#: ones at the cost of the large ones; at 1 the mix stays as it is.
TEMPER = {"source": 0.7, "lang": 0.8, "topic": 1.0}

#: Share of all tokens that the sample keeps.
KEEP = 0.75

#: Cells are combinations of a few names, not of documents.
MAX_CELLS = 1_000_000

#: Topics by marker phrase, tried in this order; what has none is prose.
TOPICS = (
    ("licence", r"(?i)\b(licen[cs]e|copyright)\b"),
    ("table", r" \| "),
)


def topic_of(text: Column) -> Column:
    """A coarse topic from marker phrases anywhere in the text."""
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        topic = F.when(text.rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def tempered_shares(totals: dict[str, float], exponent: float) -> dict[str, float]:
    """Shares in proportion to each total raised to ``exponent``."""
    raised = {k: v**exponent for k, v in totals.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def target_shares(totals: dict[str, float], exponent: float, stated: Mapping[str, float]) -> dict[str, float]:
    """The share of tokens that each name should have.

    ``stated`` shares hold for the names that have tokens; the other names divide
    the rest by their tempered shares.  Where no other name is left, the stated
    shares are scaled to fill the whole.
    """
    if any(share <= 0 for share in stated.values()) or sum(stated.values()) > 1 + 1e-9:
        raise ValueError(f"shares must be positive and add up to 1 at most: {dict(stated)}")
    fixed = {k: stated[k] for k, v in totals.items() if v > 0 and k in stated}
    others = {k: v for k, v in totals.items() if k not in fixed}
    if not sum(others.values()) or sum(fixed.values()) > 1 - 1e-9:
        whole = sum(fixed.values())
        return {k: fixed[k] / whole if k in fixed else 0.0 for k in totals}
    rest = 1 - sum(fixed.values())
    return fixed | {k: rest * v for k, v in tempered_shares(others, exponent).items()}


def rake(
    cells: dict[tuple[str, ...], float], targets: list[dict[str, float]], tolerance: float = 1e-9, rounds: int = 1000
) -> dict[tuple[str, ...], float]:
    """The factor of each cell that makes every margin meet its target shares."""
    fitted = {k: v / sum(cells.values()) for k, v in cells.items() if v > 0}
    for _ in range(rounds):
        off = 0.0
        for at, target in enumerate(targets):
            totals: dict[str, float] = defaultdict(float)
            for k, v in fitted.items():
                totals[k[at]] += v
            off = max([off, *(abs(target[name] - total) for name, total in totals.items())])
            fitted = {k: v * target[k[at]] / totals[k[at]] for k, v in fitted.items()}
        if off < tolerance:
            break
    everything = sum(cells.values())
    return {k: v * everything / cells[k] for k, v in fitted.items()}


def probabilities(
    cells: dict[tuple[str, ...], float], weights: dict[tuple[str, ...], float], keep: float
) -> dict[tuple[str, ...], float]:
    """The weights scaled, and held at 1, so that the share ``keep`` of all tokens is expected."""
    wanted, scale = keep * sum(cells.values()), float("inf")
    rising = sorted(weights, key=weights.__getitem__)
    up_to = list(accumulate(cells[k] * weights[k] for k in rising))
    for k, expected in zip(reversed(rising), reversed(up_to)):
        if weights[k] * wanted < expected:
            scale = wanted / expected
            break
        wanted -= cells[k]
    return {k: min(1.0, scale * w) for k, w in weights.items()}


def with_mix_weights(
    docs: DataFrame, temper: dict[str, float] = TEMPER, seed: int = 1, keep: float = KEEP,
    targets: Mapping[str, Mapping[str, float]] = MappingProxyType({}),
) -> DataFrame:
    """``docs`` with a struct ``_mix``: cell names, tokens, weight, probability and the draw.

    ``targets`` may state shares of tokens for names of a margin, as in
    ``{"lang": {"en": 0.6}}``; the other names follow ``temper``.
    A token is a word between blanks.  Null sources and languages form a name of
    their own, the empty one.  A document without tokens weighs 0 in every total;
    it is drawn like the rest of its cell, or always where its cell has no token.
    The draw hashes the id, so it is the same in every run; rows that repeat an
    id are kept or left together.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = docs.withColumn(
        "_mix",
        F.struct(
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
            topic_of(text).alias("topic"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_tokens"),
        ),
    )
    totals = named.groupBy(*[F.col(f"_mix.{m}") for m in MARGINS]).agg(F.sum("_mix.n_tokens")).take(MAX_CELLS + 1)
    if len(totals) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {MARGINS}; group rare names first")
    cells = {tuple(r)[:3]: float(r[3]) for r in totals}
    weights = {}
    if sum(cells.values()):
        shares = []
        for at, margin in enumerate(MARGINS):
            sums: dict[str, float] = defaultdict(float)
            for k, v in cells.items():
                sums[k[at]] += v
            shares.append(target_shares(dict(sums), temper[margin], targets.get(margin, {})))
        weights = rake(cells, shares)
    chances = probabilities(cells, weights, keep)
    rows = [(*k, weights.get(k, 0.0), chances.get(k, 1.0)) for k in cells]
    schema = "source string, lang string, topic string, weight double, probability double"
    cell = F.struct(*[F.col(f"_mix.{m}") for m in MARGINS])
    table = docs.sparkSession.createDataFrame(rows, schema).select(
        F.struct(*MARGINS).alias("_cell"), "weight", "probability"
    )
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        named.withColumn("_cell", cell)
        .join(F.broadcast(table), "_cell", "left")
        .withColumn(
            "_mix",
            F.struct(
                "_mix.*", F.col("weight"), F.col("probability"), (draw < F.col("probability")).alias("selected")
            ),
        )
        .drop("_cell", "weight", "probability")
    )


def mixing_weights(
    docs: DataFrame, temper: dict[str, float] = TEMPER, seed: int = 1, keep: float = KEEP,
    targets: Mapping[str, Mapping[str, float]] = MappingProxyType({}),
) -> DataFrame:
    """Cell, tokens, weight, probability and draw of every document."""
    return with_mix_weights(docs.select("doc_id", "text", "source", "lang"), temper, seed, keep, targets).select("doc_id", "_mix.*")


def sample_to_mix(
    docs: DataFrame, temper: dict[str, float] = TEMPER, seed: int = 1, keep: float = KEEP,
    targets: Mapping[str, Mapping[str, float]] = MappingProxyType({}),
) -> DataFrame:
    """The drawn documents, with their own columns."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return with_mix_weights(rows, temper, seed, keep, targets).where("_mix.selected").select("row.*")
