"""Personal data in texts, by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers;
what they match always counts.  Looser patterns add candidates: spelled-out
addresses, IPv6, numbers with other groupings.  Three labelers vote on every
candidate: its form, a gazetteer of known parts, and the words before it.
Expectation maximisation over the votes of the whole corpus estimates how
reliable each labeler is for each kind.  A logistic classifier then learns from
the resulting probabilities, weighing votes and shape, and decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm import spans as sp
from aislehouse.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: Candidates other than the fixed patterns' need this probability.
SURE = 0.9

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})+")
IPV6 = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
LOCAL = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: Common top-level domains, leading digits of card issuers, and common calling codes.
TOP_DOMAINS = ("com", "de", "edu", "es", "eu", "fr", "gov", "info", "io", "it", "net", "nl", "org", "uk")
ISSUERS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "64", "65")
CALLING_CODES = ("1", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")

#: Words shortly before a span that speak for its kind, and such that speak against any.
CUES = {
    EMAIL: re.compile(r"(?i)mail|contact|write|kontakt|correo"),
    IP: re.compile(r"(?i)\bip\b|host|server|login|address|adress"),
    CARD: re.compile(r"(?i)card|visa|master|amex|credit|karte|carte|tarjeta"),
    PHONE: re.compile(r"(?i)phone|call|tel|mobile|fax|anruf|appel|llama"),
}
AGAINST = re.compile(r"(?i)version|isbn|issn|doi|section|page|order|invoice|[=#/]\W*$")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each domain backwards so that the time stays linear."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def _count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def fixed_matches(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed patterns match."""
    found = [(EMAIL, *at) for at in _emails(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return found
    for m in DOTTED.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((IP, m.start(), m.end()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((CARD, m.start(), m.end()))
    if "+" in text:
        found += [(PHONE, m.start(), m.end()) for m in PLUS.finditer(text) if 8 <= _count_digits(m[0]) <= 15]
    return found


def loose_matches(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of further candidates."""
    found = []
    if re.search(r"[(\[]at[)\]]", text):
        found += [(EMAIL, m.start(), m.end()) for m in SPELLED.finditer(text)]
    if re.search("[0-9]", text):
        found += [(IP, m.start(), m.end()) for m in IPV6.finditer(text)] if text.count(":") > 6 else []
        found += [(CARD, m.start(), m.end()) for m in DIGITS.finditer(text) if 13 <= _count_digits(m[0]) <= 19]
        found += [(PHONE, m.start(), m.end()) for m in LOCAL.finditer(text)]
    return found


def _known(kind: int, span: str) -> bool:
    """The gazetteer: whether a part of the span is a known one."""
    if kind == EMAIL:
        return span.rpartition(".")[2].strip(" )]").lower() in TOP_DOMAINS
    if kind == IP:
        return span.split(".")[0] not in ("0", "127", "255") and not span.startswith("::")
    digits = re.sub("[^0-9]", "", span)
    return digits.startswith(ISSUERS if kind == CARD else CALLING_CODES)


def code_of(text: str, kind: int, start: int, end: int, fixed: bool) -> int:
    """Votes and shape of a candidate in one number.

    In base 3: the votes of form, gazetteer and context (0 against, 1 none, 2
    for); above them two bits: whether the span stands free, whether it is grouped.
    """
    span, before = text[start:end], text[max(0, start - 24) : start]
    form = 2 if fixed else 0 if kind == CARD else 1
    gazetteer = 2 if _known(kind, span) else 0
    context = 2 if CUES[kind].search(before) else 0 if AGAINST.search(before) else 1
    free = not (before[-1:].isalnum() or text[end : end + 1].isalnum())
    grouped = bool(re.search("[ ()-]", span))
    return form + 3 * gazetteer + 9 * context + 27 * free + 54 * grouped


def candidates(text: str) -> list[dict]:
    """Every candidate span, the fixed patterns' first where two of a kind overlap."""
    fixed = fixed_matches(text)
    found = [(k, s, e, True) for k, s, e in fixed]
    loose = loose_matches(text)
    for kind in {k for k, _, _ in loose}:
        same = [[span for span in spans if span[0] == kind] for spans in (fixed, loose)]
        found += [(k, s, e, False) for k, s, e in sp.apart_from(*same, len(text))]
    return [
        {"kind": k, "start": s, "end": e, "base": b, "code": code_of(text, k, s, e, b)} for k, s, e, b in sorted(found)
    ]


@F.pandas_udf(sp.SPANS)
def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([candidates(t) if t else [] for t in texts], dtype=object)


def votes_of(codes: np.ndarray) -> np.ndarray:
    """The three votes in each code, one column for each labeler."""
    return np.stack([codes % 3, codes // 3 % 3, codes // 9 % 3], axis=1)


def posteriors(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For one kind: how probably candidates of each code are personal data.

    Labelers err independently of each other.  The start trusts each of them
    at 80 %, which also settles which of the two classes is which.
    """
    votes = votes_of(codes)
    chance = np.array([[0.8, 1.0, 0.2], [0.2, 1.0, 0.8]])  # of a vote in each class, up to a factor
    tables, prior = np.repeat((chance / chance.sum(axis=1, keepdims=True))[:, None, :], 3, axis=1), 0.5
    for _ in range(rounds):
        likely = np.stack([np.prod([tables[c, k, votes[:, k]] for k in range(3)], axis=0) for c in (0, 1)])
        yes, no = prior * likely[1], (1 - prior) * likely[0]
        p = yes / (yes + no)
        weights = np.stack([counts * (1 - p), counts * p])
        prior = (weights[1].sum() + 1) / (counts.sum() + 2)
        for c in (0, 1):
            for k in range(3):
                sums = np.bincount(votes[:, k], weights=weights[c], minlength=3) + 0.5
                tables[c, k] = sums / sums.sum()
    return p


def features(kinds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Classifier inputs: for each kind a constant, the three votes and the two shape bits."""
    own = np.column_stack([np.ones(len(codes)), votes_of(codes) - 1.0, codes // 27 % 2, codes // 54 % 2])
    return (np.eye(len(KINDS))[kinds][:, :, None] * own[:, None, :]).reshape(len(codes), -1)


def train(patterns: pd.DataFrame, steps: int = 50) -> dict[tuple[int, int], float]:
    """The classifier's probability for each (kind, code) in ``patterns`` (kind, code, count)."""
    kinds, codes, counts = (patterns[c].to_numpy() for c in ("kind", "code", "count"))
    target = np.zeros(len(patterns))
    for kind in np.unique(kinds):
        own = kinds == kind
        target[own] = posteriors(codes[own], counts[own])
    x, w = features(kinds, codes), np.zeros(features(kinds, codes).shape[1])
    for _ in range(steps):  # Newton's method, with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (counts * (target - p)) - 0.1 * w).clip(-3, 3)
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return {(int(k), int(c)): float(v) for k, c, v in zip(kinds, codes, p)}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    ``spans`` (kind, start, end, base, code) are in order of kind and start.
    The classifier is trained on the counts of (kind, code) over all documents;
    there are under 500 of those however large the corpus.  A null or empty text
    has no spans.  Repeated rows give repeated results.
    """
    found = stored(docs.select("doc_id", _candidates("text").alias("spans")), "personal-data")
    one = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.code").count()
    patterns = one.toPandas().sort_values(["kind", "code"])
    sure = sorted(k * 1000 + c for (k, c), p in train(patterns).items() if p >= SURE) if len(patterns) else []
    known = F.array(*map(F.lit, sure)) if sure else F.array().cast("array<int>")
    keep = lambda s: s["base"] | F.array_contains(known, s["kind"] * 1000 + s["code"])
    return found.select("doc_id", F.filter("spans", keep).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and digest of the fixed patterns' matches, and all spans, for every document."""
    base = F.filter("spans", lambda s: s["base"])
    return find_personal_data(docs).select(
        "doc_id",
        *[sp.count_kind(base, k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        sp.digest(base, KINDS).alias("base_sha256"),
        sp.joined(F.col("spans"), KINDS).alias("spans"),
    )
