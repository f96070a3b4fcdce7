"""Secrets in texts, found by how badly a tokenizer compresses them.

A byte-pair vocabulary packs several characters of ordinary text into a token,
but only one or two of a random string.  Long runs of key-like characters with
few characters for each token are reported, except for what is random and no
secret: digests of usual lengths, UUIDs, plain numbers and lower-case names.
Fixed patterns for assignments, access keys and long hex strings always count.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm import spans as sp

KINDS = ("assign", "access", "hex", "random")
ASSIGN, ACCESS, HEX, RANDOM = range(4)

ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
KEY_ID = re.compile(r"AKIA[A-Z0-9]+")
HEXES = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Random runs that are no secrets: digests (32 to 128 hex digits), UUIDs, numbers, and names.
HARMLESS = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9+/_=-]+|[A-Z]?[a-z]++(?:[-_/=+]++[A-Z]?[a-z]++|[A-Z][a-z]++)*+[-_/=+]*|[A-Z]+(?:[-_/=+]+[A-Z]+)*[-_/=+]*"
)

#: Most characters for each token of a random string.
MAX_RATIO = 2.0

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; built once in each worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "vocabulary", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def fixed_matches(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed patterns match."""
    found = [(ASSIGN, m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(ACCESS, m.start(), m.end()) for m in KEY_ID.finditer(text) if len(m[0]) >= 20]
    return found + [(HEX, m.start(), m.end()) for m in HEXES.finditer(text)]


def random_runs(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(kind, start, end) of key-like runs with few characters for each token."""
    return [
        (RANDOM, m.start(), m.end())
        for m in RUN.finditer(text)
        if not HARMLESS.fullmatch(m[0]) and len(m[0]) <= MAX_RATIO * len(encoding.encode_ordinary(m[0]))
    ]


def secrets_in(text: str, encoding: tiktoken.Encoding) -> list[dict]:
    """Every span, by start and kind.  Random runs that touch a fixed match add nothing."""
    fixed = fixed_matches(text)
    more = sp.apart_from(fixed, random_runs(text, encoding), len(text))
    found = sorted(fixed + more, key=lambda s: (s[1], s[0]))
    return [{"kind": k, "start": s, "end": e, "base": k != RANDOM, "code": 0} for k, s, e in found]


def find_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Spans of secrets in every document, in order of start and kind.

    ``ranks_file`` is a tiktoken rank file (about 1 MB) that the driver reads and
    sends to the workers.  A null or empty text has no spans.  Repeated rows give
    repeated results.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(sp.SPANS)
    def found(texts: pd.Series) -> pd.Series:
        encoding = vocabulary(ranks.value)
        return pd.Series([secrets_in(t, encoding) if t else [] for t in texts], dtype=object)

    return docs.select("doc_id", found.asNondeterministic()("text").alias("spans"))


def secrets_report(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Counts and digest of the fixed patterns' matches, and all spans, for every document."""
    base = F.filter("spans", lambda s: s["base"])
    return find_secrets(docs, ranks_file).select(
        "doc_id",
        *[sp.count_kind(base, k).alias(f"n_{name}") for k, name in enumerate(KINDS[:RANDOM])],
        sp.digest(base, KINDS).alias("base_sha256"),
        sp.joined(F.col("spans"), KINDS).alias("spans"),
    )
