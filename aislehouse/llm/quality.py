"""Quality rules as a ledger of failure bits.

Each document is measured once and each rule is evaluated once.  The ledger
keeps the measurements and one bit for each failed rule.  A policy is a named,
versioned set of rules; applying one, or asking what each of its rules removes,
is bit arithmetic over the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouts")

#: Rules by bit: a name, and when a document with measurements ``m`` fails.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    ("too_few_words", lambda m: m["n_words"] < 50),
    ("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbol_heavy", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: (m["n_dup_lines"] >= 3) & (100 * m["n_dup_lines"] > 30 * m["n_lines"])),
    ("shouting", lambda m: 5 * m["n_shouts"] > m["n_words"]),
    ("odd_word_length", lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in self.rules)


#: The rules no policy may drop.
BASE = Policy("base", ("too_few_words", "repeated_phrases"))
#: All rules; the policy in force.
STRICT = Policy("strict-1", tuple(name for name, _ in RULES))


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space.  A word counts as repeated
    when it stands in a window of three words that occurs twice or more.
    """
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: set = set()
        twice = {w for w in windows if w in seen or seen.add(w)}
        end = 0
        for at, window in enumerate(windows):
            if window in twice:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(w.endswith(b"!!") for w in words),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measure_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t or "") for t in texts], columns=MEASURES)


# Not to be moved below filters and run a second time there.
_measured = _measure_all.asNondeterministic()


def failure_bits(measures: Column) -> Column:
    """One bit for each rule that the measurements fail."""
    bits = F.lit(0).cast("long")
    for bit, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(fails(measures), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return bits


def with_ledger(docs: DataFrame, column: str = "_ledger") -> DataFrame:
    """``docs`` with a struct column: the measurements and ``failed``, the failure bits."""
    return docs.withColumn(column, _measured("text")).withColumn(
        column, F.col(column).withField("failed", failure_bits(F.col(column)))
    )


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits passes ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def quality_ledger(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The ledger of every document, and the verdict of the base rules and of ``policy``.

    A null text counts as empty, and an empty text fails for having no words.
    Repeated rows are judged alike, each for itself.
    """
    ledger = with_ledger(docs.select("doc_id", "text")).select("doc_id", "_ledger.*")
    base = ~passes(F.col("failed"), BASE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"),
        (~base & passes(F.col("failed"), policy)).alias("kept"),
        "failed", "n_lines", "n_shouts", F.lit(policy.version).alias("policy"),
    )


def keep_passing(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents that pass the base rules and ``policy``, with their own columns."""
    failed = F.col("_ledger.failed")
    rows = with_ledger(docs.select(F.struct("*").alias("row"), "text"))
    return rows.where(passes(failed, BASE) & passes(failed, policy)).select("row.*")


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` removes: in all, and alone.

    ``removed_alone`` counts the documents that would come back if the policy
    dropped the rule.  Both counts come from the failure bits alone.
    """
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask))
    rules = [(bit, name) for bit, (name, _) in enumerate(RULES) if name in policy.rules]
    counts = ledger.agg(
        *[F.count_if(hit.bitwiseAND(F.lit(1 << bit)) != 0).alias(f"all_{bit}") for bit, _ in rules],
        *[F.count_if(hit == (1 << bit)).alias(f"alone_{bit}") for bit, _ in rules],
    )
    rows = ", ".join(f"struct('{name}' AS rule, all_{bit} AS removed, alone_{bit} AS removed_alone)" for bit, name in rules)
    return counts.selectExpr(f"inline(array({rows}))")
