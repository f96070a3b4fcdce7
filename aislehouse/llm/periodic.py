"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run of period q is cut into blocks of L words, L being the power of two up to
q.  Any run that repeats its period four times holds two neighbouring blocks that
both occur again q words later.  For each L, all blocks are compared with all
places between L and 2 L words later at once: the sum of squared differences of
the word numbers is a convolution, computed exactly by number-theoretic
transforms, and it is zero where a block occurs.  Each distance found that way is
extended, word by word, to the longest stretch that keeps it.

Blocks with a word that does not return within 2 L words cannot occur again and
are left out before, as are those inside a run of a smaller period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least this many words, and its period this many times.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words searched together, and numbers transformed together.
WORDS_AT_ONCE, NUMBERS_AT_ONCE = 1 << 20, 1 << 20

#: A prime with roots of unity for transforms of up to 2^27 numbers, and a generator.
PRIME, GENERATOR = 15 * 2**27 + 1, 31

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _roots(size: int, root: int) -> np.ndarray:
    """The first ``size`` powers of ``root``."""
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers[:size]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, its values in bit-reversed order."""
    size = rows.shape[1]
    half = size // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        roots = _roots(half, pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME))
        rows = np.stack([(a + b) % PRIME, (a - b) * roots % PRIME], axis=2).reshape(-1, size)
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are ``rows``."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        roots = _roots(half, pow(GENERATOR, -(PRIME - 1) // (2 * half), PRIME))
        a, b = pairs[:, :, 0], pairs[:, :, 1] * roots % PRIME
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME], axis=2).reshape(-1, size)
        half *= 2
    return rows * pow(size, -1, PRIME) % PRIME


def occurrences(numbers: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` numbers from ``begins`` and the distances, ``size`` to 2 ``size`` - 1, at which they recur.

    Blocks are told by their place in ``begins``.  Sums are exact modulo a prime, so
    a distance may, very rarely, be wrong, but none is missed.
    """
    blocks = np.lib.stride_tricks.sliding_window_view(numbers, size)[begins] % PRIME
    after = np.lib.stride_tricks.sliding_window_view(numbers, 2 * size - 1)[begins + size] % PRIME
    turned = np.concatenate([blocks[:, ::-1], np.zeros_like(blocks)], axis=1)
    padded = np.concatenate([after, np.zeros((len(after), 1), np.int64)], axis=1)
    products = restore(transform(turned) * transform(padded) % PRIME)[:, size - 1 : 2 * size - 1]
    squares = np.cumsum(padded * padded % PRIME, axis=1)
    squares[:, size:] -= squares[:, :-size].copy()
    sums = squares[:, size - 1 : 2 * size - 1] + (blocks * blocks % PRIME).sum(axis=1)[:, None] - 2 * products
    block, distance = np.nonzero(sums % PRIME == 0)
    return block, distance + size


def find_runs(numbers: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of texts that lie one after the other in ``numbers``.

    ``ends`` are the places after each text, where ``numbers`` has a number that
    occurs nowhere else.
    """
    longest = int(np.diff(ends, prepend=-1).max()) - 1 if len(ends) else 0
    # The blocks and what follows them may reach beyond the last text.
    numbers = np.concatenate([numbers, np.arange(1, 2 * longest + 8) + numbers.max(initial=0)])
    order = np.argsort(numbers, kind="stable")
    returns = np.full(len(numbers), len(numbers))
    again = numbers[order[1:]] == numbers[order[:-1]]
    returns[order[:-1][again]] = np.diff(order)[again]

    found: set[tuple[int, int, int]] = set()
    size = 1
    while LEAST_PERIODS * size <= longest:
        covered = np.zeros(len(numbers), np.int64)
        if found:
            starts, stops, _ = np.array(list(found)).T
            np.maximum.at(covered, starts, stops)
            covered = np.maximum.accumulate(covered)
        begins = np.arange(0, len(numbers) - 3 * size, size)
        recur = np.maximum.reduceat(returns, np.append(begins, begins[-1] + size))[:-1] < 2 * size
        recur &= covered[begins] < begins + 3 * size - 1
        # Two neighbours are needed.
        recur &= np.append(recur[1:], False) | np.append(False, recur[:-1])
        begins = begins[recur]
        hits: list[np.ndarray] = []
        step = max(1, NUMBERS_AT_ONCE // (2 * size))
        for at in range(0, len(begins), step):
            block, distance = occurrences(numbers, begins[at : at + step], size)
            hits.append(np.stack([begins[at : at + step][block], distance]))
        begin, distance = np.concatenate(hits, axis=1) if hits else np.zeros((2, 0), np.int64)
        codes = begin // size * (2 * size) + distance  # that of the next block is greater by 2 size
        seeds = np.isin(codes + 2 * size, codes) & (covered[begin] < begin + distance + size)
        text = np.searchsorted(ends, begin[seeds], side="right")
        alike = pd.DataFrame({"text": text, "period": distance[seeds], "begin": begin[seeds]})
        for (text, period), group in alike.groupby(["text", "period"])["begin"]:
            first = int(ends[text - 1]) + 1 if text else 0
            own = numbers[first : ends[text]]
            # Where words ``period`` apart differ; each seed lies between two such places.
            breaks = np.concatenate([[-1], np.flatnonzero(own[:-period] != own[period:]), [len(own) - period]])
            after = np.unique(np.searchsorted(breaks, group.to_numpy() - first, side="left"))
            for left, right in zip(breaks[after - 1] + 1 + first, breaks[after] + period + first):
                if right - left >= max(LEAST_WORDS, LEAST_PERIODS * period) and covered[left] < right:
                    found.add((int(left), int(right), int(period)))
        size *= 2
    return sorted(found)


def _searched(texts: pd.Series) -> Iterator[tuple[list, str]]:
    """The runs and the collapsed text of each text."""
    waiting: list[list[bytes]] = []
    numbers: list[int] = []
    ends: list[int] = []
    names: dict[bytes, int] = {}

    def settle() -> Iterator[tuple[list, str]]:
        runs: list[list[tuple[int, int, int]]] = [[] for _ in waiting]
        at = np.array(ends, np.int64)
        for start, end, period in find_runs(np.array(numbers, np.int64), at):
            text = int(np.searchsorted(at, start))
            first = ends[text - 1] + 1 if text else 0
            runs[text].append((start - first, end - start, period))
        for words, own in zip(waiting, runs):
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = [w for w, k in zip(words, kept) if k]
            yield own, b" ".join(words).decode()
        for held in (waiting, numbers, ends, names):
            held.clear()

    for text in texts:
        words = (text or "").encode().split()  # bytes split at ASCII white space only
        waiting.append(words)
        numbers += [names.setdefault(w, len(names)) for w in words]
        ends.append(len(numbers))
        names[b" %d" % len(ends)] = len(names)  # a number of its own: no word has a blank
        numbers.append(len(names) - 1)
        if len(numbers) >= WORDS_AT_ONCE:
            yield from settle()
    if waiting:
        yield from settle()


@F.pandas_udf(T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
def _runs(texts: pd.Series) -> pd.DataFrame:
    rows = [([{"start": s, "length": n, "period": p} for s, n, p in runs], text) for runs, text in _searched(texts)]
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the text without repetitions, for every row of ``docs``.

    Words are runs of anything but ASCII white space, numbered from 0.  A run is a
    stretch with smallest period q, at least 6 and 4 q words long, that no
    neighbouring word extends; runs are in order of start, then period, and may
    overlap.  ``collapsed`` has the words, joined by single spaces, that no run
    contains after its first q words.  A null or blank text has no runs and an empty
    ``collapsed``.  Repeated rows give repeated results.
    """
    return docs.select("doc_id", _runs.asNondeterministic()("text").alias("r")).select("doc_id", "r.*")


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text, for every row.

    Of equally long runs the first counts, then that of the smallest period.
    Without any run ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        F.col("top.start").alias("start"),
        (-F.col("top.l")).alias("length"),
        F.col("top.period").alias("period"),
        F.floor(-1000 * F.col("top.l") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
