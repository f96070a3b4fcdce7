"""Periodic runs against a search of every stretch, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aislehouse.llm import periodic


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, without those that a smaller period explains."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, alike in enumerate(same):
            if alike:
                continue
            own = words[start : at + period]
            if len(own) >= max(6, 4 * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, len(own), period))
            start = at + 1
    return sorted(found)


def made_up_text(rng: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < rng.randint(0, 160):
        if rng.random() < 0.5:
            unit = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 14))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 120)]
        else:
            words += rng.choices("abcdefgh", k=rng.randint(1, 9))
    return words


def test_runs_equal_a_search_of_every_stretch(spark, monkeypatch):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", 500)
    rng = random.Random(4)
    texts = [made_up_text(rng) for _ in range(600)] + [["na"] * 5000, [str(i % 97) for i in range(5000)]]
    rows = [(i, "  ".join(t)) for i, t in enumerate(texts)] + [(-1, None), (-2, ""), (-3, " \n\t"), (-3, "é é é é é é")]
    found = periodic.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id < 0:
            assert (len(r.runs), r.collapsed) == ((1, "é") if r.runs else (0, ""))
            continue
        words = texts[r.doc_id]
        runs = [tuple(run) for run in r.runs]
        assert runs == plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_transforms_can_be_undone(size):
    rows = np.random.default_rng(1).integers(0, periodic.PRIME, (3, size))
    assert (periodic.restore(periodic.transform(rows)) == rows).all()


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b a b y y y y y y y y y y"), (2, "a b")], "doc_id long, text string")
    first, second = sorted(periodic.run_digests(periodic.periodic_runs(docs)).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 10, 2, 5000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
