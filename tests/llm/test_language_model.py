"""The backoff model against a plain count of n-grams, and its probabilities against their sum."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislehouse.llm import jobs, katz

WORDS = ["sun", "Sea", "sky", "ice", "fog", "dew", "mud", "oak"]


def made_up_texts(count: int) -> list[str | None]:
    """Made-up texts in which some words follow others more often, with odd rows among them."""
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "sun", "sun", "unheard words here", "é \x1c ü"]
    for _ in range(count):
        words = [rng.choice(WORDS)]
        for _ in range(rng.randint(0, 30)):
            at = WORDS.index(words[-1])
            words.append(WORDS[(at + rng.choice([1, 1, 1, 2, 5])) % len(WORDS)])
        texts.append("  ".join(words))
    return texts


def tokens_of(text: str | None) -> list[str]:
    return (text or "").encode().lower().decode().replace("\x1c", "\x00").split() + ["</s>"]


def plain_model(texts: list[str | None], order: int):
    """P(word | context) by recursion over counted n-grams, with the words of the model."""
    grams = [Counter() for _ in range(order)]
    for text in texts:
        padded = ["<s>"] * (order - 1) + tokens_of(text)
        for i in range(order - 1, len(padded)):
            for n in range(order):
                grams[n][tuple(padded[i - n : i + 1])] += 1
    discounts = [katz.good_turing({r: n for r, n in Counter(g.values()).items() if r <= 20}) for g in grams]
    kept = lambda n, c: float(discounts[n](katz.np.array([c]))[0])
    total = sum(grams[0].values())
    follow: dict = {}
    for n in range(1, order):
        for gram, count in grams[n].items():
            follow.setdefault(gram[:-1], {})[gram[-1]] = count

    def chance(word: str | None, context: tuple) -> float:
        if not context:
            if (word,) in grams[0]:
                return kept(0, grams[0][word,]) * grams[0][word,] / total
            return sum((1 - kept(0, c)) * c for c in grams[0].values()) / total
        seen = follow.get(context, {})
        whole = sum(seen.values())
        if word in seen:
            return kept(len(context), seen[word]) * seen[word] / whole
        if not seen:
            return chance(word, context[1:])
        left = 1 - sum(kept(len(context), c) * c / whole for c in seen.values())
        return left / (1 - sum(chance(w, context[1:]) for w in seen)) * chance(word, context[1:])

    return chance, {g[0] for g in grams[0]}, grams[0], total


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "PORTION_BYTES", 3000)  # so that n-grams meet from several portions
    monkeypatch.setattr(katz, "PART_KEYS", 300)
    texts = made_up_texts(150)
    trains = [i % 5 != 1 for i in range(len(texts))]
    chance, words, counts, total = plain_model([t for t, used in zip(texts, trains) if used], order)
    for context in [(), ("sun",), ("<s>",), ("sun", "sea"), ("<s>", "<s>"), ("unheard", "of")][: 6 if order > 2 else 2 * order - 1]:
        context = context[-(order - 1) :] if order > 1 else ()
        assert sum(chance(w, context) for w in [*words, None]) == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in katz.katz_scores(docs.repartition(3), F.col("doc_id") % 5 != 1, order).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        padded = ["<s>"] * (order - 1) + tokens_of(text)
        places = range(order - 1, len(padded))
        want = sum(math.log10(chance(padded[p], tuple(padded[p - order + 1 : p]))) for p in places)
        base = sum(math.log10((counts[padded[p],] + 1) / (total + len(words) + 1)) for p in places)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not trains[i], len(places), total)
        assert r.n_known == sum((padded[p],) in counts for p in places)
        assert r.score == pytest.approx(want, rel=1e-9) and r.base_score == pytest.approx(base, rel=1e-9)


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id long, text string")
    assert katz.katz_scores(docs.where("false"), F.lit(True)).count() == 0
    found = katz.katz_scores(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_tokens, r.n_known, r.score) for r in found) == [(1, 0, 0.0), (3, 0, 0.0)]


def test_documents_without_an_id_are_learned_from_and_ids_stay_exact(spark, tmp_path):
    big = 2**60 + 1  # no float has this value
    docs = spark.createDataFrame([(None, "sun sea"), (big, "sun"), (None, "sun sea sky")], "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.language_model_scores(spark, str(tmp_path)).collect()
    big_held_out = zlib.crc32(str(big).encode()) % 7 == 2
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens) for r in found) == [(0, False, 3), (0, False, 4), (big, big_held_out, 2)]
    assert {r.train_tokens for r in found} == {7 if big_held_out else 9}


def test_a_portion_keeps_positions_in_32_bits():
    portion = katz.Portion(made_up_texts(20), katz.np.ones(27, bool), 3)
    assert {a.dtype.itemsize for a in [*portion.grams, *portion.contexts]} == {4}
