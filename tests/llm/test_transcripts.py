"""Conversation repair against a search in order of cost, on made-up turns."""

from __future__ import annotations

import heapq
import random

from aislehouse.llm import transcripts

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_search(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The first complete repair in order of cost, then edits."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, wanted))
        if at < len(turns):
            role, state = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            more = 5 * (state == transcripts.CUT)
            if state != transcripts.GONE:
                heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, wanted))
                if (last, role) in NEXT:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(8)
    for i in range(4000):
        size = rng.randint(0, 10) if i % 20 else rng.randint(40, 200)
        turns = [(rng.choice(["s", "u", "u", "u", "a", "a", "a", " ", ""]), rng.choice([0, 0, 0, 1, 2])) for _ in range(size)]
        assert transcripts.cheapest_edits(turns) == plain_search(turns)


def test_long_conversations_take_linear_time():
    turns = [("u", i % 3) for i in range(50_000)]
    cost, edits = transcripts.cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns) and cost > 0


def test_repaired_conversations(spark):
    # Made-up conversations: one that is fine, one with every fault, and one of which nothing is left.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, None, None, None), (2, 3, "user", "What?"), (2, 3, "user", "What?"), (2, 5, "user", "It is blue."), (2, 8, "user", "And th"),
        (3, 0, "user", " \n"), (3, 1, "tool", "cut"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, number string")
    found = {r.conv_id: r for r in transcripts.repair_conversations(turns.repartition(5)).collect()}
    faults = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal)
    assert (faults(found[1]), found[1].cost, found[1].audit) == ((0, 0, 0, 0, 0), 0, "KKK")
    assert (faults(found[2]), found[2].cost, found[2].audit) == ((3, 1, 1, 1, 4), 7, "DKDRD")
    assert (found[2].roles, found[2].texts) == (["user", "assistant"], ["What?", "It is blue."])
    assert (faults(found[3]), found[3].cost, found[3].audit, found[3].roles) == ((0, 1, 0, 1, 1), 4, "DD", [])
    assert transcripts.repair_conversations(turns.where("false")).count() == 0
