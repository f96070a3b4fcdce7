"""Repair of conversations whose turns are damaged.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn, all complete.  The cheapest edits that get there are found by
iterative-deepening A*: a depth-first search tries deletion, insertion, keeping
and a change of role, in this order, as long as the cost so far and the least
cost of the rest stay within a bound; if nothing fits, the bound rises.  What a
failed search has learnt about the rest stays in a table, so no part of a
conversation is searched twice under one bound.  Long conversations are searched
a stretch at a time from their end, which keeps the work in proportion to their
length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.near_dedup import groups

#: Costs of edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns in a stretch.
STRETCH = 8
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# Where a conversation stands: at its start, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: For each of these, the initials of turns that may follow, and where they lead.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The turn to put in where one is missing.
WANTED = ("u", "u", "a", "u")
#: Least cost of ending there.
ENDING = (0, 2 * INSERT, INSERT, 0)

CLEAN, GONE, CUT = range(3)


def cheapest_edits(turns: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of a repair, and the initials of its edits: D, I, K or R for each.

    ``turns`` has each turn's role initial and whether it is ``CLEAN``, must be ``GONE`` or is ``CUT`` off.
    Of equally cheap repairs it is the first in ASCII order.
    """
    count = len(turns)
    # What the faults from each turn on cost at least, whatever the roles.
    faults = [0] * (count + 1)
    for at in range(count - 1, -1, -1):
        faults[at] = faults[at + 1] + (0 if turns[at][1] == CLEAN else min(DELETE, TRUNCATED))
    # For each turn and standing, what the rest costs at least.
    least = [[0] * 4 for _ in turns] + [list(ENDING)]

    def edits(at: int, standing: int) -> list[tuple[str, int, int, int]]:
        """Edits in ASCII order: initial, cost, next turn, next standing."""
        wanted = WANTED[standing]
        found = [("I", INSERT, at, FOLLOWS[standing][wanted])]
        if at < count:
            initial, state = turns[at]
            found.insert(0, ("D", DELETE, at + 1, standing))
            if state != GONE:
                more = TRUNCATED if state == CUT else 0
                if initial in FOLLOWS[standing]:
                    found.append(("K", more, at + 1, FOLLOWS[standing][initial]))
                found.append(("R", REROLE + more, at + 1, FOLLOWS[standing][wanted]))
        return found

    def search(at: int, standing: int, end: int) -> str:
        """The first path to turn ``end``, beyond which ``least`` is exact, under rising bounds."""
        while True:
            path: list[str] = []
            steps = edits(at, standing)
            stack = [(at, standing, least[at][standing], steps, iter(steps))]
            while stack:
                here, now, left, steps, untried = stack[-1]
                if here == end and (end < count or not ENDING[now]):
                    return "".join(path)
                for letter, cost, there, then in untried:
                    if cost + least[there][then] <= left:
                        path.append(letter)
                        steps = edits(there, then)
                        stack.append((there, then, left - cost, steps, iter(steps)))
                        break
                else:
                    least[here][now] = max(least[here][now], min(cost + least[there][then] for _, cost, there, then in steps))
                    stack.pop()
                    if path:
                        path.pop()

    for at in range((count - 1) // STRETCH * STRETCH, -1, -STRETCH):
        end = min(at + STRETCH, count)
        for i in range(at, end):
            least[i] = [faults[i] - faults[end] + min(least[end])] * 4
        for standing in range(4):
            search(at, standing, end)
    audit = search(0, START, count)
    return least[0][START], audit


def apply_edits(roles: Sequence[str], texts: Sequence[str], audit: str) -> tuple[list[str], list[str]]:
    """Roles and texts of the repaired conversation."""
    at, standing = 0, START
    out_roles: list[str] = []
    out_texts: list[str] = []
    for letter in audit:
        if letter != "D":
            initial = roles[at][:1] if letter == "K" else WANTED[standing]
            standing = FOLLOWS[standing][initial]
            out_roles.append(roles[at] if letter == "K" else ROLES[initial])
            out_texts.append("" if letter == "I" else texts[at])
        at += letter != "I"
    return out_roles, out_texts


def _repaired(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for group in groups(batches, "conv_id"):
        roles, texts = group["role"].tolist(), group["text"].tolist()
        seen: set[tuple[str, str]] = set()
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        turns = []
        for role, text in zip(roles, texts):
            end = text.rstrip(BLANKS)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            turns.append((role[:1], CLEAN if fault is None else CUT if fault == "truncated" else GONE))
        numbers = group["number"][group["numbered"]]
        gaps = int(numbers.max()) - int(numbers.min()) + 1 - len(set(numbers.tolist())) if len(numbers) else 0
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        cost, audit = cheapest_edits(turns)
        rows.append((group["conv_id"][0], gaps, *faults.values(), illegal, cost, audit, *apply_edits(roles, texts, audit)))
        if len(rows) >= 10_000:
            yield _frame(rows)
            rows = []
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts"]
    return pd.DataFrame(rows, columns=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by
    number, null ones first, and by role and text where numbers are equal.  Null roles
    and texts count as one space.  A turn is blank, or else a duplicate of an earlier
    one in role and text, or else truncated if it does not end in ``.``, ``!`` or
    ``?``.  Blank and duplicate turns have to go.  ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``roles`` and ``texts`` are those of the repaired conversation, which may be empty.

    A conversation is one unit of work: it has to fit into a task.
    """
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("number"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "roles array<string>, texts array<string>")
    return ordered.drop("turn").mapInPandas(_repaired, schema)
