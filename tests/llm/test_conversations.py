"""Conversation repair against a plain search over all edits; the turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from logsieve.llm import conversations
from logsieve.llm.conversations import repair_conversations, sealed

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, initials and repaired lines of the best repair, by trying edits in order of cost and initials."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not text or turn in seen else "cut" if text[-1] not in ".!?" else "")
        seen.add(turn)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        due = [role for role in ("user", "assistant") if role[0] in FOLLOWS[last]]
        ways = [(5, "I", i, role, f"{role}:") for role in due]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] != "gone":
                more = 5 * (faults[i] == "cut")
                ways += [(1 + more, "R", i + 1, new, f"{new}:{text}") for new in due]
                if role and role[0] in FOLLOWS[last]:
                    ways.append((more, "K", i + 1, role, f"{role}:{text}"))
        for more, edit, at, role, line in ways:
            heapq.heappush(heap, (cost + more, audit + edit, at, role[0], (*out, line)))


def test_repairs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 4)  # so that conversations span blocks
    dice = random.Random(4)
    rows, want = [], {}
    for conv in range(150):
        turns = []
        for _ in range(dice.choice([1, 2, 5, 9, 14])):
            text = dice.choice([f"Number {len(turns)}.", f"Number {len(turns)}.", "Yes!", "Cut of", " \t", ""])
            turns.append((dice.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), text))
        rows += [(conv, i, *turn) for i, turn in enumerate(turns)]
        want[conv] = _cheapest(turns)
    dice.shuffle(rows)
    report, edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    costs = {r.conv_id: r.cost for r in report.collect()}
    for r in sealed(edits).collect():
        cost, audit, text = want.pop(r.conv_id)
        assert (costs[r.conv_id], r.audit, r.sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
    assert not want


def test_report_of_odd_turns(spark):
    rows = [
        (1, None, "user", "Hello."),
        (1, 4, "assistant", "Good day."),
        (1, 7, "user", None),
        (1, 7, None, "Bye."),
        (2, None, None, None),
        (None, 1, "user", "Lost."),
        (3, 2, "user", "Same."),
        (3, 2, "user", "Same."),
        (3, 3, "assistant", "No end"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    report, edits = repair_conversations(df)
    columns = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    got = {r.conv_id: tuple(r) for r in report.select(*columns).collect()}
    assert got == {1: (1, 2, 1, 0, 0, 2, 4), 2: (2, 0, 1, 0, 0, 0, 2), 3: (3, 0, 0, 1, 1, 1, 6)}
    assert {r.conv_id: r.audit for r in sealed(edits).collect()} == {1: "KKDD", 2: "D", 3: "DDD"}
    report, edits = repair_conversations(df.limit(0))
    assert report.count() == edits.count() == sealed(edits).count() == 0
