"""Conversation repair against a plain search over all repairs; the turns are made up."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from marketlake.llm.conversations import cheapest_edits, repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair, by visiting partial repairs from the cheapest on."""
    before = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}  # roles that may stand before each role
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        for role in (r for r in "sua" if last in before[r]):
            if role != "s":
                heapq.heappush(waiting, (cost + 5, audit + "I", at, role))
            if at < len(turns) and turns[at] != "x":
                extra = 5 * turns[at].isupper()
                if turns[at].lower() == role:
                    heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, role))
                if role != "s":
                    heapq.heappush(waiting, (cost + 1 + extra, audit + "R", at + 1, role))
        if at < len(turns):
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, last))


def test_cheapest_repairs_of_random_turns():
    pick = random.Random(1)
    for _ in range(3000):
        turns = "".join(pick.choices("suaoSUAOx", (1, 6, 6, 1, 1, 2, 2, 1, 2), k=pick.randrange(12)))
        assert cheapest_edits(turns) == cheapest(turns), turns


def test_long_conversations_in_segments():
    pick = random.Random(2)
    for size in (48, 49, 96, 97, 300):
        turns = "".join(pick.choices("suaoUAx", (1, 9, 9, 1, 1, 1, 2), k=size))
        assert repair(turns) == cheapest(turns)


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "user", "Two? \n"), (2, 8, "assistant", "cut off"),
        (3, None, None, None), (3, None, "user", "\t \r\n"),
        (4, 1, "assistant", "I begin."),
        (None, 5, "user", "No conversation."), (None, 6, "assistant", "None."),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", at string").repartition(3)
    found = {r.conv_id: r for r in repair_report(df).collect()}
    assert found.keys() == {1, 2, 3, 4, None}
    counts = {c: tuple(r)[1:8] for c, r in found.items()}
    assert counts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts[2] == (3, 0, 1, 1, 2, *cheapest("uxuA"))
    assert counts[3] == (0, 2, 0, 0, 1, 4, "DD")
    assert counts[4] == (0, 0, 0, 0, 0, 2, "D")
    turns = sorted(repaired_turns(df).collect(), key=lambda r: (r.conv_id or 0, r.position))
    for conv_id, row in found.items():
        text = "\n".join(f"{t.role}:{t.text}" for t in turns if t.conv_id == conv_id)
        assert row.repaired_sha256 == sha256(text.encode()).hexdigest()
    assert not repair_report(df.limit(0)).collect()
