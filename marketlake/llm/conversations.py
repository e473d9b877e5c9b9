"""Repair the turn order of conversations with the cheapest edits.

A well-formed conversation has an optional system turn, then pairs of user and assistant
turns, or no turn at all. Turns may be kept, given another role, deleted or inserted. A
depth-first branch-and-bound search finds the cheapest edits:

* an explicit stack holds open prefixes; edits are tried in ASCII order of their letters,
  so of equally cheap repairs the first one found is the one to return,
* a lower bound on the cost of the remaining turns and the best repair so far (the
  incumbent) cut prefixes that cannot win,
* for each turn and role reached, a dominance table cuts prefixes no cheaper than an
  earlier one.

Long conversations are searched in segments: for each role that may stand before a
segment and each that may end it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of each truncated turn that stays
SEGMENT = 48  # turns searched at once

# What the repaired turns so far end with: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FINISHED = (NOTHING, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
SPACE = "\\x20\\x09-\\x0D"

# A turn's letter for the search: s, u, a or o (other role), upper case if truncated; x must go.
MUST_GO = "x"


def _next_role(last: int) -> int:
    return ASSISTANT if last == USER else USER


def _edits(letter: str | None, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Possible edits in ASCII order: letter, cost, role reached, turns used."""
    wanted = _next_role(last)
    if letter:
        yield DELETE, COST[DELETE], last, 1
    yield INSERT, COST[INSERT], wanted, 0
    if letter and letter != MUST_GO:
        extra = TRUNCATED_COST if letter.isupper() else 0
        own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
        if own == wanted or (own == SYSTEM and last == NOTHING):
            yield KEEP, COST[KEEP] + extra, own, 1
        yield REROLE, COST[REROLE] + extra, wanted, 1


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, last: int = NOTHING, ends: tuple[int, ...] = FINISHED) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``last`` to one of ``ends``."""
    rest = [0]
    for letter in reversed(turns):
        rest.append(rest[-1] + (COST[DELETE] if letter == MUST_GO or letter.isupper() else 0))
    rest.reverse()
    best: tuple[int, str] | None = None
    cheapest: dict[tuple[int, int], int] = {}
    stack = [(0, last, 0, "")]
    while stack:
        at, last, cost, audit = stack.pop()
        if best and cost + rest[at] >= best[0]:
            continue
        if cost >= cheapest.get((at, last), cost + 1):
            continue
        cheapest[at, last] = cost
        if at == len(turns) and last in ends:
            best = cost, audit
        letter = turns[at] if at < len(turns) else None
        options = [(at + used, to, cost + more, audit + edit) for edit, more, to, used in _edits(letter, last)]
        stack.extend(reversed(options))
    return best


def repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation of any length."""
    reached = {NOTHING: (0, "")}
    cut = range(0, max(1, len(turns)), SEGMENT)
    for start in cut:
        part = turns[start : start + SEGMENT]
        ends = [FINISHED] if start == cut[-1] else [(NOTHING,), (SYSTEM,), (USER,), (ASSISTANT,)]
        ways: dict[int, tuple[int, str]] = {}
        for goal in ends:
            found = [
                (cost + more[0], audit + more[1])
                for last, (cost, audit) in reached.items()
                if (more := cheapest_edits(part, last, goal))
            ]
            if found:
                ways[goal[-1]] = min(found)
        reached = ways
    return reached[ASSISTANT]


@dataclass
class Conversation:
    """What is known of a conversation before its texts arrive."""

    turns: list[str] = field(default_factory=list)
    initials: str = ""  # of the last turn
    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        """Take note of the next turn."""
        initial = role[:1]
        if self.turns and self.initials + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initials = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        if fault:
            self.faults[fault] += 1
        letter = initial if initial in ("s", "u", "a") else "o"
        self.turns.append(MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault else letter)

    @property
    def gaps(self) -> int:
        return 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns


def _in_order(conversations: DataFrame) -> DataFrame:
    """Each turn twice, in one partition per conversation: first all without, then all with their texts.

    So a task knows a conversation's edits before its texts pass, and holds none of them.
    """
    rows = conversations.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    ).repartition("conv_id")
    order = ["turn", "role", "text"]
    rows = rows.withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    last = F.regexp_extract("text", f"([^{SPACE}])[{SPACE}]*\\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")
    return (
        rows.withColumn("fault", fault)
        .select("conv_id", "turn", "role", "text", "at", "fault", both)
        .withColumn("text", F.when(F.col("with_text"), F.col("text")))
        .sortWithinPartitions("conv_id", "with_text", "at")
    )


Turn = tuple[str, str | None, str | None]  # edit, role and text after it (none if deleted)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, int, str, Iterator[Turn]]]:
    """Each conversation with its facts, cost, edits and turns; the turns are read as they are used."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)

    def edited(audit: str) -> Iterator[Turn]:
        nonlocal row
        last = NOTHING
        for edit in audit:
            if edit == INSERT:
                last = _next_role(last)
                yield edit, NAMES[last], ""
                continue
            if edit == DELETE:
                yield edit, None, None
            elif edit == KEEP and row["role"][:1] == "s":
                last = SYSTEM
                yield edit, row["role"], row["text"]
            else:
                last = _next_role(last)
                yield edit, row["role"] if edit == KEEP else NAMES[last], row["text"]
            row = next(rows, None)

    while row is not None:
        conv_id, known = row["conv_id"], Conversation()
        while not row["with_text"]:
            known.add(row["turn"], row["role"], row["fault"])
            row = next(rows)
        cost, audit = repair("".join(known.turns))
        turns = edited(audit)
        yield conv_id, known, cost, audit, turns
        for _ in turns:  # whatever was not used
            pass


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: the turns of the repaired conversations.

    Takes what ``repair_report`` takes. Deleted turns are left out; positions count from 0.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, _, _, _, turns in _repaired(batches):
            kept, position = [], 0
            for edit, role, text in turns:
                if edit != DELETE:
                    kept.append({"conv_id": conv_id, "position": position, "edit": edit, "role": role, "text": text})
                    position += 1
                if len(kept) == 1_000:
                    yield pa.RecordBatch.from_pylist(kept, schema)
                    kept = []
            yield pa.RecordBatch.from_pylist(kept, schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    )
    return _in_order(conversations).mapInArrow(
        write, "conv_id long, position long, edit string, role string, text string"
    )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    Takes ``conversations (conv_id, turn, role, text)``; turns are ordered by ``turn``
    (nulls first), then role and text. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles do not follow each other. A turn counts under its first fault:
    ``blank``, ``duplicate`` of an earlier one, or ``truncated`` (its last visible
    character ends no sentence). ``audit`` holds one letter per edit, ``repaired_sha256``
    is the digest of the repaired ``role:text`` lines.

    A null role or text counts as one space; rows without a conv_id form one conversation.
    Repeated rows are duplicates. Extra columns are ignored; no rows give no rows. Texts
    stream through the task of their conversation and are never held together.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, known, cost, audit, turns in _repaired(batches):
            digest, between = hashlib.sha256(), b""
            for edit, role, text in turns:
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            counts = {"gaps": known.gaps, **known.faults, "illegal": known.illegal, "cost": cost}
            done.append({"conv_id": conv_id, **counts, "audit": audit, "repaired_sha256": digest.hexdigest()})
            if len(done) == 1_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    numbers = [(name, pa.int64()) for name in ("conv_id", *COUNTS)]
    schema = pa.schema([*numbers, ("audit", pa.string()), ("repaired_sha256", pa.string())])
    columns = ", ".join(f"{name} long" for name in ("conv_id", *COUNTS))
    return _in_order(conversations).mapInArrow(write, f"{columns}, audit string, repaired_sha256 string")
