"""Repair of the turn structure of conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted, or
inserted without text, each at a price; a dynamic program finds the cheapest edits.

Conversations are spread over tasks by id and sorted by turn, last turn first. A
task reads them as a stream: the program's state, the cheapest cost from here to the
end for each of four positions in the pattern, passes from one Arrow batch to the
next. Each turn leaves one byte, the best edit for each position. When the first
turn has been read, following these bytes gives the edits in reading order. The turns
of a conversation wait in memory up to a limit and beyond it in a temporary file of
the task, which goes when the conversation is done.

NULL ids form one conversation. Turns without a number come first; rows that are equal
in number are ordered by role and text. NULL roles and texts are read as one space, and a
role that begins like none of the three fits nowhere. Other
columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.common import WORD

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
ROLE, DELETION, INSERTION, TRUNCATION = 2, 3, 2, 1  # prices; keeping a turn is free
EDITS = "DIKR"  # delete, insert, keep, change role; the first is taken among equally cheap ones
# Positions in the pattern: at the start, after a system, a user or an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}
TURNS_IN_MEMORY = 32 << 20  # characters of one conversation

Costs = tuple[int, int, int, int]


def _after_role(position: int, initial: str) -> int | None:
    """Where a turn of that role leads, None if the pattern has none here."""
    if initial == "s":
        return AFTER_SYSTEM if position == START else None
    return AFTER.get(initial) if NEXT_ROLE[position][0] == initial else None


def _with_insertions(costs: list[float], edits: list[str]) -> tuple[Costs, int]:
    """Costs when turns may be inserted first, and the edits packed into a byte."""
    for _ in costs:
        for position in range(4):
            inserted = INSERTION + costs[AFTER[NEXT_ROLE[position][0]]]
            if (inserted, "I") < (costs[position], edits[position]):
                costs[position], edits[position] = inserted, "I"
    return tuple(costs), sum(EDITS.index(e) << 2 * p for p, e in enumerate(edits))


# Past the last turn only insertions are left; "K" stands for stopping there.
END_COSTS, END_EDITS = _with_insertions([0, float("inf"), float("inf"), 0], ["K"] * 4)


@lru_cache(None)
def _step(initial: str, fault: str, onward: Costs) -> tuple[int, Costs, int]:
    """The program's step over one turn: what all costs have risen by, the rest of
    them, and the best edits. ``onward`` are the costs after the turn. There are few
    different rests, so nearly every step is a look-up."""
    costs, edits = [], []
    for position in range(4):
        options = [(DELETION + onward[position], "D")]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATION if fault == TRUNCATED else 0
            kept = _after_role(position, initial)
            if kept is not None:
                options.append((extra + onward[kept], "K"))
            changed = AFTER[NEXT_ROLE[position][0]]
            options.append((ROLE + extra + onward[changed], "R"))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    total, packed = _with_insertions(costs, edits)
    return min(total), tuple(c - min(total) for c in total), packed


@dataclass
class Backlog:
    """Turns read from last to first, given back from first to last."""

    limit: int
    turns: list[tuple[str, str, int]] = field(default_factory=list)
    size: int = 0
    spilled: list[int] = field(default_factory=list)
    file: object = None

    def add(self, role: str, text: str, edits: int) -> None:
        self.turns.append((role, text, edits))
        self.size += len(role) + len(text)
        if self.size > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.spilled.append(self.file.tell())
            pickle.dump(self.turns, self.file)
            self.turns, self.size = [], 0

    def __iter__(self) -> Iterator[tuple[str, str, int]]:
        yield from reversed(self.turns)
        for start in reversed(self.spilled):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))

    def close(self) -> None:
        if self.file:
            self.file.close()


class Conversation:
    """One conversation while its turns are read, last turn first."""

    def __init__(self, conv_id, limit: int = TURNS_IN_MEMORY):
        self.conv_id, self.faults, self.illegal = conv_id, Counter(), 0
        self.cost, self.costs, self.later = 0, END_COSTS, None
        self.numbers = self.highest = self.lowest = None
        self.backlog = Backlog(limit)

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        self.faults[fault] += 1
        if self.later is not None and role[:1] + self.later not in SOUND_PAIRS:
            self.illegal += 1
        self.later = role[:1]
        if turn is not None and turn != self.lowest:
            self.highest = turn if self.highest is None else self.highest
            self.lowest, self.numbers = turn, (self.numbers or 0) + 1
        risen, self.costs, edits = _step(role[:1], fault, self.costs)
        self.cost += risen
        self.backlog.add(role, text, edits)

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return self.highest - self.lowest + 1 - self.numbers if self.numbers else 0

    def edits(self) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) in reading order; a deletion has neither role nor text."""
        position = START

        def inserted(packed: int) -> Iterator[tuple[str, str, str]]:
            nonlocal position
            while EDITS[packed >> 2 * position & 3] == "I":
                role = NEXT_ROLE[position]
                position = AFTER[role[0]]
                yield "I", role, ""

        for role, text, packed in self.backlog:
            yield from inserted(packed)
            edit = EDITS[packed >> 2 * position & 3]
            if edit == "D":
                yield edit, None, None
                continue
            role = NEXT_ROLE[position] if edit == "R" else role
            position = AFTER[role[0]]
            yield edit, role, text
        yield from inserted(END_EDITS)

    def report(self) -> dict:
        audit, digest, first = [], hashlib.sha256(), True
        for edit, role, text in self.edits():
            audit.append(edit)
            if role is not None:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        return {"conv_id": self.conv_id, "gaps": self.gaps,
                **{f: self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)}, "illegal": self.illegal,
                "cost": self.cost + self.costs[START], "audit": "".join(audit),
                "repaired_sha256": digest.hexdigest()}


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
REPORTS_AT_ONCE = 1000


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one task, last turn first.

    A turn is blank without a word, a duplicate when an earlier one has the same role
    and text, and truncated when it does not end in a full stop, an exclamation or a
    question mark. Looking for duplicates needs the same spread of rows as the repair,
    so the texts are shuffled once; both sorts can spill.
    """
    spread = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    text = F.col("text")
    same = Window.partitionBy("conv_id", "role", F.sha2(text, 256)).orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    repeat = F.row_number().over(same)
    fault = (F.when(~text.rlike(WORD), BLANK).when(F.col("repeat") > 1, DUPLICATE)
              .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return spread.withColumn("repeat", repeat).withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("repeat"))


def _conversations(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[Conversation]:
    """Each conversation of a sorted stream once all its turns are read."""
    current = None
    for batch in batches:
        columns = (batch[c].tolist() for c in ("conv_id", "turn", "role", "text", "fault"))
        for conv_id, turn, role, text, fault in zip(*columns):
            conv_id = None if pd.isna(conv_id) else conv_id
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id, limit)
            current.add(None if pd.isna(turn) else turn, role, text, fault)
    if current is not None:
        yield current


def _stream(turns: DataFrame, rows_of, schema: str, limit: int) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation in _conversations(batches, limit):
            for row in rows_of(conversation):
                rows.append(row)
                if len(rows) >= REPORTS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            conversation.backlog.close()
        yield pd.DataFrame(rows, columns=names)

    return sorted_turns(turns).select("conv_id", "turn", "role", "text", "fault").mapInPandas(
        repair, schema)


def repair_reports(turns: DataFrame, limit: int = TURNS_IN_MEMORY) -> DataFrame:
    """Per conversation: missing turn numbers, faulty turns, neighbours whose roles do not
    fit, the price of the cheapest repair, its edits by initial and the digest of the result."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _stream(turns, lambda c: [c.report()], f"conv_id {kind}, {REPORT}", limit)


def repaired_turns(turns: DataFrame, limit: int = TURNS_IN_MEMORY) -> DataFrame:
    """The turns of every repaired conversation, numbered from 0, with the edit that gave them."""
    def rows_of(conversation: Conversation) -> Iterator[dict]:
        left = ((e, role, text) for e, role, text in conversation.edits() if role is not None)
        for turn, (edit, role, text) in enumerate(left):
            yield {"conv_id": conversation.conv_id, "turn": turn, "role": role, "text": text, "edit": edit}
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _stream(turns, rows_of, f"conv_id {kind}, turn long, role string, text string, edit string", limit)
