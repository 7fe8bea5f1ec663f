"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from claimflow.llm import turn_repair as T

SOUND_ROLES = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, role_name string"


def cheapest(turns):
    """(cost, edits, repaired turns) by trying everything that costs no more than
    deleting all turns."""
    best = (3 * len(turns), "D" * len(turns), [])

    def extend(i, cost, edits, kept):
        nonlocal best
        if (cost, edits) > best[:2] and cost >= best[0]:
            return
        if i == len(turns) and SOUND_ROLES.fullmatch("".join(r[:1] or "?" for r, _ in kept)):
            best = min(best, (cost, edits, kept), key=lambda b: b[:2])
        for role in ("user", "assistant"):
            extend(i, cost + 2, edits + "I", [*kept, (role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            extend(i + 1, cost + 3, edits + "D", kept)
            if fault in ("sound", "truncated"):
                cost += fault == "truncated"
                extend(i + 1, cost, edits + "K", [*kept, (role, text)])
                for other in ("user", "assistant"):
                    extend(i + 1, cost + 2, edits + "R", [*kept, (other, text)])

    extend(0, 0, "", [])
    return best


def fault_of(turns, i):
    role, text = turns[i]
    bare = text.strip(" \t\n\x0b\f\r")
    if not bare:
        return "blank"
    return "duplicate" if (role, text) in turns[:i] else "sound" if bare[-1] in ".!?" else "truncated"


def expected(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [r[1:] for r in rows]
    faults = [fault_of(turns, i) for i in range(len(turns))]
    cost, audit, kept = cheapest([(*t, f) for t, f in zip(turns, faults)])
    numbers = {r[0] for r in rows} - {None}
    pairs = ["".join(p) for p in itertools.pairwise(r[:1] for r, _ in turns)]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def made_conversations():
    """Made-up conversations of up to five turns with every kind of fault."""
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "é.", "Yes."]
    return {c: [(rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts))
                for _ in range(rng.randint(1, 5))] for c in range(150)}


def test_reports_equal_trying_every_repair(spark):
    made = made_conversations()
    rows = [(c, *r, "x") for c, turns in made.items() for r in turns]
    for limit in (T.TURNS_IN_MEMORY, 3):  # the second writes nearly every turn to a file
        got = T.repair_reports(spark.createDataFrame(rows, TURNS).repartition(5), limit).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == {c: expected(t) for c, t in made.items()}


def test_repaired_turns_are_those_of_the_report(spark):
    made = made_conversations()
    rows = [(c, *r, "x") for c, turns in made.items() for r in turns]
    turns = spark.createDataFrame(rows, TURNS)
    texts = {}
    for r in T.repaired_turns(turns).orderBy("conv_id", "turn").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in T.repair_reports(turns).collect():
        joined = "\n".join(texts.get(r["conv_id"], []))
        assert hashlib.sha256(joined.encode()).hexdigest() == r["repaired_sha256"]


def test_state_passes_from_batch_to_batch(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.", "x") for i in range(3001)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        report, = T.repair_reports(spark.createDataFrame(rows, TURNS), 1000).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (report["cost"], report["audit"]) == (2, "K" * 3001 + "I")


def test_no_turns_and_conversations_without_an_id(spark):
    assert T.repair_reports(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(None, 0, "user", "Hi.", "x"), (None, 1, "assistant", "Hello.", "x"), (2, None, "user", "Hi.", "x")]
    got = {r["conv_id"]: r["audit"] for r in T.repair_reports(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {None: "KK", 2: "KI"}
