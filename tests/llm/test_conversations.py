"""Conversation repair against a table of all cheapest edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm import conversations

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def faults_of(rows):
    found, seen = [], set()
    for role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """Cost, letters and messages of the best edits, from a table over all rows and states."""
    best = {0: (0, "", []), 3: (0, "", [])}
    for i in range(len(rows), -1, -1):
        after = {}
        if i == len(rows):
            after = dict(best)
        else:
            role, text = rows[i]
            for state in range(4):
                options = [(best[state][0] + 4, "D" + best[state][1], best[state][2])] if state in best else []
                if faults[i] not in ("blank", "duplicate"):
                    extra = 3 * (faults[i] == "truncated")
                    for letter, cost, name in [("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")]:
                        to = NEXT[state].get(name[:1])
                        if to in best:
                            options.append((best[to][0] + cost + extra, letter + best[to][1], [(name, text), *best[to][2]]))
                if options:
                    after[state] = min(options, key=lambda x: x[:2])
        for _ in range(4):
            for state in range(4):
                for name in ("user", "assistant"):
                    to = NEXT[state].get(name[0])
                    if to in after:
                        option = (after[to][0] + 3, "I" + after[to][1], [(name, ""), *after[to][2]])
                        after[state] = min([option, *([after[state]] if state in after else [])], key=lambda x: x[:2])
        best = after
    return best[0]


def expected(rows):
    """The report on the rows (turn, role, text) of one conversation."""
    turns = [t for t, _, _ in rows if t is not None]
    rows = [(role, text) for _, role, text in rows]
    faults = faults_of(rows)
    cost, letters, messages = cheapest(rows, faults)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        letters,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def talks():
    """Random conversations of up to 300 turns with every fault; turns are unique but for null ones with one text."""
    rng = random.Random(3)
    texts = ["Well.", "So it is!", "cut off", "  \n", "", "é?", "a\vb. \f", "¿no", *(f"Line {i}." for i in range(40))]
    found = {}
    for conv in range(150):
        rows = []
        for turn in range(rng.choice([1, 2, 3, 5, 8, 8, 12, 70, 300] if conv < 40 else [1, 2, 3, 4, 5, 6])):
            role = rng.choice(["system", "user", "assistant", "tool", ""]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            if rng.random() < 0.9:
                rows.append((turn, role, rng.choice(texts)))
        if conv % 7 == 0:
            rows[:0] = [(None, "system", "One null.")] * (conv % 3)
        found[conv] = rows
    found[1000] = [(0, "user", "Same.")] * 150
    found[1001] = [(None, "user", "No turn.")]
    return {k: v for k, v in found.items() if v}


@pytest.mark.parametrize("partitions", [1, 8, 60])
def test_reports_equal_brute_force(spark, talks, partitions):
    rows = [(conv, turn, role, text, "x", 0) for conv, talk in talks.items() for turn, role, text in talk]
    random.Random(partitions).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string, whole int")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = {int(r[0]): tuple(r[1:]) for r in conversations.repair_report(conversations.repair(frame)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {conv: expected(talk) for conv, talk in talks.items()}


def test_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, None, None, None), (None, 4, "user", "Hi."), (None, 6, "assistant", "Ho.")], "conv_id long, turn int, role string, text string")
    assert [tuple(r)[:7] for r in conversations.repair_report(conversations.repair(frame)).collect()] == [(None, 1, 1, 0, 0, 1, 4)]
    assert conversations.repair_report(conversations.repair(frame.limit(0))).collect() == []
    messages = [m for r in conversations.repair(frame).collect() for m in r.messages]
    assert [tuple(m) for m in messages] == [("user", "Hi."), ("assistant", "Ho.")]
