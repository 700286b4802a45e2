"""Conversation repair against an exhaustive search. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from quarry.llm import turns

TURNS = "conv_id bigint, turn bigint, role string, text string"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def expected(rows):
    """Row of the report for one conversation, by trying every edit of every turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("b" if not solid else "d" if (role, text) in seen else "" if solid[-1] in ".!?" else "t")
        seen.add((role, text))

    @cache
    def best(at, last, inserted=0):
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        turn = "a" if last == "u" else "u"

        def add(cost, edit, rest, line=None):
            options.append((cost + rest[0], edit + rest[1], (() if line is None else (line,)) + rest[2]))

        if inserted < 3:
            add(3, "I", best(at, turn, inserted + 1), f"{NAMES[turn]}:")
        if at < len(rows):
            _, role, text = rows[at]
            add(4, "D", best(at + 1, last))
            if faults[at] not in ("b", "d"):
                late = 3 * (faults[at] == "t")
                add(3 + late, "R", best(at + 1, turn), f"{NAMES[turn]}:{text}")
                if role[:1] in AFTER[last] and role:
                    add(late, "K", best(at + 1, role[0]), f"{role}:{text}")
        return min(options, default=(10 ** 9, "", ()))

    cost, audit, lines = best(0, "")
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"), faults.count("t"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_equals_exhaustive_search(spark):
    pick = random.Random(4)
    rows = []
    for conv in range(400):
        for k in range(pick.randint(1, 9)):
            turn = pick.choice([k, k, k, k + 3, None])
            row = (conv, turn, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                   pick.choice(["Hi.", "Why?  \n", "and then", "", " \t", None, f"Fine {k}!", f"Text {k}."]))
            rows += [row] * pick.choice([1, 1, 1, 2])
    table = spark.createDataFrame(rows, TURNS).withColumn("audit", F.lit(1)).repartition(5)
    ids = spark.createDataFrame([(i,) for i in range(402)], "conv_id bigint")
    found = {r[0]: tuple(r[1:]) for r in turns.repair_report(table, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.pop(400) == found.pop(401) == nothing
    assert found == {i: expected([r[1:] for r in rows if r[0] == i]) for i in range(400)}


def test_a_long_conversation_spread_over_tasks(spark):
    """20,000 turns of one conversation, a third of them the same turn."""
    rows = [(7, k, ("user", "assistant")[k % 2], "Yes." if k % 3 == 0 else f"Turn {k}.") for k in range(20000)]
    found = turns.plan_repairs(spark.createDataFrame(rows, TURNS).repartition(8)).first()
    assert (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal) == (0, 0, 6665, 0, 0)
    assert len(found.audit.replace("I", "")) == 20000 and found.audit.count("D") >= 6665


def test_long_runs_agree_with_short_steps():
    for symbol in range(4 * len(turns.ROLES)):
        runs = ((1, 1), (symbol, 700), (2, 1))
        steps = ((1, 1), *((symbol, 1) for _ in range(700)), (2, 1))
        assert turns.cheapest_edits(runs) == turns.cheapest_edits(steps)


def test_no_turns_no_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    assert turns.repair_report(empty, empty).count() == 0


@pytest.mark.parametrize("text, audit", [("word " * 400000 + "end.", "KK"), (" " * 2000000, "DIK")])
def test_very_long_texts(spark, text, audit):
    table = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "Yes."), (None, 0, "user", "No.")], TURNS)
    found = {r.conv_id: r.audit for r in turns.repair_report(table, table).collect()}
    assert found == {1: audit, None: "KI"}
