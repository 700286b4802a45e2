"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Four edits lead there: keep a turn (cost 0), give it the role that fits (3),
delete it (4) or insert an empty turn (3). Blank and repeated turns have to be deleted; a turn
that ends mid-sentence costs 3 more unless it is deleted. The cheapest edits are chosen, and
of equally cheap ones those whose initials K, R, D, I come first in ASCII order.

Where a turn stands between the others is all that matters, so a conversation is a list of
runs: equal symbols (fault and role initial) next to each other. The cost of what follows
is a vector with one entry per state of the grammar. A run of n turns moves it by
the n-th min-plus power of one turn's 4 x 4 transition, put together from cached binary powers.

Turns go by their number, those without one first; turns of the same number by role and
text. A null role or text is empty. A conversation without turns has no faults and no edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import common

WHITE = " \t\n\x0b\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = ("system", "user", "assistant", "")
INITIALS = "sua"
LEGAL = {(0, 1), (1, 2), (2, 1)}
#: States of the grammar: nothing yet, after a system, a user and an assistant turn.
STATES = 4
ENDS = (0, 3)
NEVER = 1 << 40
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
UNNUMBERED = -(1 << 63)
ORDER = ("turn_key", "role", "head", "sum")


def needed(state: int) -> int:
    """The state after a user or assistant turn, whichever may come next."""
    return 3 if state == 2 else 2


def kept(state: int, role: int) -> int | None:
    """The state after keeping a turn with its role; None if it may not stand there."""
    if role == 0:
        return 1 if state == 0 else None
    return role + 1 if role in (1, 2) and needed(state) == role + 1 else None


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product of a matrix with a matrix or a vector."""
    return np.minimum((a[:, :, None] + b.reshape(1, STATES, -1)).min(1), NEVER).reshape(b.shape)


@cache
def _inserts() -> np.ndarray:
    """Cheapest way between two states by inserted turns alone."""
    costs = np.full((STATES, STATES), NEVER)
    for state in range(STATES):
        at, cost = state, 0
        costs[state, state] = 0
        for _ in range(2):
            at, cost = needed(at), cost + INSERT
            costs[state, at] = min(costs[state, at], cost)
    return costs


@cache
def power(symbol: int, k: int) -> np.ndarray:
    """Transition of 2**k turns with this symbol, insertions before each included."""
    if k:
        return _times(power(symbol, k - 1), power(symbol, k - 1))
    costs = np.full((STATES, STATES), NEVER)
    for state in range(STATES):
        for _, cost, after in _edits(symbol, state):
            costs[state, after] = min(costs[state, after], cost)
    return _times(_inserts(), costs)


@cache
def _edits(symbol: int, state: int) -> tuple[tuple[str, int, int], ...]:
    """(initial, cost, next state) of every edit of a turn, in ASCII order."""
    fault, role = divmod(symbol, len(ROLES))
    edits = [("D", DELETE, state)]
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        if (after := kept(state, role)) is not None:
            edits.append(("K", extra, after))
        edits.append(("R", REROLE + extra, needed(state)))
    return tuple(edits)


def before_run(symbol: int, turns: int, costs: np.ndarray) -> np.ndarray:
    """Costs before a run, from those after it."""
    k = 0
    while turns >> k:
        if turns >> k & 1:
            costs = _times(power(symbol, k), costs)
        k += 1
    return costs


def _unroll(symbol: int, turns: int, state: int, after: np.ndarray, audit: list[str]) -> int:
    """Append the edits of a run to the audit; returns the state after it. Long runs are halved, so
    that no more than a few vectors are held at once."""
    if turns > 256:
        half = turns // 2
        state = _unroll(symbol, turns - half, state, before_run(symbol, half, after), audit)
        return _unroll(symbol, half, state, after, audit)
    costs = [after.tolist()]
    for _ in range(turns):
        costs.append(_times(power(symbol, 0), np.array(costs[-1])).tolist())
    for left in range(turns, 0, -1):
        now, later = costs[left], costs[left - 1]
        edited = False
        while not edited:
            for initial, cost, end in _edits(symbol, state):
                if initial > "I" and now[needed(state)] + INSERT == now[state]:
                    break
                if cost + later[end] == now[state]:
                    audit.append(initial)
                    state, edited = end, True
                    break
            if not edited:
                audit.append("I")
                state = needed(state)
    return state


@lru_cache(1 << 14)
def cheapest_edits(runs: tuple[tuple[int, int], ...]) -> tuple[int, str]:
    """(cost, audit) of the edits that repair a conversation given as (symbol, turns) runs."""
    costs = [_inserts()[:, ENDS].min(1)]
    for symbol, turns in reversed(runs):
        costs.append(before_run(symbol, turns, costs[-1]))
    costs.reverse()
    state, audit = 0, []
    for (symbol, turns), after in zip(runs, costs[1:]):
        state = _unroll(symbol, turns, state, after, audit)
    while state not in ENDS:
        audit.append("I")
        state = needed(state)
    return int(costs[0][0]), "".join(audit)


def _keyed(conversations: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order. A hash stands for the text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select("conv_id", F.coalesce("turn", F.lit(UNNUMBERED)).alias("turn_key"), role.alias("role"),
                                F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text)).alias("sum"), text.alias("text"))


def _symbols(conversations: DataFrame) -> DataFrame:
    """One row per distinct turn: its place, its number of copies and its symbol's two parts."""
    ends = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(ends == "", 1).when(ends.isin(".", "!", "?"), 0).otherwise(3)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "", 3).otherwise(F.coalesce(F.nullif(F.instr(F.lit(INITIALS), initial), F.lit(0)) - 1, F.lit(3)))
    turns = (_keyed(conversations).withColumn("fault", fault).withColumn("initial", role)
             .groupBy("conv_id", *ORDER, "fault", "initial").agg(F.count("*").alias("copies")))
    same = ("conv_id", "role", "sum")
    again = (turns.groupBy(*same).agg(F.min("turn_key").alias("first"), F.count("*").alias("turns"))
                  .where("turns > 1").select(*[F.col(c).alias(f"_{c}") for c in same], "first"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    return turns.join(again, match[0] & match[1] & match[2], "left").select(
        "conv_id", *ORDER, "copies", "fault", "initial", F.coalesce(F.col("turn_key") > F.col("first"), F.lit(False)).alias("repeat"))


STRETCH = ("conv_id bigint, part bigint, symbols array<int>, turns array<bigint>, "
           "numbers bigint, low bigint, high bigint")


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal symbols for each stretch of a conversation in a batch of ordered turns."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        ids = batch.column("conv_id")
        value, valid = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
        new = np.append(True, (value[1:] != value[:-1]) | (valid[1:] != valid[:-1]))
        fault, role, copies, turn = column("fault"), column("initial"), column("copies"), column("turn_key")
        first = np.where((fault != 1) & column("repeat"), 2, fault)
        symbols = np.stack([first, np.where(fault == 1, 1, 2)], 1) * len(ROLES) + role[:, None]
        turns = np.stack([np.ones_like(copies), copies - 1], 1)
        owner = np.repeat(np.cumsum(new) - 1, 2).reshape(-1, 2)
        some = turns > 0
        symbols, turns, owner = symbols[some], turns[some], owner[some]
        starts = np.flatnonzero(np.append(True, (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])))
        cuts = pa.array(np.searchsorted(owner[starts], np.arange(owner[-1] + 2)), pa.int32())
        at = np.flatnonzero(new)
        fresh = (turn != UNNUMBERED) & (new | np.append(True, turn[1:] != turn[:-1]))
        ends = np.append(at[1:], len(turn)) - 1
        low = np.minimum.reduceat(np.where(turn == UNNUMBERED, (1 << 63) - 1, turn), at)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(at)), pa.array(np.arange(len(at)) + part, pa.int64()),
             pa.ListArray.from_arrays(cuts, pa.array(symbols[starts], pa.int32())),
             pa.ListArray.from_arrays(cuts, pa.array(np.add.reduceat(turns, starts), pa.int64())),
             pa.array(np.add.reduceat(fresh.astype(np.int64), at)), pa.array(low), pa.array(turn[ends])],
            names=["conv_id", "part", "symbols", "turns", "numbers", "low", "high"])
        part += len(at)


PLAN = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string")


def _judge(parts: list[dict]) -> tuple:
    """Counts, cost and audit of a conversation from its stretches in order."""
    runs: list[list[int]] = []
    low = high = None
    numbers = 0
    for part in parts:
        for symbol, turns in zip(part["symbols"], part["turns"]):
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += turns
            else:
                runs.append([symbol, turns])
        if part["numbers"]:
            numbers += part["numbers"] - (high == part["low"])
            low, high = part["low"] if low is None else low, part["high"]
    counts = [0] * len(FAULTS)
    illegal, last = 0, None
    for symbol, turns in runs:
        fault, role = divmod(symbol, len(ROLES))
        counts[fault] += turns
        illegal += turns - 1 + (last is not None and (last, role) not in LEGAL)
        last = role
    gaps = high - low + 1 - numbers if numbers else 0
    return gaps, *counts[1:], illegal, *cheapest_edits(tuple(map(tuple, runs)))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated (turns by their first fault), illegal (neighbouring roles that may not follow each
    other), cost and audit (initials of the edits in order).

    Turns are sorted without their texts across tasks, and runs collapse before a conversation
    comes together, so that one of any length is never gathered turn by turn."""
    ordered = _symbols(conversations).orderBy("conv_id", *ORDER)
    stretches = common.map_arrow(ordered, _collapse, STRETCH)
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("part", "symbols", "turns", "numbers", "low", "high"))).alias("parts"))
    names = [f.name for f in common.arrow_schema(PLAN)][1:]

    def run(batch: pa.RecordBatch) -> dict:
        judged = [_judge(parts) for parts in batch.column("parts").to_pylist()]
        return {"conv_id": batch.column("conv_id"), **{name: [j[k] for j in judged] for k, name in enumerate(names)}}

    return common.map_batches(whole, run, PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns, from a stream of conversations that each begin with their audit."""
    audit, at, state, place, conv = "", 0, 0, 0, None
    for batch in batches:
        out: list[tuple] = []

        def inserts() -> None:
            nonlocal at, state, place
            while at < len(audit) and audit[at] == "I":
                state = needed(state)
                out.append((conv, place, ROLES[state - 1], ""))
                at, place = at + 1, place + 1

        for own, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                audit, at, state, place, conv = plan, 0, 0, 0, own
                inserts()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                state = kept(state, INITIALS.index(role[0])) if edit == "K" else needed(state)
                out.append((own, place, role if edit == "K" else ROLES[state - 1], text))
                place += 1
            inserts()
        columns = list(zip(*out)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                         names=["conv_id", "place", "role", "text"])


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of every turn after the planned edits.

    Texts are shuffled once. A conversation's turns pass through one task in order, one at a time."""
    turns = _keyed(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit")
    stream = heads.unionByName(turns, allowMissingColumns=True)
    ordered = stream.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return common.map_arrow(ordered.select("conv_id", "audit", "role", "text"), _apply,
                            "conv_id bigint, place bigint, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, from turns in order."""
    conv, seen = None, None

    def row(done):
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([h.hexdigest() for _, h in done], pa.string())],
                                          names=["conv_id", "repaired_sha256"])

    for batch in batches:
        done = []
        for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if seen:
                    done.append((conv, seen))
                conv, seen = own, hashlib.sha256()
            seen.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield row(done)
    if seen:
        yield row([(conv, seen)])


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired text for every conversation of ``ids`` (a column
    conv_id), those without turns included."""
    plans = common.stored(plan_repairs(conversations))
    digests = common.map_arrow(repaired_turns(conversations, plans), _digest, "conv_id bigint, repaired_sha256 string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    found = plans.join(digests.withColumnRenamed("conv_id", "_digest_of"), F.col("conv_id").eqNullSafe(F.col("_digest_of")), "left")
    every = ids.select(F.col("conv_id").alias("_id")).distinct()
    return (every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
                 .select(F.col("_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
