"""Repairs of damaged conversations by the fewest, cheapest edits.

A sound conversation has the roles ``(system? (user assistant)+)?``. Edits make
one from the turns at hand: ``K`` keeps a turn, ``R`` (cost 2) gives it the role
user or assistant, ``D`` (3) deletes it and ``I`` (2) inserts an empty turn of
one of these roles. Blank turns and repetitions must go; a truncated turn that
stays costs 1. The letters of all edits are a conversation's audit. Of equally
cheap audits the first in ASCII order counts, which leaves one repair.

What matters of all turns before or after a point is one cost for each of four
states: nothing yet, after a system, a user or an assistant turn. So the best
repair is found by halves, in little more memory than the turns' codes take:
costs from the front and from the back meet in the middle, the state with the
least sum is where the repair crosses, and both halves are done likewise. Where
several states have it, the first half's audit decides.

Texts stay in parts of bounded size, which different tasks hold. Only the roles,
faults and digests of a conversation's turns come together in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import stored

BLANKS = " \t\n\x0b\f\r"
NEVER = float("inf")
#: State after a turn of each role, by the state before it: nothing, system, user, assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: State after an inserted or changed turn; there is always just one role that fits.
FORCED = (2, 2, 3, 2)
ROLE = {2: "user", 3: "assistant"}
FINISHED = (0.0, NEVER, NEVER, 0.0)

Costs = tuple[float, float, float, float]


def _moves(state: int, turn: str) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in ASCII order, each with the state it leads to and its cost. A turn is a role's initial and a fault."""
    initial, fault = turn[:-1], turn[-1]
    yield "D", state, 3
    if fault != "d":
        if initial in NEXT[state]:
            yield "K", NEXT[state][initial], int(fault == "t")
        yield "R", FORCED[state], 2 + int(fault == "t")


def _level(costs: list[float]) -> Costs:
    """Only differences matter, so few different vectors occur."""
    least = min(costs)
    return tuple(c - least for c in costs)


def _inserted_first(costs: list[float]) -> list[float]:
    """Costs from each state when turns may be inserted before going on."""
    user = min(costs[2], 2 + costs[3])
    return [min(costs[0], 2 + user), min(costs[1], 2 + user), user, min(costs[3], 2 + user)]


@cache
def _before(after: Costs, turn: str) -> Costs:
    """Costs of the rest from each state before ``turn``, given those after it."""
    return _level(_inserted_first([min(cost + after[to] for _, to, cost in _moves(x, turn)) for x in range(4)]))


@cache
def _after(before: Costs, turn: str) -> Costs:
    """Costs of reaching each state after ``turn``, given those before it."""
    start, out = list(before), [NEVER] * 4
    for x in (0, 1, 3, 2, 3):
        start[FORCED[x]] = min(start[FORCED[x]], start[x] + 2)
    for x in range(4):
        for _, to, cost in _moves(x, turn):
            out[to] = min(out[to], start[x] + cost)
    return _level(out)


def _edit(turn: str, state: int, after: Costs) -> tuple[str, int]:
    """The first letters in ASCII order that begin a cheapest repair at this turn, and the state after it."""
    letters = ""
    while True:
        options = [(cost + after[to], letter, to) for letter, to, cost in _moves(state, turn)]
        inserted = min(2 + cost + after[to] for _, to, cost in _moves(FORCED[state], turn))
        _, letter, to = min(options + [(inserted, "I", FORCED[state])])
        letters, state = letters + letter, to
        if letter != "I":
            return letters, state


def _repair(turns: list[str], start: int, end: int, state: int, after: Costs, edits: list[str]) -> int:
    """Append the edits of turns ``start`` to ``end``, from one state to the costs behind them; returns the state reached."""
    if end - start == 1:
        letters, state = _edit(turns[start], state, after)
        edits.append(letters)
        return state
    middle = (start + end) // 2
    front = tuple(0.0 if x == state else NEVER for x in range(4))
    for turn in turns[start:middle]:
        front = _after(front, turn)
    back = after
    for i in range(end - 1, middle - 1, -1):
        back = _before(back, turns[i])
    least = min(f + b for f, b in zip(front, back))
    crossing = tuple(b if f + b == least else NEVER for f, b in zip(front, back))
    state = _repair(turns, start, middle, state, crossing, edits)
    return _repair(turns, middle, end, state, after, edits)


def cheapest_edits(turns: list[str]) -> list[str]:
    """The letters of each turn's edits, insertions before it included, and last those behind all turns.

    A turn is the initial of its role followed by ``d`` (must be deleted), ``t`` (truncated) or ``k``.
    """
    edits: list[str] = []
    state = _repair(turns, 0, len(turns), 0, tuple(_inserted_first(list(FINISHED))), edits) if turns else 0
    return edits + [{0: "", 1: "II", 2: "I", 3: ""}[state]]


def _parts(turns: DataFrame) -> DataFrame:
    """Turns in order, each conversation as one or more lists; ``part`` numbers all lists in order."""
    order = ["conv_id", "turn", "role", "text"]
    end = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "k").otherwise("t")
    content = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("conv_id", F.monotonically_increasing_id().alias("part"), "turn", "role", "text", fault.alias("fault"), content.alias("content"))
    lists = ["turn", "role", "text", "fault", "content"]

    def cut(batches):
        for b in batches:
            if b.num_rows:
                ids = b.column("conv_id")
                new = pa.compute.fill_null(pa.compute.not_equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
                empty = ids.is_null().to_numpy(zero_copy_only=False)
                at = np.concatenate(([0], np.flatnonzero(new | (empty[1:] != empty[:-1])) + 1))
                offsets = pa.array(np.append(at, b.num_rows), pa.int32())
                columns = [b.column(c).take(pa.array(at)) for c in ("conv_id", "part")]
                columns += [pa.ListArray.from_arrays(offsets, b.column(c)) for c in lists]
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", *lists])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in rows.columns}
    schema = ", ".join([f"conv_id {kinds['conv_id']}, part long"] + [f"{c} array<{kinds[c]}>" for c in lists])
    return stored(rows.mapInArrow(cut, schema), "conversation-parts")


REPORT = "struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"


def _plan(parts: list[dict]) -> Iterator[dict]:
    """For each part of a conversation the turns to insert before each of its own and the roles of these (null: deleted)."""
    roles, faults, contents, turns = ([x for p in parts for x in p[c]] for c in ("role", "fault", "content", "turn"))
    seen: set[bytes] = set()
    for i, content in enumerate(contents):
        if content in seen and faults[i] != "b":
            faults[i] = "r"
        seen.add(content)
    edits = cheapest_edits([role[:1] + ("d" if fault in "br" else fault) for role, fault in zip(roles, faults)])
    audit, known = "".join(edits), {t for t in turns if t is not None}
    report = {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("r"),
        "truncated": faults.count("t"),
        "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": 2 * audit.count("R") + 3 * audit.count("D") + 2 * audit.count("I") + sum(f == "t" and e[-1] != "D" for e, f in zip(edits, faults)),
        "audit": audit,
    }
    state, at = 0, 0
    for n, part in enumerate(parts):
        size = len(part["role"]) + (n == len(parts) - 1)  # the last part also has what comes behind all turns
        inserted, kept = [], []
        for letters, role in zip(edits[at : at + size], [*part["role"], None]):
            inserted.append([])
            kept.append(None)
            for letter in letters:
                if letter == "K":
                    state, kept[-1] = NEXT[state][role[:1]], role
                elif letter != "D":
                    state = FORCED[state]
                    if letter == "I":
                        inserted[-1].append(ROLE[state])
                    else:
                        kept[-1] = ROLE[state]
        at += size
        yield {"part": part["part"], "inserted": inserted, "kept": kept, "report": None if n else report}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each has one row or, if it is long, several, in the order of ``part``:
    ``turns`` has the repaired turns' ``role`` and ``text``. The first row also
    has a ``report``: missing turn numbers (``gaps``), turns that are ``blank``,
    else ``duplicate`` (role and text of an earlier one), else ``truncated`` (no
    stop at the end), neighbours whose roles may not follow each other
    (``illegal``), and the ``cost`` and ``audit`` of the edits.

    Turns are ordered by number, those without one first, then by role and text.
    A null role or text counts as empty, and turns without a ``conv_id`` as one
    conversation. Other columns are ignored.
    """
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    parts = _parts(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text["role"], text["text"]))

    def plan(batches):
        waiting: list[dict] = []
        for b in batches:
            done = []
            for part in b.to_pylist():
                if waiting and part["conv_id"] != waiting[0]["conv_id"]:
                    done.extend(_plan(waiting))
                    waiting = []
                waiting.append(part)
            if done:
                yield pa.RecordBatch.from_pylist(done, planned)
        if waiting:
            yield pa.RecordBatch.from_pylist(list(_plan(waiting)), planned)

    numbers = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    strings = pa.list_(pa.string())
    planned = pa.schema([("part", pa.int64()), ("inserted", pa.list_(strings)), ("kept", strings), ("report", pa.struct([*numbers, ("audit", pa.string())]))])
    together = parts.drop("text").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    plans = together.mapInArrow(plan, f"part long, inserted array<array<string>>, kept array<string>, report {REPORT}")

    def said(role, text):
        return F.struct(role.alias("role"), text.alias("text"))

    edited = F.transform(
        F.arrays_zip("inserted", "kept", "text"),
        lambda t: F.concat(
            F.transform(t["inserted"], lambda role: said(role, F.lit(""))),
            F.filter(F.array(said(t["kept"], F.coalesce(t["text"], F.lit("")))), lambda own: own["role"].isNotNull()),
        ),
    )
    return parts.select("conv_id", "part", "text").join(plans, "part").select("conv_id", "part", F.flatten(edited).alias("turns"), "report")


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its ``conv_id``, the columns of ``report`` and ``repaired_sha256``.

    The digest is that of ``role:text`` of all repaired turns, joined by line breaks.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    parts = repaired.select("conv_id", "part", F.when(F.size("turns") > 0, lines).alias("lines"), "report")
    kind = parts.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        own, sha, begun = None, None, False
        for b in batches:
            done = []
            for lines, report, conv_id in zip(b.column("lines"), b.column("report").to_pylist(), b.column("conv_id").to_pylist()):
                if report:  # a conversation begins
                    if own:
                        done.append(own | {"repaired_sha256": sha.hexdigest()})
                    own, sha, begun = {"conv_id": conv_id} | report, hashlib.sha256(), False
                if lines.is_valid:
                    sha.update(b"\n" * begun + lines.as_py().encode())
                    begun = True
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if own:
            yield pa.RecordBatch.from_pylist([own | {"repaired_sha256": sha.hexdigest()}])

    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digest, f"conv_id {kind}, {columns}")
