"""Repairs of conversations against a search of all edits. All dialogues here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from barforge.llm import conversation_repair
from barforge.llm.conversation_repair import cheapest_edits, conversation_reports, repair_conversations

FITS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain_edits(turns):
    """Cheapest audit, the first in ASCII order, by searching through all repairs in order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        for role in "ua":
            if (last, role) in FITS:
                heapq.heappush(heap, (cost + 2, audit + "I", i, role))
        if i < len(turns):
            own, fault = turns[i][:-1], turns[i][-1]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            for role, letter, extra in ((own, "K", 0), ("u", "R", 2), ("a", "R", 2)):
                if fault != "d" and (last, role) in FITS:
                    heapq.heappush(heap, (cost + extra + (fault == "t"), audit + letter, i + 1, role))


def test_edits_equal_a_search_of_all_repairs():
    rng = random.Random(2)
    for _ in range(3000):
        turns = [rng.choice(["s", "u", "a", "u", "a", "t", ""]) + rng.choice("kkkkdt") for _ in range(rng.randint(0, 14))]
        edits = cheapest_edits(turns)
        audit = "".join(edits)
        cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[x] for x in audit) + sum(t[-1] == "t" and e[-1] != "D" for t, e in zip(turns, edits))
        assert (cost, audit) == plain_edits(turns), turns


def plain_report(rows):
    """Report and digest of one conversation's turns."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "k" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = plain_edits([r[1][:1] + {"blank": "d", "duplicate": "d", "k": "k", "truncated": "t"}[f] for r, f in zip(rows, faults)])
    lines, left, last = [], list(rows), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else left.pop(0)[1:]
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        lines.append(f"{role}:{text}")
        last = role[:1]
    turns = {r[0] for r in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("batch", [10_000, 5])
def test_reports_equal_plain_ones(spark, batch):
    rng, talks = random.Random(7), {}
    said = ["Hé there.", "yes", "no!", " \t\r\n", "", "ends. \n", "x" * 3000 + "?", "why? 😀"]
    for i in range(60):
        n = rng.choice([1, 2, 5, 9, 30])
        talks[i or None] = [(rng.choice([None, k, k, k, 2 * k]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(said) + str(k % 4) * (k % 3)) for k in range(n)]
    rows = [(i, *r, "clash") for i, talk in talks.items() for r in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))  # small batches cut conversations into parts
    try:
        found = {r.conv_id: tuple(r)[1:] for r in conversation_reports(repair_conversations(table)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {i: plain_report(talk) for i, talk in talks.items()}


def test_nothing_to_repair(spark):
    table = spark.createDataFrame([(1, 0, None, None)], "conv_id long, turn long, role string, text string")
    assert conversation_reports(repair_conversations(table.where("false"))).count() == 0
    (only,) = repair_conversations(table).collect()
    assert only.turns == [] and only.report.audit == "D" and only.report.blank == 1
    assert conversation_repair.cheapest_edits([]) == [""]
